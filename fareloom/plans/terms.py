"""Business definitions shared across jobs, expressed as predicates on warehouse columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fareloom.functions import ColumnOrName, as_column
from fareloom.plans.marts import CALENDAR_END, CALENDAR_START

FRAUD_INDICATORS = (
    "multiple_payment_attempts_flag",
    "duplicate_successful_payment_flag",
    "failed_payment_on_completed_trip",
    "extreme_surge_flag",
)


def is_completed() -> Column:
    """Match completed trips."""
    return expr("trip_status = 'completed'")


def is_cancelled() -> Column:
    """Match cancelled trips."""
    return expr("trip_status = 'cancelled'")


def is_completed_with_duration() -> Column:
    """Match completed trips with a non-empty ``[picked_up_at, dropped_off_at)`` interval."""
    return is_completed() & expr("picked_up_at < dropped_off_at")


def has_fraud_indicator() -> Column:
    """Match trips with at least one fraud indicator set. Never evaluates to null."""
    return expr(f"({' OR '.join(FRAUD_INDICATORS)}) IS TRUE")


def is_payment_success() -> Column:
    """Match successful payment attempts."""
    return expr("payment_status = 'success'")


def is_payment_failure() -> Column:
    """Match failed payment attempts. Pending and refunded count as neither success nor failure."""
    return expr("payment_status = 'failed'")


def is_outage(min_failures: int) -> Column:
    """Match provider periods where ``failures`` reach ``min_failures`` and half of ``attempts``."""
    return expr(f"failures >= {min_failures} AND 2 * failures >= attempts")


def in_calendar(date_col: ColumnOrName) -> Column:
    """Match dates within the range of the date dimension."""
    return as_column(date_col).between(CALENDAR_START, CALENDAR_END)


def has(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def explode_by_account(trips_df: DataFrame) -> DataFrame:
    """Unpivot each trip into a rider row and a driver row, dropping null account ids.

    Adds ``account_type`` and ``account_id``; rider and driver ids can overlap.
    """
    stack_sql = (
        "stack(2, 'rider', rider_id, 'driver', driver_id) AS (account_type, account_id)"
    )
    return trips_df.selectExpr("*", stack_sql).filter(has("account_id"))
