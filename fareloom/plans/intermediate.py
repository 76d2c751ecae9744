"""Business logic: trip revenue, fraud indicators and lifetime totals.

Every join is one-to-one: the many side is first aggregated to the join key, with a partial
aggregate before the shuffle. A hot key, such as a trip with many payment retries or an account
with a large share of all trips, therefore reaches the join as a single row.
"""

from pyspark.sql import DataFrame

from fareloom.functions.money import net_revenue_sql
from fareloom.functions.times import MINUTE, elapsed_sql
from fareloom.plans.staging import stg_trips

# A surge multiplier strictly above this is a fraud indicator.
EXTREME_SURGE = 10

PAYMENTS_SQL = """
    SELECT *,
           payment_count > 1 AS multiple_payment_attempts_flag,
           successful_payment_count > 1 AS duplicate_successful_payment_flag
    FROM (
        SELECT trip_id,
               count(1) AS payment_count,
               count_if(succeeded) AS successful_payment_count,
               nvl(sum(payment_amount) FILTER (WHERE succeeded), 0) AS successful_payment_amount,
               nvl(sum(payment_fee) FILTER (WHERE succeeded), 0) AS successful_payment_fee,
               count_if(payment_status = 'failed') AS failed_payment_count
        FROM (SELECT *, payment_status = 'success' AS succeeded FROM {stg_payments})
        GROUP BY trip_id
    )
"""

# The staging columns before the corporate flag. Any columns after it are passed through unchanged.
_LEADING_COLUMNS_SQL = ", ".join(
    stg_trips.columns[: stg_trips.columns.index("is_corporate_trip")]
)

TRIPS_SQL = f"""
    SELECT {_LEADING_COLUMNS_SQL},
           is_corporate_trip AS corporate_trip_flag,
           trip.* EXCEPT ({_LEADING_COLUMNS_SQL}, is_corporate_trip),
           {elapsed_sql("picked_up_at", "dropped_off_at", MINUTE)} AS trip_duration_minutes,
           nvl(paid.successful_payment_amount, 0) AS successful_payment_amount,
           nvl(paid.successful_payment_fee, 0) AS successful_payment_fee,
           nvl(paid.failed_payment_count, 0) AS failed_payment_count,
           paid.multiple_payment_attempts_flag IS TRUE AS multiple_payment_attempts_flag,
           paid.duplicate_successful_payment_flag IS TRUE AS duplicate_successful_payment_flag,
           {net_revenue_sql("paid.successful_payment_amount", "paid.successful_payment_fee")}
               AS net_revenue,
           (paid.failed_payment_count > 0) IS TRUE AND trip_status = 'completed'
               AS failed_payment_on_completed_trip,
           surge_multiplier > {EXTREME_SURGE} AS extreme_surge_flag
    FROM {{stg_trips}} AS trip LEFT JOIN {{int_payments}} AS paid USING (trip_id)
"""


def _lifetime_metric_sql(
    accounts: str, key: str, columns: str, measure: str, name: str
) -> str:
    """Build SQL that aggregates ``measure`` over each account's completed trips, or 0 if none."""
    return f"""
        SELECT {columns}, nvl(lifetime.measure, 0) AS {name}
        FROM {{{accounts}}} AS account
        LEFT JOIN (
            SELECT {key} AS account_id, {measure} AS measure
            FROM {{int_trips}}
            WHERE trip_status = 'completed'
            GROUP BY {key}
        ) AS lifetime ON lifetime.account_id = account.{key}
    """


DRIVERS_SQL = _lifetime_metric_sql(
    accounts="stg_drivers",
    key="driver_id",
    columns="account.*",
    measure="count(1)",
    name="driver_lifetime_trips",
)
RIDERS_SQL = _lifetime_metric_sql(
    accounts="stg_riders",
    key="rider_id",
    columns="rider_id, referral_code, signup_date",
    measure="sum(net_revenue)",
    name="rider_lifetime_value",
)

# Listed in dependency order for view creation.
INTERMEDIATE_SQL = {
    "int_payments": PAYMENTS_SQL,
    "int_trips": TRIPS_SQL,
    "int_drivers": DRIVERS_SQL,
    "int_riders": RIDERS_SQL,
}


def int_payments(payments: DataFrame) -> DataFrame:
    """Aggregate staged payments to one row per trip id, with attempt counts and settled amounts.

    All successful payments are summed, so a duplicate charge is both flagged and included in the
    total. Currencies are not converted. Payments with a null trip id are grouped into one row.
    """
    return payments.sparkSession.sql(PAYMENTS_SQL, stg_payments=payments)


def int_trips(trips: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Enrich each staged trip with payment totals, duration, net revenue and fraud indicators.

    Revenue comes only from successful payments, never from the fare. An indicator that depends on
    a missing status or surge is null rather than false.
    """
    return trips.sparkSession.sql(
        TRIPS_SQL, stg_trips=trips, int_payments=payment_totals
    )


def int_drivers(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Return every staged driver with their number of completed trips."""
    return drivers.sparkSession.sql(DRIVERS_SQL, stg_drivers=drivers, int_trips=trips)


def int_riders(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """Return every staged rider with the net revenue of their completed trips."""
    return riders.sparkSession.sql(RIDERS_SQL, stg_riders=riders, int_trips=trips)
