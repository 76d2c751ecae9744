"""Per-city trip anomaly detection, independent of the rule-based fraud indicators.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). It is unsupervised and
makes no assumption about a signal's distribution, which suits surge, where nearly every value is 1.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    log,
    map_from_entries,
    struct,
    when,
)

from fareloom.functions.times import SECOND, elapsed_sql
from fareloom.operators.joins import join_lookup
from fareloom.plans.relations import Source, resolve_relations
from fareloom.plans.terms import is_completed, has_fraud_indicator
from fareloom.storage import join_path, materialize, store_table

# Smoothing strength: at this many trips, the city and global histograms have equal weight.
_PRIOR_TRIPS = 200

# Bins with at least this fraction of the modal bin's frequency are considered normal and score 0.
_NORMAL_SHARE = 0.05


def _log_bin_sql(value: str) -> str:
    """Return SQL that bins by powers of sqrt(2), plus null and non-positive bins (under 150 total)."""
    bin_sql = f"least(greatest(round(2 * log2({value})), -64), 64)"
    return f"int(CASE WHEN {value} IS NULL THEN -100 WHEN {value} <= 0 THEN -99 ELSE {bin_sql} END)"


def _safe_divide_sql(amount: str, divisor: str) -> str:
    return f"try_divide(double({amount}), double({divisor}))"


_BASE_FARE = _safe_divide_sql("actual_fare_amount", "greatest(surge_multiplier, 1)")
_SIGNALS = {
    "fare": _log_bin_sql(_BASE_FARE),
    "fare_to_quote": _log_bin_sql(
        _safe_divide_sql("actual_fare_amount", "estimated_fare_amount")
    ),
    "fare_per_minute": _log_bin_sql(
        _safe_divide_sql(_BASE_FARE, "trip_duration_minutes + 1")
    ),
    "duration": _log_bin_sql("trip_duration_minutes"),
    "pickup_wait": _log_bin_sql(elapsed_sql("requested_at", "picked_up_at", SECOND)),
    "surge": _log_bin_sql("surge_multiplier"),
    # A collected amount of zero is only normal for cash trips.
    "collected_to_fare": _log_bin_sql(
        "if(payment_method = 'cash' AND successful_payment_amount = 0, 1, "
        f"{_safe_divide_sql('successful_payment_amount', 'actual_fare_amount')})"
    ),
    "failed_payments": _log_bin_sql("failed_payment_count"),
}


def trip_anomaly_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    review_above: float = 6.0,
) -> DataFrame:
    """Score every completed trip by how rare its fare, times, surge and payments are in its city.

    Each signal contributes the log of how many times rarer the trip's value is than a normal one,
    so a typical trip scores 0. ``main_signal`` is the top contributor. ``needs_review`` flags trips
    that score above ``review_above`` but have no rule-based fraud indicator. The per-city
    histograms are stored as ``city_profiles``.
    """
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "trip_anomalies")
    trips = materialize(
        tables["fct_trips"]
        .filter(is_completed())
        .withColumn("flagged", has_fraud_indicator())
        .selectExpr(
            "trip_id",
            "city_id",
            "flagged",
            *(f"{v} AS {k}" for k, v in _SIGNALS.items()),
        )
    )
    profiles = store_table(
        _build_city_profiles(trips), join_path(output_dir, "city_profiles")
    )

    # Collapse the profiles to one small row per city, so a single join covers all signals.
    entries = struct("bin", "surprise")
    score_maps = (
        map_from_entries(collect_list(when(col("signal") == name, entries))).alias(
            f"{name}_surprises"
        )
        for name in _SIGNALS
    )
    city_lookup = profiles.filter("surprise > 0").groupBy("city_id").agg(*score_maps)
    signal_scores = join_lookup(trips, city_lookup, ["city_id"]).selectExpr(
        "trip_id",
        "city_id",
        "flagged",
        *(f"nvl({s}_surprises[{s}], 0) AS {s}" for s in _SIGNALS),
    )
    score_structs = ", ".join(
        f"struct({name} AS surprise, '{name}' AS signal)" for name in _SIGNALS
    )
    return signal_scores.selectExpr(
        "trip_id",
        "city_id",
        f"{' + '.join(_SIGNALS)} AS anomaly_score",
        f"if(anomaly_score > 0, greatest({score_structs}).signal, NULL) AS main_signal",
        "flagged",
        f"anomaly_score > {review_above} AND NOT flagged AS needs_review",
    )


def _build_city_profiles(trips: DataFrame) -> DataFrame:
    """Compute the outlier score (``surprise``) per city, signal and bin.

    Small cities are smoothed towards the global histogram. The window functions run over
    aggregated bins, not individual trips.
    """
    bin_counts = (
        trips.unpivot("city_id", list(_SIGNALS), "signal", "bin")
        .groupBy("city_id", "signal", "bin")
        .agg(count("*").alias("trips"))
    )
    global_count = F.sum("trips").over(Window.partitionBy("signal", "bin"))
    global_share = global_count / F.sum("trips").over(Window.partitionBy("signal"))
    weight = col("weight")
    log_rarity = log(
        F.max(weight).over(Window.partitionBy("city_id", "signal")) / weight
    )
    return (
        bin_counts.withColumn("weight", col("trips") + _PRIOR_TRIPS * global_share)
        .withColumn(
            "surprise", greatest(log_rarity + math.log(_NORMAL_SHARE), lit(0.0))
        )
        .drop("weight")
    )
