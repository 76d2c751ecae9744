"""Rider segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from fareloom import periods
from fareloom.analytics.riders.value import rider_activity
from fareloom.concurrency import run_concurrently
from fareloom.plans.relations import Source, resolve_relations
from fareloom.storage import join_path, materialize, store_table, write_json

_RFM_COLUMNS = ("recency_days", "trips", "net_revenue")

# Centroids are fitted to the non-empty cells of a grid with this resolution. The cell count stays
# small for any number of riders, and fixed partitioning makes initialisation deterministic.
_CELLS_PER_STDDEV = 20
_CELL_PARTITIONS = 4
_NUM_INITIALIZATIONS = 3


def rider_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = periods.REPORTING_DATE,
    segments: int = 5,
) -> DataFrame:
    """Assign each rider with a completed trip to a segment, numbered in ascending order of value.

    Features are the standardised log1p of each RFM metric, with negative revenue clipped to 0. The
    scaling statistics and each segment's centroid and size are stored in ``model.json``.
    """
    tables = resolve_relations(spark, source)
    output_dir = join_path(tables.output_folder(output), "rider_segments")
    riders = materialize(rider_activity(tables["fct_trips"], as_of))

    scaling = _compute_scaling_stats(riders)
    features = [
        (_log_transform(name) - s["mean"]) / s["deviation"]
        for name, s in scaling.items()
    ]
    centroids = _fit_centroids(riders, features, segments)
    assignments = store_table(
        riders.withColumn("segment", _nearest_centroid(features, centroids)),
        join_path(output_dir, "riders"),
    )

    sizes = dict(assignments.groupBy("segment").count().collect())
    summaries = [
        {
            "segment": idx,
            "centre": dict(zip(_RFM_COLUMNS, centroid)),
            "riders": sizes.get(idx, 0),
        }
        for idx, centroid in enumerate(centroids)
    ]
    write_json(
        spark,
        join_path(output_dir, "model.json"),
        {"scaling": scaling, "segments": summaries},
    )
    return assignments


def _log_transform(measure: str) -> Column:
    return expr(f"log1p(greatest(double({measure}), 0))")


def _compute_scaling_stats(riders: DataFrame) -> dict[str, dict[str, float]]:
    """Compute each log feature's mean and stddev, rounded to remove summation-order noise."""
    moments = riders.select(
        *(
            struct(avg(_log_transform(name)), stddev_pop(_log_transform(name)))
            for name in _RFM_COLUMNS
        )
    ).first()
    return {
        name: {
            "mean": round(mean or 0.0, 8),
            "deviation": round(stddev or 0.0, 8) or 1.0,
        }
        for name, (mean, stddev) in zip(_RFM_COLUMNS, moments)
    }


def _fit_centroids(
    riders: DataFrame, features: list[Column], segments: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from several k-means runs, sorted by ascending value."""
    cell = array(
        *(
            F.round(feature * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV
            for feature in features
        )
    )
    cells = (
        riders.groupBy(cell.alias("cell"))
        .agg(count("*").alias("riders"))
        .repartition(_CELL_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .select(array_to_vector(col("cell")).alias("features"), "riders")
        .persist()
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=segments, seed=seed, weightCol="riders", tol=0.01).fit(cells)
        centroids = [centroid.round(6).tolist() for centroid in model.clusterCenters()]
        return float(f"{model.summary.trainingCost:.6g}"), centroids

    try:
        if cells.count() <= segments:
            centroids = [row.features.toArray().tolist() for row in cells.collect()]
        else:
            _, centroids = min(
                run_concurrently(
                    riders.sparkSession, range(_NUM_INITIALIZATIONS), fit_kmeans
                ).values()
            )
    finally:
        cells.unpersist()
    return sorted(centroids, key=lambda centroid: centroid[::-1]) or [
        [0.0] * len(features)
    ]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    candidates = (
        struct(
            sum(
                (feature - coord) ** 2 for feature, coord in zip(features, centroid)
            ).alias("distance"),
            lit(idx).alias("segment"),
        )
        for idx, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))["segment"]
