"""Evaluate predictions against actuals, and store the predictions and metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from fareloom.functions.money import coalesce_zero, safe_divide
from fareloom.storage import join_path, store_table

# Probabilities are binned to keep the ranking table for ROC AUC small.
_PROBABILITY_BINS = 10_000


def store_classification(
    scored: DataFrame, label_col: str, output_dir: str
) -> DataFrame:
    """Store rows with a ``probability`` of ``label_col``, plus calibration metrics and ROC AUC."""
    predictions = store_table(scored, join_path(output_dir, "predictions"))
    bins = predictions.groupBy(
        F.round(col("probability") * _PROBABILITY_BINS).alias("step")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum("probability").alias("expected"),
        expr(f"sum(pow(probability - int({label_col}), 2)) AS squared_error"),
    )
    # Each positive ranks above all negatives in lower bins; ties within a bin count as half.
    concordant_pairs = """
        aggregate(
            array_sort(collect_list(struct(step, positives, negatives))),
            named_struct('pairs', 0D, 'below', 0L),
            (so_far, next) -> named_struct(
                'pairs', so_far.pairs + next.positives * (so_far.below + next.negatives / 2),
                'below', so_far.below + next.negatives
            )
        ).pairs
    """
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    row_count = positives + negatives
    metrics = bins.select(
        coalesce_zero(row_count).alias("scored_rows"),
        safe_divide(positives, row_count).alias("observed_share"),
        safe_divide(F.sum("expected"), row_count).alias("mean_probability"),
        safe_divide(F.sum("squared_error"), row_count).alias("brier_score"),
        safe_divide(safe_divide(expr(concordant_pairs), positives), negatives).alias(
            "roc_auc"
        ),
    )
    store_table(metrics, join_path(output_dir, "quality"))
    return predictions


def store_regression(
    scored: DataFrame, label_col: str, prediction_col: str, output_dir: str
) -> DataFrame:
    """Store regression predictions along with their bias and error metrics."""
    predictions = store_table(scored, join_path(output_dir, "predictions"))
    metrics = predictions.selectExpr(
        f"{prediction_col} - double({label_col}) AS error"
    ).selectExpr(
        "count(1) AS scored_rows",
        "avg(error) AS bias",
        "avg(abs(error)) AS mean_absolute_error",
        "approx_percentile(abs(error), 0.5) AS median_absolute_error",
        "sqrt(avg(error * error)) AS root_mean_squared_error",
    )
    store_table(metrics, join_path(output_dir, "quality"))
    return predictions
