"""Linear and logistic regression over numeric and high-cardinality categorical features.

Categorical features such as the rider ID are target encoded: each value is replaced by the
difference between its label mean and the global mean, shrunk towards zero for rare values
(Micci-Barreca, 2001). The encodings are stored in tables and joined, because MLlib's encoders would
collect every rider into one process. MLlib then fits the few remaining weights.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, isnotnull

from fareloom.concurrency import run_concurrently
from fareloom.operators.joins import join_lookup
from fareloom.storage import join_path, read_json, store_table, write_json

# Smoothing strength: at this many rows, the category and global means have equal weight.
_PRIOR_ROWS = 20
_RIDGE_PENALTY = 0.003

# Floating-point sums depend on task completion order. For reproducibility, labels are summed as
# decimals and weights are rounded to a precision much coarser than the floating-point error.
_DECIMAL_TYPE = "decimal(18,6)"
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class LinearModel:
    """A linear or logistic model specification. ``label`` and ``features`` are SQL expressions.

    Null features are imputed as 0, and null or unseen categories are encoded as 0.
    """

    label: str
    features: Mapping[str, str]
    categories: Sequence[str] = ()
    logistic: bool = False

    def train(self, train_df: DataFrame, path: str) -> None:
        """Fit the model and save it to ``path``. Scans ``train_df`` several times."""
        labelled = train_df.selectExpr(
            "*", f"CAST({self.label} AS {_DECIMAL_TYPE}) AS _label"
        )
        mean, label_varies = labelled.selectExpr(
            "nvl(double(avg(_label)), 0D)", "min(_label) < max(_label)"
        ).first()
        label_stats = run_concurrently(
            train_df.sparkSession,
            self.categories,
            lambda name: store_table(
                _aggregate_labels(labelled, name), join_path(path, name)
            ),
        )
        labelled = _with_target_encoding(
            labelled, label_stats, mean, own_label=col("_label")
        )

        intercept, weights = (
            self._fit(labelled) if label_varies else (self._link(mean), {})
        )
        params = {"mean": mean, "intercept": intercept, "weights": weights}
        write_json(train_df.sparkSession, join_path(path, "weights.json"), params)

    def predict(self, df: DataFrame, path: str) -> DataFrame:
        """Add a ``prediction`` column using the model saved at ``path``. Labels are not read."""
        spark = df.sparkSession
        params = read_json(spark, join_path(path, "weights.json"))
        if params is None:
            raise FileNotFoundError(f"No model is saved at {path}.")
        label_stats = {
            name: spark.read.parquet(join_path(path, name)) for name in self.categories
        }
        encoded = _with_target_encoding(df, label_stats, params["mean"])

        inputs = self._inputs()
        terms = (
            f"{weight!r}D * {inputs[name]}"
            for name, weight in params["weights"].items()
        )
        score = expr(" + ".join([f"{params['intercept']!r}D", *terms]))
        prediction = 1 / (1 + exp(-score)) if self.logistic else score
        return encoded.select(*df.columns, prediction.alias("prediction"))

    def _inputs(self) -> dict[str, str]:
        effects = {f"{name}_effect": f"{name}_effect" for name in self.categories}
        inputs = {**self.features, **effects}
        return {name: f"nvl(double({sql}), 0D)" for name, sql in inputs.items()}

    def _link(self, mean: float) -> float:
        if not self.logistic:
            return mean
        probability = min(max(mean, 0.001), 0.999)
        return math.log(probability / (1 - probability))

    def _fit(self, labelled: DataFrame) -> tuple[float, dict[str, float]]:
        inputs = self._inputs()
        vectors = labelled.select(
            col("_label").cast("double").alias("label"),
            array_to_vector(expr(f"array({', '.join(inputs.values())})")).alias(
                "features"
            ),
        )
        if self.logistic:
            estimator = LogisticRegression(regParam=_RIDGE_PENALTY)
        else:
            estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
        try:
            model = estimator.fit(vectors.persist())
        finally:
            vectors.unpersist()
        raw_params = (model.intercept, *model.coefficients)
        intercept, *weights = (
            round(float(value), _WEIGHT_DECIMALS) for value in raw_params
        )
        return intercept, dict(zip(inputs, weights))


def _aggregate_labels(labelled: DataFrame, category_col: str) -> DataFrame:
    return (
        labelled.filter(isnotnull(category_col))
        .groupBy(category_col)
        .agg(
            F.sum("_label").cast("double").alias("label_sum"),
            count("*").alias("label_count"),
        )
    )


def _with_target_encoding(
    df: DataFrame,
    label_stats: Mapping[str, DataFrame],
    mean: float,
    own_label: Column | None = None,
) -> DataFrame:
    """Target encode each category. Pass ``own_label`` for leave-one-out encoding in training."""
    label_sum = col("label_sum")
    label_count = col("label_count")
    if own_label is not None:
        label_sum = label_sum - own_label
        label_count = label_count - 1
    effect = (label_sum - label_count * mean) / (label_count + _PRIOR_ROWS)
    for name, stats_df in label_stats.items():
        df = join_lookup(df, stats_df, [name]).select(
            *df.columns, effect.alias(f"{name}_effect")
        )
    return df
