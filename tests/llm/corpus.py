"""Helpers for building and checking test documents. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "doc",
    "key",
    "found",
    "content",
    "lines",
    "runs",
    "start",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "He's  said:\tdon't\r\n 'twas 12,345.6 \x00 \x1f \x85 ok ",
    "Ünï  \N{NO-BREAK SPACE} é \N{IDEOGRAPHIC SPACE} 乗車 İstanbul “🚕🚕” <|endoftext|>  \n",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text from a vocabulary of a few hundred words."""
    syllables = ["ka", "lo", "mi", "né", "ru", "to", "Ve"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs and add ``COLLIDING_COLUMNS``."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Enumerate texts, then add edge-case texts, a null id, a duplicate id and a duplicate row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, "no id at all"),
        (0, "another text under the first id"),
        rows[-1],
    ]


def check_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that ``COLLIDING_COLUMNS`` are unchanged and return ``columns`` as sorted rows."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def reference_component_ids(ids: list, has_edge) -> list:
    """Return the minimum id in each node's connected component, computed by brute force."""
    components = [{node} for node in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
