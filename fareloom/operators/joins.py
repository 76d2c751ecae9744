"""Joins for large tables with potentially skewed keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lead, shiftright

# Maximum size of a broadcast key set, and the estimated size of one key in a hash table.
BROADCAST_THRESHOLD_BYTES = 128 * 1024 * 1024
_BYTES_PER_KEY = 64
# Maximum number of id ranges pushed down to a scan.
_MAX_PUSHDOWN_RANGES = 64


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup if its measured size allows, and otherwise splits
    partitions skewed by hot keys. Splitting requires a dedicated shuffle on both sides, which a
    plain join lacks if the lookup was just grouped by the same key. The null-safe comparison
    hashes differently from the bare key, so it always forces that shuffle.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class KeyFilter:
    """Filters tables to a set of keys, avoiding a shuffle if the set is small enough to broadcast.

    Id sets that exceed the threshold are packed into 64-bit masks and measured again. Most ids in
    a load are new and consecutive, so this fits up to 64 times as many with no false positives.
    If the last key column is an id, range predicates covering the set are also pushed down to the
    scan, which enables file and page skipping on a table sorted by that id.
    """

    def __init__(
        self, keys: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
    ):
        self._keys = keys
        self._broadcast_bytes = broadcast_bytes

    @property
    def is_small(self) -> bool:
        """Whether the keys can be broadcast, either directly or as bitmasks."""
        return self._keys_fit or self._masks is not None

    def __call__(self, rows: DataFrame) -> DataFrame:
        key_columns = self._keys.columns
        if not self.is_small:
            return join_lookup(rows, self._keys.distinct(), key_columns, "left_semi")
        rows = rows.filter(self._covering_ranges)
        if self._keys_fit:
            return join_lookup(rows, broadcast(self._keys), key_columns, "left_semi")
        word, bit = _bitmask_position_sql(*key_columns)
        is_bit_set = expr(f"{word} <=> _word AND (_mask & {bit}) != 0")
        return rows.join(broadcast(self._masks), is_bit_set, "left_semi")

    @cached_property
    def _covering_ranges(self) -> str:
        """A SQL range predicate that covers a small id set and excludes its widest gaps."""
        key, data_type = self._keys.dtypes[-1]
        if data_type != "bigint":
            return "true"
        buckets = self._keys.groupBy(shiftright(key, 6)).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        gaps = buckets.withColumn("next", lead("low").over(Window.orderBy("low")))
        # The null bucket and the last bucket have a null gap width and must always be collected.
        gap_width = expr("double(next) - double(high)")
        sorted_gaps = gaps.withColumn(
            "lowest", F.min("low").over(Window.orderBy("low"))
        ).orderBy(gap_width.desc_nulls_first())
        top_gaps = sorted_gaps.take(_MAX_PUSHDOWN_RANGES)
        splits = sorted(
            (gap.high, gap.next, gap.lowest) for gap in top_gaps if gap.high is not None
        )
        starts = [
            *(min_id for _, _, min_id in splits[:1]),
            *(next_id for _, next_id, _ in splits),
        ]
        ranges = [
            f"{key} >= {low}L AND {key} <= {split[0]}L"
            for low, split in zip(starts, splits)
        ]
        return _balanced_or_sql(
            [*ranges, f"{key} IS NULL" if len(splits) < len(top_gaps) else "false"]
        )

    @cached_property
    def _keys_fit(self) -> bool:
        return self._fits(self._keys)

    @cached_property
    def _masks(self) -> DataFrame | None:
        """The keys as bitmasks, or None if they are not ids or are still too large to broadcast."""
        if [data_type for _, data_type in self._keys.dtypes] != ["bigint"]:
            return None
        word, bit = _bitmask_position_sql(*self._keys.columns)
        masks = self._keys.groupBy(expr(f"{word} AS _word")).agg(
            expr(f"bit_or({bit}) _mask")
        )
        return masks if self._fits(masks) else None

    def _fits(self, df: DataFrame) -> bool:
        string_columns = (
            name for name, data_type in df.dtypes if data_type == "string"
        )
        string_bytes_sql = "".join(
            f" + nvl(octet_length({name}), 0)" for name in string_columns
        )
        (size_bytes,) = df.selectExpr(
            f"nvl(sum({_BYTES_PER_KEY}{string_bytes_sql}), 0)"
        ).first()
        return size_bytes <= self._broadcast_bytes


def _bitmask_position_sql(key: str) -> tuple[str, str]:
    """Return SQL for an id's word index and its bit in that word. A null id has a null index."""
    return f"shiftright({key}, 6)", f"shiftleft(1L, int(nvl({key}, 0) & 63))"


def _balanced_or_sql(conditions: Sequence[str]) -> str:
    """Combine conditions with OR as a balanced tree, which the planner can traverse quickly."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return f"({_balanced_or_sql(conditions[:mid])}) OR ({_balanced_or_sql(conditions[mid:])})"
