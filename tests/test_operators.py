"""Tests for the generic operators against brute-force results on skewed data."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, spark_partition_id

from fareloom.operators.graphs import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from fareloom.operators.joins import KeyFilter, join_lookup
from fareloom.operators.ranks import compute_distribution, percentile
from fareloom.operators.rows import explode_range, latest_per_key, split_periods
from fareloom.operators.sequences import (
    GrandTotal,
    LastNonNull,
    Next,
    Lag,
    RunningTotal,
    collapse_runs,
    build_sequences,
    join_as_of,
)
from fareloom.session import default_settings
from tests.support import get_final_plan, values

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def history():
    """Rows of (key, time, amount), skewed toward key 1 and with long runs of null amounts."""
    rng = random.Random(1)

    def sample_amount(time):
        amounts = [None, Decimal("0.000000001"), Decimal(-2)]
        return None if 100 < time < 300 else rng.choice(amounts)

    return [
        (rng.choice([1, 1, 1, 1, 0, 2, None]), time, sample_amount(time))
        for time in range(400)
    ]


@pytest.fixture(scope="module")
def history_rows(awkward_spark, history):
    shuffled = random.Random(2).sample(history, len(history))
    return awkward_spark.createDataFrame(
        shuffled, "key long, time long, amount decimal(38,9)"
    )


def test_scans_carry_state_across_blocks(history, history_rows):
    scanned = build_sequences(history_rows, ["key"], ["time"]).scan(
        so_far=RunningTotal("amount"),
        overall=GrandTotal("time"),
        known=LastNonNull("amount"),
        before=Lag("time"),
        after=Next("time"),
    )
    expected = []
    for key, time, _ in history:
        times = [t for k, t, _ in history if k == key]
        amounts = [a for k, t, a in history if k == key and t <= time and a is not None]
        prev_time = max((t for t in times if t < time), default=None)
        next_time = min((t for t in times if t > time), default=None)
        expected.append(
            (time, sum(amounts), sum(times), [None, *amounts][-1], prev_time, next_time)
        )
    assert (
        values(scanned.rows, "time", "so_far", "overall", "known", "before", "after")
        == expected
    )


def test_hot_key_is_scanned_by_multiple_tasks(history_rows):
    scanned = (
        build_sequences(history_rows, ["key"], ["time"]).scan(after=Next("time")).rows
    )
    tasks = values(
        scanned.withColumn("task", spark_partition_id()), "key", "task", "after"
    )
    assert len({task for key, task, _ in tasks if key == 1}) >= 3


def test_collapse_runs_merges_across_block_boundaries(history, history_rows):
    expected = []
    for key in (0, 1, 2, None):
        key_rows = (row for row in history if row[0] == key)
        runs = [
            [row[1] for row in run]
            for _, run in groupby(key_rows, key=lambda row: row[2])
        ]
        end_times = [run[0] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, len(run), run[0], end_times[n]) for n, run in enumerate(runs)
        ]
    runs = collapse_runs(history_rows, "key", "time", ["amount"])
    assert values(runs, "key", "run", "row_count", "started_at", "ended_at") == expected


def test_as_of_join_selects_highest_rank_at_or_before_each_row(awkward_spark):
    df = awkward_spark.createDataFrame(
        [(1, 1, 4), (2, 1, 5), (3, 1, 900), (4, 2, 5)], "id long, key long, time long"
    )
    timeline = awkward_spark.createDataFrame(
        [(1, 5, 9, "high"), (1, 5, 1, "low"), (1, 901, 0, "late"), (3, 0, 0, "other")],
        "key long, since long, rank long, value string",
    )
    joined = join_as_of(df, "key", "time", "id", state=timeline)
    assert values(joined, "id", "state") == [
        (1, None),
        (2, "high"),
        (3, "high"),
        (4, None),
    ]


def test_percentiles_match_nearest_rank(history, history_rows):
    distribution = compute_distribution(
        history_rows.withColumn("value", col("time") % 37), ["key"], "value"
    )
    result = distribution.groupBy("key").agg(percentile("value", 90).alias("p90"))
    expected = []
    for key in (0, 1, 2, None):
        sorted_values = sorted(time % 37 for k, time, _ in history if k == key)
        expected.append((key, sorted_values[(90 * len(sorted_values) + 99) // 100 - 1]))
    assert values(result, "key", "p90") == expected


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.none() | st.integers(0, 3), st.integers(0, 3))
    )
)
def test_latest_per_key_ignores_input_order_and_duplicates(spark, rows):
    df = spark.createDataFrame(rows + rows[::-1], "key long, changed long, stamp long")
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is not None, row[1] or 0, row[2])
    )
    expected = list({row[0]: row for row in sorted_rows}.values())
    assert (
        values(latest_per_key(df, ["key"], ["changed", "stamp"]), *df.columns)
        == expected
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-25, 25), st.integers(-25, 25)), min_size=5))
def test_split_periods_has_no_gaps_or_overlaps(spark, periods):
    segments = split_periods(spark.createDataFrame(periods, "start long, end long"), 10)
    covered = [
        (t, row.slot) for row in segments.collect() for t in range(row.start, row.end)
    ]
    assert sorted(covered) == sorted(
        (t, t // 10) for a, b in periods for t in range(a, b)
    )


def test_long_range_is_exploded_by_multiple_tasks(spark):
    ranges = spark.createDataFrame([(1, 100), (7, 7), (5, 4)], "low long, high long")
    exploded = explode_range(ranges, col("low"), col("high"), "n", chunk=8)
    assert values(exploded, "low", "n") == [*((1, n) for n in range(1, 101)), (7, 7)]
    assert (
        len(set(values(exploded.withColumn("task", spark_partition_id()), "task"))) > 2
    )


def test_lookup_join_splits_skewed_partition(awkward_spark):
    df = awkward_spark.range(0, 60_000, numPartitions=16)
    df = df.withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    counts = df.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(awkward_spark, low_skew_thresholds):
        assert "skew=true" in get_final_plan(join_lookup(df, counts, ["key"]))


@pytest.mark.parametrize(("limit", "broadcasts"), [(10_000, True), (1_000, False)])
def test_key_filter_broadcasts_only_when_measured_size_is_within_limit(
    awkward_spark, limit, broadcasts
):
    keys_df = awkward_spark.createDataFrame(
        [("a",), ("a",), (None,), ("x" * 1000,)], "key string"
    )
    df = awkward_spark.createDataFrame([("a",), ("b",), (None,)], "key string")
    filtered_df = KeyFilter(keys_df, limit)(df)
    assert ("BroadcastExchange" in get_final_plan(filtered_df)) == broadcasts
    assert values(filtered_df, "key") == [("a",), (None,)]


def test_key_filter_packs_consecutive_ids_for_broadcast_and_stays_exact(awkward_spark):
    included_ids = [-(2**63), -65, -1, 63, *range(1000, 1500), 2**63 - 1, None]
    excluded_ids = [1 - 2**63, -64, -2, 0, 62, 999, 1500, 2**63 - 2]
    keys_df, df = (
        awkward_spark.createDataFrame([(key,) for key in ids], "key long")
        for ids in (included_ids * 2, included_ids + excluded_ids)
    )
    filtered_df = KeyFilter(keys_df, broadcast_bytes=2_000)(df)
    assert "BroadcastHashJoin" in get_final_plan(filtered_df)
    assert values(filtered_df, "key") == [(key,) for key in included_ids]


@pytest.fixture(scope="module")
def edges():
    """A long chain with a cycle and a hub attached, a separate ring and a sparse random graph."""
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(150)]
    cycle = [(40, 200), (200, 201), (201, 202), (202, 40)]
    hub = [(100, n) for n in range(300, 400)]
    ring = [(500 + n, 500 + (n + 1) % 7) for n in range(7)]
    random_edges = {tuple(sorted(rng.sample(range(600, 660), 2))) for _ in range(50)}
    return chain + cycle + hub + ring + sorted(random_edges)


def compute_shortest_distances(start, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_breadth_first_search(spark, edges):
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = groupby(values(result, "component", "node"), key=lambda row: row[0])
    expected = {tuple(sorted(compute_shortest_distances(a, edges))) for a, _ in edges}
    assert sorted(
        tuple(node for _, node in members) for _, members in components
    ) == sorted(expected)


def test_nearest_sources_match_breadth_first_search(spark, edges):
    sources = [3, 9, 120, 601, 630, 999]
    candidates = [
        (*node_distance, source)
        for source in sources
        for node_distance in compute_shortest_distances(source, edges).items()
    ]
    expected = [
        next(group)
        for _, group in groupby(sorted(candidates), key=lambda candidate: candidate[0])
    ]
    result = find_nearest_sources(
        spark.createDataFrame(edges, "a long, b long"),
        spark.createDataFrame(
            [(source, source) for source in sources], "node long, source long"
        ),
    )
    assert values(result, "node", "distance", "source") == expected


def test_pagerank_propagates_scores_in_proportion_to_edge_weight(spark):
    edges = spark.createDataFrame([(1, 2, 3), (1, 3, 1)], "a long, b long, weight long")
    seeds = spark.createDataFrame([(1, 1.0)], "node long, base double")
    scores = dict(
        values(
            personalized_pagerank(edges, seeds, iterations=2, damping=0.5),
            "node",
            "score",
        )
    )
    assert scores == pytest.approx({1: 0.75, 2: 0.1875, 3: 0.0625})
