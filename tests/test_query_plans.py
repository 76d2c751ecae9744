"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from fareloom import Relations
from fareloom.jobs import JOBS
from tests.support import get_final_plan


def test_staging_partially_deduplicates_before_single_shuffle(awkward_spark, hostile):
    plan = get_final_plan(Relations(awkward_spark, hostile)["stg_trips"])
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "PushedFilters: [IsNotNull(trip_id)]" in pre_shuffle_plan


def test_fact_join_reuses_staging_partitioning(awkward_spark, hostile):
    plan = get_final_plan(Relations(awkward_spark, hostile)["fct_trips"])
    assert plan.count("Exchange hashpartitioning") == 3


def test_dim_driver_does_not_read_payments_or_fares(awkward_spark, hostile):
    plan = get_final_plan(Relations(awkward_spark, hostile)["dim_driver"])
    assert "payment_id" not in plan and "actual_fare" not in plan


def test_leaderboard_limits_rows_per_city_before_ranking(awkward_spark, hostile):
    plan = get_final_plan(JOBS["driver_leaderboard"](awkward_spark, hostile))
    assert re.search(r"WindowGroupLimit \[city_id.* 10, Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "quality_marts",
        "collusion_pairs",
        "overlapping_driver_trips",
        "trip_driver_state",
        "approx_city_rider_overlap",
        "feed_schema_drift",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(awkward_spark, hostile, name):
    plan = get_final_plan(JOBS[name](awkward_spark, hostile))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
