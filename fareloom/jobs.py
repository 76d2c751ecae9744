"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fareloom.analytics.drivers import availability, careers
from fareloom.analytics.estimates import extremes, reach
from fareloom.analytics.fraud import accounts, backtest, networks, timing, vehicles
from fareloom.analytics.operations import capacity
from fareloom.analytics.payments import outages, retries, settlement
from fareloom.analytics.revenue import pricing, subtotals, trends
from fareloom.analytics.riders import funnel, retention, value
from fareloom.incremental import loads, restatement
from fareloom.ml import anomalies, demand, elasticity, payments, riders, segments, trips
from fareloom.plans import jobs as single_relations
from fareloom.quality import (
    audits,
    freshness,
    profiles,
    reconciliation,
    reports,
    violations,
)
from fareloom.sources import landing
from fareloom.streaming import current, sessions, unpaid, windows
from fareloom.warehouse import (
    auditing,
    build,
    compaction,
    erasure,
    export,
    history,
    replay,
    run,
)

Job = Callable[..., DataFrame]

_MODULES_BY_AREA = {
    "Warehouse": (
        run,
        landing,
        build,
        auditing,
        replay,
        export,
        history,
        compaction,
        erasure,
    ),
    "Single relations": (single_relations,),
    "Quality": (reports, violations, freshness, profiles, reconciliation, audits),
    "Incremental": (loads, restatement),
    "Streaming": (current, windows, unpaid, sessions),
    "Revenue": (trends, subtotals, pricing),
    "Payments": (settlement, retries, outages),
    "Riders": (retention, value, funnel),
    "Drivers and operations": (availability, careers, capacity),
    "Fraud": (accounts, timing, vehicles, networks, backtest),
    "Estimates": (reach, extremes),
    "Models": (trips, payments, riders, demand, segments, anomalies, elasticity),
}


def _discover_jobs(module) -> dict[str, Job]:
    """Find public functions defined in ``module`` that take ``spark`` and ``source`` first."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS_BY_AREA: dict[str, dict[str, Job]] = {
    area: {
        name: job for module in modules for name, job in _discover_jobs(module).items()
    }
    for area, modules in _MODULES_BY_AREA.items()
}
JOBS: dict[str, Job] = {
    name: job for jobs in JOBS_BY_AREA.values() for name, job in jobs.items()
}
