"""Registry of jobs, streams and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from airtally.plans import (
    audits,
    business,
    consumers,
    drills,
    intake,
    live,
    modelling,
    repairs,
    service,
)
from airtally.streaming import alerts, keyed, order_feed, pairing, rebuild, totals

AREAS = (live, drills, business, intake, consumers, repairs, audits, service, modelling)
# Streams that can run alongside the monitor.
STREAMS = (
    order_feed.OrderFeed,
    keyed.OrderState,
    keyed.SubscriberSessions,
    pairing.SubmitPairing,
    totals.ProvinceMinuteTotals,
    totals.DistinctMinuteTotals,
    totals.SlidingFailureRate,
    totals.ClosedHours,
    totals.CorrectedProvinceTotals,
    totals.FailureHistory,
    rebuild.ArchiveThenLive,
    alerts.LiveAlerts,
)

_SQL = resources.files("airtally.plans") / "sql"
# A stream's final result must match the equivalent batch job, regardless of micro-batch boundaries.
_SQL_ALIASES = {
    "stream_day_totals": "day_totals",
    "stream_all_indicators": "indicator_rollup",
    "stream_order_table": "base_measures",
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job: str) -> str | None:
    """Return the job's DuckDB reference query over the input tables, or None if it has no fixed expected result."""
    sql_file = _SQL / f"{_SQL_ALIASES.get(job, job)}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs for messages, orders and stored state to a DuckDB query."""
    return f"{(_SQL / 'shared_terms.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
