"""Store visits sessionized from server logs, for attribution without an analytics service."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tilltrace.functions.days import utc_day
from tilltrace.operators.visits import (
    MAX_GAP_MINUTES,
    server_log_visits,
    visits_to_touches,
)
from tilltrace.operators.web import filter_lookback
from tilltrace.plans.inputs import Inputs
from tilltrace.sinks.store import Store


def write_visits(
    inputs: Inputs, store: Store, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Overwrite the `visits` table, partitioned by UTC `end_day`, and return it."""
    table = store.table("visits", "end_day")
    visits = server_log_visits(
        inputs.raw.server_hits, inputs.sites, inputs.rules, max_gap_minutes
    )
    table.replace(visits.withColumn("end_day", utc_day("ended_at")))
    return table.read()


def touches_from_visits(inputs: Inputs, store: Store, as_of: date) -> DataFrame:
    """A `WebSource` that reads stored visits, pruning partitions before the lookback window."""
    lookback = inputs.rules.lookback_days
    visits = store.table("visits", "end_day").read()
    recent_visits = visits.filter(visits["end_day"] > as_of - timedelta(lookback))
    return filter_lookback(visits_to_touches(recent_visits), as_of, lookback, "date")
