"""Publish the abandoned-cart remarketing audience and the suppression list of buyers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tilltrace.analysis.browsing import remarketing_audience
from tilltrace.plans.inputs import Inputs
from tilltrace.sinks.folders import short_lived_scratch
from tilltrace.sinks.store import Store


def write_audiences(inputs: Inputs, store: Store, as_of: date) -> DataFrame:
    """Overwrite the `list=audience` and `list=suppression` partitions of `remarketing`.

    Both are published in one atomic commit, so each visitor is always on exactly one list.
    """
    table = store.table("remarketing", "list")
    with short_lived_scratch(store.spark):
        visitors = remarketing_audience(
            inputs.orders,
            inputs.touches,
            inputs.raw.web_events,
            inputs.sites,
            as_of,
            inputs.rules,
        )
        list_name = when(col("bought"), "suppression").otherwise("audience")
        table.replace(visitors.withColumn("list", list_name))
    return table.read().drop("list")
