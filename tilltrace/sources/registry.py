"""The site registry, which maps each site to its analytics view and tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_distinct, expr

MAX_BROADCAST_SITES = 100_000


class RegistryError(ValueError):
    """The registry is invalid: joining to it would drop or duplicate rows."""


def prepare_site_registry(
    sites: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_SITES
) -> DataFrame:
    """Validate the site registry and prepare it for joins.

    Rejects nulls, duplicate sites and duplicate views. The same pass counts the rows: a small
    registry gets a broadcast hint, and a larger one is left to a shuffle join.
    """
    counts = sites.agg(
        count("*").alias("rows"),
        expr("count(view_id, site, tracker)").alias("complete"),
        count_distinct("site").alias("site"),
        count_distinct("view_id").alias("view_id"),
    ).first()
    if counts["complete"] < counts["rows"]:
        raise RegistryError("the site registry has null values")
    for column in ("site", "view_id"):
        if counts[column] < counts["rows"]:
            raise RegistryError(f"the site registry repeats a {column}")
    return broadcast(sites) if counts["rows"] <= max_broadcast_rows else sites
