"""Build conversion events from attributed orders and identify those pending delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, lit, struct, zeroifnull

from tilltrace.functions.days import utc_day
from tilltrace.functions.numbers import round_to_bigint
from tilltrace.operators.attribution import filter_matched
from tilltrace.operators.skew import lookup_join, number_rows, salted_lookup_join
from tilltrace.rules import EVENT_KEY, HTTP_OK, LIVE_CATEGORY
from tilltrace.sinks.folders import materialize
from tilltrace.sources import schemas

_DOCUMENT_DAY_KEY = ["label", "run_date", "tracker", "category"]


def lookup_tracker(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the `tracker` of each row's site; null if the site is not registered."""
    return df.join(sites.select("site", "tracker"), "site", "left")


def round_amounts(df: DataFrame, column: str = "amount") -> DataFrame:
    """Add the event `value`: the amount rounded to an integer."""
    return df.withColumn("value", round_to_bigint(col(column)))


def conversion_events(
    attributed: DataFrame,
    sites: DataFrame,
    category: str = LIVE_CATEGORY,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one event per matched order, with `order_day` as its `run_date`. Duplicates are kept.

    `extra_columns` lists additional columns to pass through.
    """
    return round_amounts(lookup_tracker(filter_matched(attributed), sites)).select(
        col("order_day").alias("run_date"),
        "tracker",
        "cid",
        lit(category).alias("category"),
        col("cid").alias("action"),
        col("doc").alias("label"),
        "value",
        *extra_columns,
    )


def number_occurrences(
    events: DataFrame, by_day: bool = False, stored: bool = False
) -> DataFrame:
    """Add an `occurrence` number to distinguish events with the same day, tracker and label.

    With `by_day`, each output partition holds only a few days, ready for a date-partitioned write.
    Set `stored` if the events come directly from a table and are cheap to rescan.
    """
    # Spark sorts on a prefix of the first column, and labels have higher cardinality than days.
    leading_columns = ["run_date", "label"] if by_day else ["label", "run_date"]
    partition_key = [*leading_columns, "tracker", "category"]
    sort_key = ["value", "cid"]
    numbered = number_rows(
        events, partition_key, sort_key, "occurrence", by_day, stored
    )
    return numbered.withColumn("occurrence", col("occurrence").cast("int"))


def continue_occurrences(events: DataFrame, previous_events: DataFrame) -> DataFrame:
    """Add `occurrence`, preserving the numbers already assigned in `previous_events`.

    Events are matched on day, tracker, category, label and value; the visitor ID may have changed.
    New events are numbered after the highest ever assigned, so none inherits another's receipt.
    """
    match_key = [*_DOCUMENT_DAY_KEY, "value"]
    assigned = materialize(
        previous_events.groupBy(*EVENT_KEY).agg(F.min("value").alias("value"))
    )
    current = number_rows(events, match_key, ["cid"], "copy")
    previous = number_rows(assigned, match_key, ["occurrence"], "copy", stored=True)
    joined = materialize(
        lookup_join(current, previous, [*match_key, "copy"], nulls_match=True)
    )

    new_events = joined.filter("occurrence IS NULL")
    new_events = number_rows(
        new_events, _DOCUMENT_DAY_KEY, ["value", "copy"], "nth", stored=True
    )
    max_occurrences = assigned.groupBy(*_DOCUMENT_DAY_KEY).agg(
        F.max("occurrence").alias("highest")
    )
    new_events = lookup_join(
        new_events, max_occurrences, _DOCUMENT_DAY_KEY, nulls_match=True
    ).select(*events.columns, (zeroifnull("highest") + col("nth")).cast("int"))
    return (
        joined.filter("occurrence IS NOT NULL")
        .select(*events.columns, "occurrence")
        .union(new_events)
    )


def is_accepted() -> Column:
    """Check whether a delivery attempt succeeded. A missing response counts as a failure."""
    return col("status_code").eqNullSafe(HTTP_OK)


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Project receipts or log rows to the delivery log schema and drop exact duplicates."""
    return attempts.select(*schemas.DELIVERY_LOG).distinct()


def undelivered_events(events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return undelivered events with an `earlier_attempts` count. `attempts` must be distinct."""
    history = attempts.groupBy(*EVENT_KEY).agg(
        count("*").alias("earlier_attempts"), bool_or(is_accepted()).alias("delivered")
    )
    return (
        lookup_join(events, history, EVENT_KEY, nulls_match=True)
        .filter("delivered IS NOT TRUE")
        .select(
            *events.columns, zeroifnull("earlier_attempts").alias("earlier_attempts")
        )
    )


def undelivered_corrections(receipts: DataFrame) -> DataFrame:
    """Return each event's latest `correction`, as originally sent, if it is still undelivered."""
    columns = receipts.drop("event_id", "sent_at", "status_code", "error").columns
    payload_columns = [
        name for name in columns if name not in (*EVENT_KEY, "correction")
    ]
    latest = F.max(
        struct("correction", is_accepted().alias("delivered"), *payload_columns)
    ).alias("last")
    events = receipts.groupBy(*EVENT_KEY).agg(latest).select(*EVENT_KEY, "last.*")
    return events.filter("NOT delivered").select(*columns)


def late_orders(raw_orders: DataFrame) -> DataFrame:
    """Return raw orders first loaded after the end of their order day, with `days_late`.

    A reload does not make an order late, since that day's run already processed the first load.
    Duplicates within the first load are kept.
    """
    order_key = [column for column in schemas.ORDERS if column != "loaded_at"]
    days_late = datediff(utc_day("loaded_at"), utc_day("date"))
    first_loads = raw_orders.groupBy(*order_key).agg(
        F.min("loaded_at").alias("loaded_at")
    )
    late_loads, late_first_loads = (
        df.filter(days_late > 0) for df in (raw_orders, first_loads)
    )
    join_key = [*order_key, "loaded_at"]
    late_arrivals = salted_lookup_join(
        late_loads, late_first_loads, join_key, "left_semi", nulls_match=True
    )
    return late_arrivals.withColumn("days_late", days_late)
