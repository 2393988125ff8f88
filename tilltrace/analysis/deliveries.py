"""Delivery audits for past runs. `log` arguments accept a delivery log or a receipts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    sequence,
    session_window,
    struct,
    timestamp_micros,
    when,
)

from tilltrace.functions.days import MICROS_PER_MINUTE, period_number
from tilltrace.functions.numbers import total
from tilltrace.operators import web
from tilltrace.operators.conversions import (
    deduplicate_attempts,
    is_accepted,
    lookup_tracker,
    round_amounts,
)
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.skew import lookup_join, number_rows
from tilltrace.rules import (
    DEFAULT_RULES,
    EVENT_KEY,
    LIVE_CATEGORY,
    TEST_CATEGORY,
    Rules,
)
from tilltrace.sinks.folders import materialize


def run_counts(
    orders: DataFrame,
    web_events: DataFrame,
    sites: DataFrame,
    log: DataFrame,
    category: str = LIVE_CATEGORY,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count orders, web touches in the lookback window and delivery attempts per order day."""
    forms = web.filter_views(
        web.filter_event_category(web_events, rules.form_category), sites
    )
    # Each touch belongs to one day, so daily counts can be summed over the lookback window.
    web_touch_counts = (
        web.event_report(forms)
        .groupBy("event_date")
        .agg(count("*").alias("web_touches"))
        .withColumn("age", explode(sequence(lit(0), lit(rules.lookback_days - 1))))
        .select(date_add("event_date", "age").alias("run_date"), "web_touches")
    )
    attempt_counts = (
        deduplicate_attempts(log.filter(col("category") == category))
        .groupBy("run_date")
        .agg(
            count("*").alias("attempts"),
            count_if(~is_accepted()).alias("failed_attempts"),
        )
    )
    order_counts = orders.groupBy(col("order_day").alias("run_date")).agg(
        count("*").alias("orders")
    )
    count_cols = ("orders", "web_touches", "attempts", "failed_attempts")
    return (
        union_by_name(order_counts, web_touch_counts, attempt_counts)
        .groupBy("run_date")
        .agg(*(total(c).alias(c) for c in count_cols))
        .filter("orders > 0")
    )


def failed_statuses(log: DataFrame) -> DataFrame:
    """Count attempts, affected events and undelivered events by run and non-200 status code."""
    status_counts = deduplicate_attempts(log).groupBy(*EVENT_KEY, "status_code").count()
    # One row per event and status code, so the number of HTTP statuses bounds each window partition.
    is_delivered = bool_or(is_accepted()).over(Window.partitionBy(*EVENT_KEY))
    return (
        status_counts.withColumn("delivered", is_delivered)
        .filter(~is_accepted())
        .groupBy("run_date", "category", "status_code")
        .agg(
            F.sum("count").alias("attempts"),
            count("*").alias("events"),
            count_if(~col("delivered")).alias("undelivered"),
        )
    )


def delivery_coverage(outbox: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize delivery of the events `due` under the current attribution, by run and tracker.

    Each event is `delivered`, `failed` (on every attempt) or `unsent`. `owed_value` is the total
    value of failed and unsent events. `strays` counts delivered events that no longer have a
    matching order.
    """
    events = (
        union_by_name(
            outbox.select(*EVENT_KEY, "value"),
            log.select(*EVENT_KEY, is_accepted().alias("accepted")),
        )
        .groupBy(*EVENT_KEY)
        .agg(F.max("value").alias("value"), bool_or("accepted").alias("accepted"))
    )
    is_due = col("value").isNotNull()
    is_delivered = col("accepted")
    undelivered_value = when(
        ~is_delivered.eqNullSafe(True), col("value").cast("double")
    )
    return events.groupBy("run_date", "category", "tracker").agg(
        count_if(is_due).alias("due"),
        count_if(is_due & is_delivered).alias("delivered"),
        count_if(is_due & ~is_delivered).alias("failed"),
        count_if(is_due & is_delivered.isNull()).alias("unsent"),
        total(undelivered_value).alias("owed_value"),
        count_if(~is_due & is_delivered).alias("strays"),
    )


def conversion_adjustments(
    attributed: DataFrame, sites: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute adjustments for documents delivered more than once or with a stale value.

    Each document should be delivered exactly once, with the `current_value` of its latest posting.
    `adjustment` is `current_value` minus the total value reported so far. The log does not store
    values, so deliveries are joined to postings by occurrence number, with currently unmatched
    postings numbered last. Values that cannot be derived from a posting are null, as are
    adjustments that overflow BIGINT.
    """
    document_key = ["label", "tracker"]
    posting_key = ["label", "tracker", "run_date", "occurrence"]
    orders = round_amounts(
        lookup_tracker(attributed.filter("doc IS NOT NULL"), sites)
    ).selectExpr(
        "doc AS label", "tracker", "order_day AS run_date", "value", "cid", "loaded_at"
    )
    orders = orders.withColumn("unmatched", isnull("cid"))
    postings = number_rows(
        orders, posting_key[:3], ["unmatched", "value", "cid", "loaded_at"], "nth"
    )
    postings = materialize(postings.withColumn("occurrence", col("nth").cast("int")))
    latest_postings = postings.groupBy(*document_key).agg(
        F.max(struct("loaded_at", "value", "cid")).alias("current")
    )
    accepted_attempts = deduplicate_attempts(
        log.filter(is_accepted() & col("label").isNotNull())
    )
    reported_value = F.sum(col("value").cast("decimal(19, 0)") * col("count"))
    delivery_totals = (
        lookup_join(
            accepted_attempts.groupBy(*EVENT_KEY).count(),
            postings.select(*posting_key, "value"),
            posting_key,
        )
        .groupBy(*document_key, "category")
        .agg(
            F.sum("count").alias("deliveries"),
            when(count("value") == count("*"), reported_value).alias("reported"),
        )
    )
    return (
        delivery_totals.join(latest_postings, document_key, "left")
        .filter("deliveries > 1 OR reported != current.value")
        .selectExpr(
            "tracker",
            "category",
            "label",
            "current.cid",
            "deliveries",
            "current.value AS current_value",
            "try_cast(current.value - reported AS bigint) AS adjustment",
        )
    )


def delivery_reconciliation(
    log: DataFrame,
    web_events: DataFrame,
    sites: DataFrame,
    categories: Sequence[str] = (LIVE_CATEGORY, TEST_CATEGORY),
) -> DataFrame:
    """Reconcile each document's `accepted` deliveries with hits the analytics service `recorded`.

    The `verdict` is 'failed', 'unreceipted', 'lost', 'doubled' or 'confirmed'.
    """
    document_key = ["tracker", "category", "label"]
    is_conversion = col("category").isin(list(categories)) & col("label").isNotNull()
    sent_events = (
        deduplicate_attempts(log.filter(is_conversion))
        .groupBy(*EVENT_KEY)
        .agg(count_if(is_accepted()).alias("accepted"))
        .select(*document_key, "accepted")
    )
    recorded_hits = (
        web_events.filter(is_conversion)
        .distinct()
        .join(sites.select("view_id", "tracker"), "view_id")
        .select(*document_key)
    )
    accepted = col("accepted")
    events = col("events")
    recorded = col("recorded")
    status = (
        when((accepted == 0) & (recorded == 0), "failed")
        .when(accepted == 0, "unreceipted")
        .when(recorded < events, "lost")
        .when(recorded > events, "doubled")
        .otherwise("confirmed")
    )
    return (
        union_by_name(sent_events, recorded_hits)
        .groupBy(*document_key)
        .agg(
            total(accepted).alias("accepted"),
            count_if(accepted > 0).alias("events"),
            count_if(accepted.isNull()).alias("recorded"),
        )
        .withColumn("verdict", status)
    )


def delivery_outages(
    log: DataFrame, slot_minutes: int = 5, min_failures: int = 3
) -> DataFrame:
    """Detect outages as consecutive time slots that each have a failure rate above 50%."""
    slot_micros = slot_minutes * MICROS_PER_MINUTE
    slot_start = timestamp_micros(period_number("sent_at", slot_micros) * slot_micros)
    # Aggregate to one row per slot and tracker, so later steps do not scale with event volume.
    slot_counts = (
        deduplicate_attempts(log)
        .groupBy(slot_start.alias("slot"), "tracker")
        .agg(count("*").alias("attempts"), count_if(~is_accepted()).alias("failures"))
    )
    slot_window = Window.partitionBy("slot")
    is_failing_slot = 2 * F.sum("failures").over(slot_window) > F.sum("attempts").over(
        slot_window
    )
    return (
        slot_counts.withColumn("bad", is_failing_slot)
        .filter("bad")
        .groupBy(session_window("slot", f"{slot_minutes} minutes").alias("outage"))
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            count_distinct(when(col("failures") > 0, col("tracker"))).alias("trackers"),
        )
        .filter(col("failures") >= min_failures)
        .withColumns({"started_at": col("outage.start"), "ended_at": col("outage.end")})
        .select("started_at", "ended_at", "attempts", "failures", "trackers")
    )
