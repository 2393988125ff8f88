"""Data quality checks for raw data issues that reduce match rates or inflate conversions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    left,
    length,
    lit,
    right,
    struct,
    unix_date,
    unix_micros,
    zeroifnull,
)

from tilltrace.functions.days import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    utc_day,
)
from tilltrace.functions.numbers import finite_or_null, total
from tilltrace.functions.text import canonical_host, clean_site, extract_digits
from tilltrace.operators import cleaning
from tilltrace.operators.conversions import round_amounts
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.identity import touch_rank
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, WEB_SOURCE, Rules


def touch_quality(
    raw_touches: DataFrame, rules: Rules = DEFAULT_RULES, late_hours: int = 24
) -> DataFrame:
    """Profile touch data quality by source and load date.

    `short_phone`, `bad_id`, `no_key` and `usable` sum to `touches`. Separate counts cover rows that
    are `undated`, loaded `late`, or duplicated from the same or an earlier load (`repeated`).
    """
    status = col("status")
    conditions = {
        "touches": lit(True),
        "short_phone": status == "short_phone",
        "bad_id": status == "bad_id",
        "no_key": status == "no_key",
        "usable": status == cleaning.STATUS_OK,
        "undated": col("date").isNull(),
        "late": micros_between("date", "loaded_at") > late_hours * MICROS_PER_HOUR,
    }
    group_cols = ["source", utc_day("loaded_at").alias("load_day")]
    profile = (
        raw_touches.withColumn("status", cleaning.touch_status(rules))
        .groupBy(*group_cols)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    distinct_counts = (
        raw_touches.groupBy("phone", "cid", "date", "site", "source")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy(*group_cols)
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("touches") - zeroifnull("originals")
    return profile.join(distinct_counts, ["source", "load_day"], "left").select(
        *profile.columns, duplicate_count.alias("repeated")
    )


def load_completeness(
    orders: DataFrame,
    touches: DataFrame,
    forms: DataFrame,
    wait_hours: Sequence[int] = (0, 1, 3, 6, 12, 24, 72, 168),
) -> DataFrame:
    """Return each feed's `share` of dated rows loaded less than `wait_hours` after end of day.

    Shows the benefit of scheduling the daily job later, and the lookback a catch-up run needs.
    """
    feeds = union_by_name(
        orders.select(
            lit("orders").alias("feed"), col("order_day").alias("day"), "loaded_at"
        ),
        touches.select(
            col("source").alias("feed"), utc_day("date").alias("day"), "loaded_at"
        ),
        forms.select(
            lit(WEB_SOURCE).alias("feed"), col("date").alias("day"), "loaded_at"
        ),
    )
    delay_micros = unix_micros("loaded_at") - (unix_date("day") + 1) * MICROS_PER_DAY
    counts_by_wait = [
        struct(
            lit(hours).alias("wait_hours"),
            count("*").alias("dated"),
            count_if(delay_micros < hours * MICROS_PER_HOUR).alias("loaded"),
        )
        for hours in wait_hours
    ]
    return (
        feeds.filter("day IS NOT NULL")
        .groupBy("feed")
        .agg(array(*counts_by_wait).alias("waits"))
        .select("feed", inline("waits"))
        .withColumn("share", col("loaded") / col("dated"))
    )


def _union_orders_and_touches(
    raw_orders: DataFrame, raw_touches: DataFrame
) -> DataFrame:
    return union_by_name(
        raw_orders.select("site", "phone", "amount", lit(True).alias("is_order")),
        raw_touches.select("site", "phone", lit(False).alias("is_order")),
    ).withColumn("site", clean_site("site"))


def _row_counts() -> list[Column]:
    is_order = col("is_order")
    return [count_if(is_order).alias("orders"), count_if(~is_order).alias("touches")]


def _site_volumes(raw_orders: DataFrame, raw_touches: DataFrame) -> DataFrame:
    df = _union_orders_and_touches(raw_orders, raw_touches)
    return df.groupBy("site").agg(
        *_row_counts(), total(finite_or_null("amount")).alias("revenue")
    )


def registry_usage(
    sites: DataFrame, raw_orders: DataFrame, raw_touches: DataFrame
) -> DataFrame:
    """Count orders and touches for each registered site to identify unused registry entries."""
    return (
        union_by_name(sites, _site_volumes(raw_orders, raw_touches))
        .groupBy("site")
        .agg(
            F.max("view_id").alias("view_id"),
            F.max("tracker").alias("tracker"),
            total("orders").alias("orders"),
            total("touches").alias("touches"),
        )
        .filter(col("view_id").isNotNull())
    )


def unregistered_sites(
    sites: DataFrame, raw_orders: DataFrame, raw_touches: DataFrame
) -> DataFrame:
    """Return cleaned site names not in the registry, with counts, revenue and a suggested match."""
    registered_sites = sites.select(col("site").alias("suggestion"))
    return (
        _site_volumes(raw_orders, raw_touches)
        .join(sites, "site", "left_anti")
        .join(registered_sites, canonical_host("site") == col("suggestion"), "left")
    )


def phone_collisions(
    raw_orders: DataFrame,
    raw_touches: DataFrame,
    num_digits: int = DEFAULT_RULES.phone_digits,
) -> DataFrame:
    """Find customer keys seen with multiple country codes, which likely merge different people.

    Single-digit prefixes are ignored because trunk prefixes do not distinguish customers.
    """
    full_number = col("dialled")
    return (
        _union_orders_and_touches(raw_orders, raw_touches)
        .filter(col("site").isNotNull() & (length("phone") >= num_digits + 2))
        .groupBy("site", extract_digits("phone").alias("dialled"))
        .agg(*_row_counts())
        .filter(length(full_number) >= num_digits + 2)
        .withColumn("prefix", left(full_number, length(full_number) - num_digits))
        .groupBy(right(full_number, lit(num_digits)).alias("phone"), "site")
        .agg(
            count("*").alias("prefixes"),
            F.min("prefix").alias("first_prefix"),
            F.max("prefix").alias("last_prefix"),
            F.sum("orders").alias("orders"),
            F.sum("touches").alias("touches"),
        )
        .filter("prefixes > 1")
        .select(
            "site",
            "phone",
            "prefixes",
            "first_prefix",
            "last_prefix",
            "orders",
            "touches",
        )
    )


def shared_visitor_ids(
    orders: DataFrame, touches: DataFrame, min_phones: int = 3
) -> DataFrame:
    """Find visitor IDs shared by at least `min_phones` phone numbers, such as staff browsers.

    Includes the number of customer keys and orders attributed to each ID.
    """
    shared_ids = (
        touches.groupBy("cid", *CUSTOMER_KEY)
        .agg(count("*").alias("touches"))
        .groupBy("cid")
        .agg(
            count_distinct("phone").alias("phones"),
            count_distinct("site").alias("sites"),
            F.sum("touches").alias("touches"),
        )
        .filter(col("phones") >= min_phones)
    )
    attributed_counts = (
        union_by_name(
            orders.select(*CUSTOMER_KEY),
            touches.select(*CUSTOMER_KEY, touch_rank().alias("touch")),
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.max("touch")["cid"].alias("cid"),
            count_if(isnull("touch")).alias("orders"),
        )
        .groupBy("cid")
        .agg(count("*").alias("keys_won"), F.sum("orders").alias("orders_won"))
    )
    return shared_ids.join(attributed_counts, "cid", "left").fillna(
        0, ["keys_won", "orders_won"]
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate order documents and the excess value reported if every posting is sent."""
    return (
        round_amounts(orders.filter(col("doc").isNotNull()))
        .groupBy("doc", "site", "value")
        .agg(count("*").alias("postings"), F.max("loaded_at").alias("loaded_at"))
        .groupBy("doc", "site")
        .agg(
            F.sum("postings").alias("postings"),
            count("*").alias("distinct_values"),
            F.max(struct("loaded_at", "value"))["value"].alias("current_value"),
            F.sum(col("value").cast("decimal(19, 0)") * col("postings")).alias(
                "sent_value"
            ),
        )
        .filter("postings > 1")
        .selectExpr(
            "site",
            "doc",
            "postings",
            "distinct_values",
            "current_value",
            "try_cast(sent_value - current_value AS bigint) AS surplus_value",
        )
    )
