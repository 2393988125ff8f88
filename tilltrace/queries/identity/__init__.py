"""Identity resolution queries: current and historical visitor IDs, fuzzy matches and links."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilltrace.functions.days import day_start
from tilltrace.operators import attribution, identity, links, near_phones
from tilltrace.plans.identity import BucketedIdentityTable, IdentityTable, merge_touches
from tilltrace.plans.inputs import Inputs
from tilltrace.queries import RUN_DATE
from tilltrace.session import get_shuffle_partitions
from tilltrace.sinks.store import Store


def latest_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid visitor ID per customer and touch source."""
    return identity.latest_touch(Inputs.from_folder(spark, folder).touches)


def upsert_identities(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Write identities loaded before `day`, upsert the rest and return the changes."""
    touches = Inputs.from_folder(spark, folder).touches
    table = IdentityTable(Store.scratch(spark), fold_every=1)
    loaded_before_day = col("loaded_at") < day_start(day)
    merge_touches(touches.filter(loaded_before_day), table)
    previous_snapshot = table.read()
    merge_touches(touches.filter(~loaded_before_day), table)
    return identity.identity_changes(table.read(), previous_snapshot)


def attribute_with_bucketed_join(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Attribute the orders for `day`, bucketing identities by join key to avoid shuffling them."""
    inputs = Inputs.from_folder(spark, folder)
    table = BucketedIdentityTable(Store.scratch(spark), get_shuffle_partitions(spark))
    merge_touches(inputs.touches, table)
    orders = inputs.orders_of(day)
    return attribution.attribute_orders(
        orders, table.candidates(orders), inputs.forms_up_to(day)
    )


def identity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the validity intervals of each customer's highest-ranked visitor ID."""
    table = Store.scratch(spark).table("identity_history")
    table.replace(identity.identity_history(Inputs.from_folder(spark, folder).touches))
    return table.read()


def near_phone_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match visitors to customers whose phone number was probably mistyped."""
    inputs = Inputs.from_folder(spark, folder)
    return near_phones.near_phone_matches(inputs.orders, inputs.registered_touches)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster phone numbers into customers or households by shared visitor IDs."""
    return links.identity_clusters(Inputs.from_folder(spark, folder).touches)


def attribute_through_links(spark: SparkSession, folder: str) -> DataFrame:
    """Match customers without a touch to visitors via the nearest linked phone that has one."""
    inputs = Inputs.from_folder(spark, folder)
    return links.attribute_through_links(inputs.orders, inputs.touches)
