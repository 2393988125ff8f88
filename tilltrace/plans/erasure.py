"""Process customer erasure requests by removing their phone numbers and linked client ids."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    expr,
    length,
    lit,
    octet_length,
    when,
)

from tilltrace.functions.days import utc_day
from tilltrace.functions.numbers import total
from tilltrace.functions.text import clean_phone
from tilltrace.operators.cleaning import has_real_id
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.links import MAX_PHONES_PER_ID
from tilltrace.operators.skew import salted_lookup_join
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import Rules
from tilltrace.sinks.folders import HadoopFolder, materialize, materialize_with_cleanup
from tilltrace.sources import schemas
from tilltrace.sources.tables import Tables

# Phone or id sets up to this size are broadcast. Larger sets use a salted shuffle join.
MAX_BROADCAST_BYTES = 1 << 26
_BYTES_PER_ENTRY = 48

_SUCCESS = "_SUCCESS"


class ErasureError(RuntimeError):
    """The output still contains an erased customer, or its row counts do not reconcile."""


@dataclass(frozen=True)
class _TableLayout:
    """A table's schema and identifier columns. If `cid` is None, erasure only nulls the phone."""

    schema: schemas.Schema
    phone: str
    cid: str | None


class _MaterializedSet:
    """The distinct values of a single column, materialized and sized once for repeated lookups."""

    def __init__(self, values: DataFrame) -> None:
        observation = Observation()
        estimated_bytes = F.sum(octet_length("_value") + _BYTES_PER_ENTRY).alias(
            "bytes"
        )
        self._values = materialize(
            values.toDF("_value").distinct().observe(observation, estimated_bytes)
        )
        self._is_small = (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES

    def flag(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether `value` is in the set."""
        rows = rows.withColumn("_value", value)
        members = self._values.withColumn(name, lit(True))
        if self._is_small:
            joined = rows.join(broadcast(members), "_value", "left")
        else:
            joined = salted_lookup_join(rows, members, ["_value"])
        return joined.withColumn(name, col(name).isNotNull()).drop("_value")


def erase_customers(
    inputs: Inputs,
    requests: DataFrame,
    output: str,
    max_phones: int = MAX_PHONES_PER_ID,
) -> DataFrame:
    """Copy orders, touches and web hits into a new folder, without the customers in `requests`.

    `requests` has a `phone` column in any format; incomplete numbers are ignored. An id is erased
    if it appears with a requested phone in any touch or hit, unless it is a placeholder or a shared
    browser (seen with more than `max_phones` phones). Links are not transitive. Touches and hits
    with a requested phone or an erased id are dropped. Orders are retained as business records,
    with the phone set to null. All other rows and columns are copied, and the inputs are unchanged.

    The output can be opened with `Tables.from_folder`. It is read back and validated before the
    `_SUCCESS` marker is written. Erasure is idempotent: repeating it on the output changes nothing.

    Returns audit counts per `table_name` and UTC `load_day`: input rows (`rows_before`), phone
    matches (`by_phone`), id-only matches (`by_id`) and output rows (`rows_after`).
    """
    spark = requests.sparkSession
    rules = inputs.rules
    layouts = _build_table_layouts(inputs.rules)
    folder = HadoopFolder(spark, output)
    if folder.find("*"):
        raise FileExistsError(
            f"the copies need a new or empty folder, not {folder.path}"
        )

    def erase() -> DataFrame:
        phones = _MaterializedSet(
            requests.select(_full_length_phone("phone", rules)).dropna()
        )
        before = _extract_identifiers(inputs.raw, layouts, rules)
        input_counts = _count_all(before, phones)
        phone_matches = input_counts.filter("by_phone").filter(
            has_real_id(rules.placeholder_ids)
        )
        linked_counts = _count_linked(before, phone_matches, phones, rules)
        ids = _MaterializedSet(
            _find_ids_to_erase(union_by_name(phone_matches, linked_counts), max_phones)
        )
        for name, layout in layouts.items():
            rows = inputs.raw.read_as_stored(name, layout.schema)
            _erased(rows, layout, phones, ids, rules).write.parquet(
                f"{folder.path}/{name}.parquet"
            )
        output_tables = Tables.from_folder(spark, folder.path)
        after = phones.flag(
            _extract_identifiers(output_tables, layouts, rules),
            col("phone"),
            "by_phone",
        )
        return _reconcile_row_counts(input_counts, linked_counts, after, ids)

    # The phone and id sets are also personal data, so delete them once the audit is materialized.
    audit = materialize_with_cleanup(spark, erase)
    deletes_rows = col("table_name").isin(
        [name for name, layout in layouts.items() if layout.cid]
    )
    expected_count = col("rows_before") - when(
        deletes_rows, expr("by_phone + by_id")
    ).otherwise(0)
    if violation := audit.filter(
        (col("remaining") > 0) | (col("rows_after") != expected_count)
    ).first():
        raise ErasureError(f"the copies in {folder.path} must not be used: {violation}")
    folder.publish_text(_SUCCESS, "")
    return audit.drop("remaining")


def refunded_phones(orders: DataFrame, rules: Rules) -> DataFrame:
    """Return full-length phones of negative-amount orders, excluding the all-zero placeholder."""
    phones = orders.filter("amount < 0").select(_full_length_phone("phone", rules))
    return phones.filter(col("phone") != "0" * rules.phone_digits)


def _build_table_layouts(rules: Rules) -> dict[str, _TableLayout]:
    touch_layouts = {
        source.table: _TableLayout(
            schemas.touches(source.id_column), "phone", source.id_column
        )
        for source in rules.sources
    }
    return {
        "offline_orders": _TableLayout(schemas.ORDERS, "phone", None),
        **touch_layouts,
        "web_events": _TableLayout(schemas.WEB_EVENTS, "label", "client_id"),
    }


def _full_length_phone(column: str, rules: Rules) -> Column:
    phone = clean_phone(column, rules.phone_digits)
    return when(length(phone) == rules.phone_digits, phone).alias("phone")


def _extract_identifiers(
    tables: Tables, layouts: Mapping[str, _TableLayout], rules: Rules
) -> DataFrame:
    """Union all tables, projected to `table_name`, `load_day`, full-length `phone` and `cid`."""

    def select_identifiers(name: str, layout: _TableLayout) -> DataFrame:
        return tables.read(name, layout.schema).select(
            lit(name).alias("table_name"),
            utc_day("loaded_at").alias("load_day"),
            _full_length_phone(layout.phone, rules),
            (col(layout.cid) if layout.cid else lit(None).cast("string")).alias("cid"),
        )

    return union_by_name(*map(select_identifiers, layouts, layouts.values()))


def _count_identifiers(identifiers: DataFrame) -> DataFrame:
    """Group by all columns and materialize the result, with each group's count in `rows`."""
    return materialize(
        identifiers.groupBy(*identifiers.columns).agg(count("*").alias("rows"))
    )


def _count_all(identifiers: DataFrame, phones: _MaterializedSet) -> DataFrame:
    """Count all rows. To limit cardinality, only `by_phone` matches keep their phone and id."""
    flagged = phones.flag(identifiers, col("phone"), "by_phone")
    masked_columns = {
        name: when(col("by_phone"), col(name)) for name in ("phone", "cid")
    }
    return _count_identifiers(flagged.withColumns(masked_columns))


def _count_linked(
    identifiers: DataFrame,
    phone_matches: DataFrame,
    phones: _MaterializedSet,
    rules: Rules,
) -> DataFrame:
    """Count other rows sharing an id with `phone_matches`, plus any prefilter false positives."""
    with_id = identifiers.filter(has_real_id(rules.placeholder_ids))
    candidates = prefilter_by_keys(with_id, phone_matches, key=["cid"])
    return _count_identifiers(
        phones.flag(candidates, col("phone"), "by_phone").filter("NOT by_phone")
    )


def _find_ids_to_erase(counts: DataFrame, max_phones: int) -> DataFrame:
    """Return ids linked to a requested phone and to at most `max_phones` distinct phones."""
    pairs = (
        counts.filter("phone IS NOT NULL").select("cid", "phone", "by_phone").distinct()
    )
    ids = pairs.groupBy("cid").agg(
        bool_or("by_phone").alias("asks"), count("*").alias("count")
    )
    return ids.filter(col("asks") & (col("count") <= max_phones)).select("cid")


def _erased(
    rows: DataFrame,
    layout: _TableLayout,
    phones: _MaterializedSet,
    ids: _MaterializedSet,
    rules: Rules,
) -> DataFrame:
    flagged = phones.flag(
        rows, clean_phone(layout.phone, rules.phone_digits), "_by_phone"
    )
    if layout.cid is None:
        retained = flagged.withColumn(
            layout.phone, when(~col("_by_phone"), col(layout.phone))
        )
    else:
        flagged = ids.flag(flagged, col(layout.cid).cast("string"), "_by_id")
        retained = flagged.filter("NOT _by_phone AND NOT _by_id")
    return retained.drop("_by_phone", "_by_id")


def _reconcile_row_counts(
    input_counts: DataFrame,
    linked_counts: DataFrame,
    after: DataFrame,
    ids: _MaterializedSet,
) -> DataFrame:
    """Build audit counts from the pre-aggregated input counts and the stored output rows."""
    group_keys = ("table_name", "load_day")
    linked_counts, after = (
        ids.flag(rows, col("cid"), "by_id") for rows in (linked_counts, after)
    )
    partial_counts = union_by_name(
        input_counts.selectExpr(
            *group_keys, "rows AS rows_before", "if(by_phone, rows, 0) AS by_phone"
        ),
        linked_counts.filter("by_id").selectExpr(*group_keys, "rows AS by_id"),
        after.selectExpr(
            *group_keys, "1 AS rows_after", "int(by_phone OR by_id) AS remaining"
        ),
    )
    count_columns = ("rows_before", "by_phone", "by_id", "rows_after", "remaining")
    return partial_counts.groupBy(*group_keys).agg(
        *(total(name).alias(name) for name in count_columns)
    )
