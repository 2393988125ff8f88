"""Shared operator helpers for keying documents, scanning them and joining results back.

Operators shuffle digests and offsets, keyed by the `row` column. Full texts are shuffled only when
a result has to be applied to them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    transform,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilltrace.llm.words import slice_batches
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import lookup_join

ROW_KEY_SCHEMA = "row struct<doc_id: bigint, text_hash: int>"

MAX_BROADCAST_ROWS = 1_000_000

_MIN_BYTES_PER_TASK = 1 << 19
_ROW_GROUP_BYTES = 1 << 27


def row_key() -> Column:
    """Build the document key: its id, plus a hash to distinguish texts that share an id."""
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return struct(doc_id.alias("doc_id"), F.hash(text).alias("text_hash")).alias("row")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if a lambda in `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files, which Spark would read in fewer tasks than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    n_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    if size_bytes <= _ROW_GROUP_BYTES and 0 < len(rows.inputFiles()) < n_partitions:
        return rows.repartition(n_partitions)
    return rows


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each document's `row` key and `text`, plus any extra columns."""
    return spread(docs).select(row_key(), text_or_empty(), *extra_columns)


def map_texts(
    texts: DataFrame, batch_fn: Callable[[pa.RecordBatch], Mapping], schema_ddl: str
) -> DataFrame:
    """Apply `batch_fn` to small batches of whole texts. It must return the schema's columns by name."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return texts.mapInArrow(map_partition, schema)


def join_texts(target_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` to a materialized table with one row per document, prefiltering to limit shuffle."""
    texts = prefilter_by_keys(select_texts(docs), target_df, key=["row"])
    return texts.dropDuplicates(["row"]).join(target_df, "row")


def join_by_size(
    facts: DataFrame, table: DataFrame, rows: int, on: str, how: str
) -> DataFrame:
    """Join a narrow table by broadcast if its row count (`rows`) is small, otherwise by shuffle."""
    if rows <= MAX_BROADCAST_ROWS:
        return facts.join(broadcast(table), on, how)
    return lookup_join(facts, table, [on], how)


def pack_columns(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack the input columns into a `doc` struct to avoid name collisions with working columns."""
    return docs.select(struct("*").alias("doc"), *columns)


def unpack_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpack the `doc` struct and append `extra_columns`, replacing same-named columns in place."""
    names = rows.schema["doc"].dataType.names
    columns = {name.lower(): col("doc")[name].alias(name) for name in names}
    return rows.select(
        *(columns | {name: col(name) for name in extra_columns}).values()
    )


def row_key_to_doc_id(rows: DataFrame) -> DataFrame:
    """Replace the internal `row` key with `doc_id` as the first column."""
    return rows.select("row.doc_id", *rows.drop("row").columns)


def assign_run_ids(
    rows: DataFrame, group_keys: Sequence[str], start: str, stop: Column | str
) -> DataFrame:
    """Add a `run` id shared by each chain of overlapping or adjacent intervals in a group.

    A group must lie within one document, so that document length bounds the window partition.
    """
    window = Window.partitionBy(*group_keys).orderBy(start)
    prev_max_stop = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = rows.withColumn("run", col(start) > prev_max_stop)
    return flagged.withColumn("run", count_if("run").over(window))
