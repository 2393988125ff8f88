"""Streaming ingestion of report responses from the analytics service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tilltrace.operators import reports
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import HTTP_OK
from tilltrace.sinks.folders import materialize
from tilltrace.sinks.store import Store
from tilltrace.streaming.job import StreamJob

_RESPONSE_KEY = ["request_id", "attempt"]
_PULL_KEY = ["view_id", "as_of"]


class ReportIngestStream(StreamJob):
    """Ingests each response once, writing its valid rows, rejects and an entry in `answers`.

    Responses are deduplicated against `answers`. That table is committed last, so a batch
    replayed after a restart selects the same responses.
    """

    name = "report_ingest_stream"

    def __init__(self, streams: Inputs, store: Store) -> None:
        super().__init__(streams, store)
        self.answers = self.store.table("answers")
        self.good_rows = self.store.table("rows", "as_of")
        self.rejects = self.store.table("rejects", "as_of")
        self.appended = [self.answers, self.good_rows, self.rejects]

    def rows(self) -> DataFrame:
        return self.streams.raw.report_responses.select(
            *_RESPONSE_KEY, *_PULL_KEY, "http_status", "body"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.answers.has_batch(batch_id):
            return
        new_responses = batch_df.dropDuplicates(_RESPONSE_KEY)
        if self.answers.version:
            existing_responses = prefilter_by_keys(
                self.answers.read(), batch_df, key=_RESPONSE_KEY
            )
            new_responses = new_responses.join(
                existing_responses, _RESPONSE_KEY, "left_anti"
            )
        new_responses = materialize(new_responses)
        successful_responses = new_responses.filter(col("http_status") == HTTP_OK).drop(
            "http_status"
        )
        parsed_reports = materialize(reports.parse_reports(successful_responses))
        self.good_rows.append(reports.good_rows(parsed_reports), batch_id)
        self.rejects.append(reports.rejects(parsed_reports), batch_id)
        self.answers.append(new_responses.drop("body"), batch_id)

    def result(self) -> DataFrame:
        """Return counts of stored responses, parse errors and valid rows per view and pull date."""
        combined_df = union_by_name(
            self.answers.read().select(*_PULL_KEY, "http_status"),
            self.rejects.read().select(*_PULL_KEY, "reason"),
            self.good_rows.read().select(*_PULL_KEY, "row_no"),
        )
        reason = col("reason")
        return combined_df.groupBy(*_PULL_KEY).agg(
            count("http_status").alias("answers"),
            count_if(col("http_status") == HTTP_OK).alias("served"),
            count_if(reason == "bad_body").alias("bad_bodies"),
            count_if(reason == "bad_header").alias("bad_reports"),
            count_if(reason.isin("no_values", "short_row")).alias("bad_rows"),
            count("row_no").alias("good_rows"),
        )
