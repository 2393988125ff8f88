"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, row_number

from tests.awkward import generate_edge_case_tables
from tests.building import at, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql
from tests.mailbox import RecordingReceiver
from tilltrace import Inputs, Sender, Store, cli
from tilltrace.queries.catalog import sql_definitions
from tilltrace.queries.conversions.receivers import reliable_receiver
from tilltrace.rules import EVENT_KEY
from tilltrace.sinks.folders import HadoopFolder
from tilltrace.streaming.job import StreamJob
from tilltrace.streaming.live import LiveAttributionStream
from tilltrace.streaming.orders import (
    MatchStatsStream,
    OrderConversionStream,
    OrderUpsertStream,
)
from tilltrace.streaming.pending import PendingOrderStream
from tilltrace.streaming.receipts import DeliveryHealthStream, DeliveryStateStream
from tilltrace.streaming.reports import ReportIngestStream
from tilltrace.streaming.visitors import IdentityStream, WebTouchStream

TABLES = generate_edge_case_tables()
REGISTRY = TABLES.pop("sites")
PHONE = "9000000001"  # Synthetic phone number
ACCEPT_ALL = reliable_receiver()


@pytest.fixture(autouse=True)
def fold_and_pack_on_the_third_batch(monkeypatch) -> None:
    monkeypatch.setattr(StreamJob, "fold_every", 2)
    monkeypatch.setattr(StreamJob, "pack_every", 3)


def make_out_of_order_batches() -> list[dict]:
    """Split the test tables into three batches, with duplicate and late rows spread across them."""
    return [
        {name: rows[offset::3] for name, rows in TABLES.items()} for offset in range(3)
    ]


@contextmanager
def stopping_after_the_next_commit() -> Iterator[None]:
    original_publish = HadoopFolder.publish_text

    def publish_then_fail(folder: HadoopFolder, name: str, text: str) -> None:
        original_publish(folder, name, text)
        # Each delivery attempt starts by writing a marker file, which is not a commit.
        if not folder.path.endswith("/_waves"):
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFolder, "publish_text", publish_then_fail)
        yield


def feed(spark, tmp_path: Path, make_job: Callable, batches: list[dict]) -> StreamJob:
    """Restart the job for each input batch, injecting a failure after each commit of the second."""
    landing_dir = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    write_tables(landing_dir, sites=REGISTRY)

    def drain() -> StreamJob:
        return make_job(
            Inputs.streamed_from_folder(spark, str(landing_dir)), store
        ).drain()

    def drain_with_injected_failure() -> bool:
        try:
            with stopping_after_the_next_commit():
                drain()
        except StreamingQueryException as exc:
            assert "stopped by the test" in str(exc)
            return True
        return False

    for index, batch in enumerate(batches):
        write_tables(landing_dir, **batch)
        if index == 1:
            assert sum(iter(drain_with_injected_failure, False)) > 0
        else:
            job = drain()
    return job


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (IdentityStream, "stream_identity_table"),
        (WebTouchStream, "stream_web_touches"),
        (DeliveryStateStream, "stream_delivery_state"),
        (DeliveryHealthStream, "stream_delivery_health"),
        (ReportIngestStream, "stream_report_ingest"),
    ],
)
def test_stream_only_job_matches_batch_sql(spark, tmp_path, awkward, kind, query):
    result_df = feed(spark, tmp_path, kind, make_out_of_order_batches()).result()
    assert_matches_sql(result_df.drop("priority"), sql_definitions()[query], awkward)


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (OrderConversionStream, "stream_order_conversions"),
        (MatchStatsStream, "stream_match_stats"),
    ],
)
def test_order_stream_with_static_history_matches_batch_sql(
    spark, tmp_path, awkward, kind, query
):
    history = Inputs.from_folder(spark, awkward)
    job = feed(
        spark, tmp_path, lambda *args: kind(*args, history), make_out_of_order_batches()
    )
    assert_matches_sql(job.result(), sql_definitions()[query], awkward)


def test_running_job_processes_new_files(spark, store, tmp_path, awkward):
    landing_dir = tmp_path / "landing"
    write_tables(landing_dir, sites=REGISTRY)
    streams = Inputs.streamed_from_folder(
        spark, str(landing_dir), maxFilesPerTrigger="1"
    )
    job = WebTouchStream(streams, store)
    query = job.start(processingTime="10 milliseconds")
    try:
        for batch in make_out_of_order_batches():
            write_tables(landing_dir, web_events=batch["web_events"])
        query.processAllAvailable()
    finally:
        query.stop()
    assert (job.table.writes.version, job.table.writes.depth()) == (4, 1)
    assert_matches_sql(job.result(), sql_definitions()["stream_web_touches"], awkward)


def test_counts_late_attempts_and_ignores_duplicates(spark, store, tmp_path):
    def ingest_and_count_attempts(*years: int) -> list[tuple]:
        event = date(2020, 1, 1), "TRK-A", "Verified Order", "d", 1
        log_rows = [(at(f"{year}-01-02"), *event, 500, None) for year in years]
        landing_dir = write_tables(tmp_path / "landing", delivery_log=log_rows)
        job = DeliveryStateStream(
            Inputs.streamed_from_folder(spark, landing_dir), store
        )
        return collect_sorted_rows(job.drain().result(), "attempts")

    assert ingest_and_count_attempts(2021, 2024) == [(2,)]
    assert ingest_and_count_attempts(2020, 2021) == [(3,)]


def test_each_posting_is_counted_or_quarantined_exactly_once(spark, tmp_path, awkward):
    job = feed(spark, tmp_path, OrderUpsertStream, make_out_of_order_batches())
    assert_matches_sql(job.result(), sql_definitions()["stream_order_upsert"], awkward)
    quarantined = collect_sorted_rows(job.quarantine.read(), "status")
    assert set(quarantined) == {
        ("no_date",),
        ("no_doc",),
        ("no_phone",),
        ("unknown_site",),
    }
    posting_count = job.result().agg(F.sum("postings")).first()[0]
    assert posting_count + len(quarantined) == len(TABLES["offline_orders"])


def test_pending_orders_persist_across_restarts(spark, tmp_path, awkward):
    job = feed(spark, tmp_path, PendingOrderStream, make_out_of_order_batches())
    assert set(collect_sorted_rows(job.result(), "outcome")) == {
        ("at_once",),
        ("waited",),
        ("expired",),
    }
    assert not job.waiting().isEmpty()
    job.close().close()
    assert job.waiting().isEmpty()
    assert_matches_sql(
        job.result(), sql_definitions()["stream_pending_orders"], awkward
    )


def test_orders_resolve_with_idle_sources_and_are_revised_by_out_of_order_touches(
    spark, store, tmp_path
):
    def make_touch(cid: str, loaded_at: str, phone: str = PHONE) -> tuple:
        return None, phone, "a.example", cid, at(loaded_at)

    def ingest_and_get_outcomes(**batch) -> list[tuple]:
        streams = Inputs.streamed_from_folder(
            spark, write_tables(tmp_path / "landing", **batch)
        )
        result_df = PendingOrderStream(streams, store).drain().result()
        return collect_sorted_rows(result_df, "doc", "outcome", "first_cid")

    noon = at("2024-01-10 12:00")
    other_phone = "9000000002"
    orders = [
        (noon, *order, "a.example", 1.0, noon)
        for order in (("a", PHONE), ("b", other_phone))
    ]
    matched_order = ("a", "waited", "later")
    assert ingest_and_get_outcomes(
        offline_orders=orders, chat_touches=[make_touch("later", "2024-01-11")]
    ) == [matched_order]
    unrelated_touches = [make_touch("x", "2024-01-20", "9000000003")]
    assert ingest_and_get_outcomes(chat_touches=unrelated_touches) == [
        matched_order,
        ("b", "expired", None),
    ]
    late_touches = [
        make_touch("earlier", "2024-01-09"),
        make_touch("in time", "2024-01-12", other_phone),
    ]
    revised_outcomes = [("a", "at_once", "earlier"), ("b", "waited", "in time")]
    assert ingest_and_get_outcomes(contact_touches=late_touches) == revised_outcomes


def test_latest_live_event_per_order_matches_batch_sql(spark, tmp_path, awkward):
    def make_job(streams: Inputs, store: Store) -> LiveAttributionStream:
        return LiveAttributionStream(streams, store, reliable_receiver())

    sent_df = feed(spark, tmp_path, make_job, make_out_of_order_batches()).result()
    correction_window = Window.partitionBy(*EVENT_KEY).orderBy("correction")
    sent_df = sent_df.withColumns(
        {
            "sent_before": lag("cid").over(correction_window),
            "turn": row_number().over(correction_window) - 1,
            "is_last": lead("cid").over(correction_window).isNull(),
        }
    )
    assert sent_df.filter("correction > 0").count() > 0
    valid_sequence_filter = (
        "correction = turn AND previous_cid <=> sent_before AND NOT cid <=> sent_before"
    )
    assert sent_df.filter(f"NOT ({valid_sequence_filter})").isEmpty()
    latest_df = sent_df.filter("is_last").select(
        "run_date", "tracker", "cid", "category", "action", "label", "value"
    )
    assert_matches_sql(
        latest_df, sql_definitions()["stream_order_conversions"], awkward
    )


def test_only_higher_ranked_cid_triggers_correction_regardless_of_lateness(
    spark, store, tmp_path
):
    def ingest_and_get_sent_events(**batch) -> list[tuple]:
        streams = Inputs.streamed_from_folder(
            spark, write_tables(tmp_path / "landing", **batch)
        )
        job = LiveAttributionStream(streams, store, reliable_receiver())
        return collect_sorted_rows(job.drain().result(), "correction", "cid", "source")

    def make_touch_rows(cid: str, day: str) -> list[tuple]:
        return [(at(day), PHONE, "a.example", cid, at(day))]

    noon = at("2024-01-30 12:00")
    initial_event = (0, "browser", "web")
    first_correction = (1, "noted", "contact")
    assert ingest_and_get_sent_events(
        offline_orders=[(noon, "d", PHONE, "a.example", 1.0, noon)],
        web_events=[("1", date(2024, 1, 30), 1, "browser", "Order", PHONE, noon)],
    ) == [initial_event]
    assert ingest_and_get_sent_events(
        contact_touches=make_touch_rows("noted", "2024-01-31")
    ) == [initial_event, first_correction]
    assert ingest_and_get_sent_events(
        chat_touches=make_touch_rows("less trusted", "2024-02-01")
    ) == [initial_event, first_correction]
    corrected_twice = [initial_event, first_correction, (2, "asked", "request")]
    assert (
        ingest_and_get_sent_events(
            request_touches=make_touch_rows("asked", "2024-02-02")
        )
        == corrected_twice
    )
    events_after_late_touch = ingest_and_get_sent_events(
        request_touches=make_touch_rows("moved", "2027-02-03")
    )
    assert events_after_late_touch == [*corrected_twice, (3, "moved", "request")]


def test_order_is_sent_when_first_touch_arrives_late(spark, store, tmp_path):
    order_ts = at("2023-09-01")
    touch_ts = at("2024-01-31")
    for batch in (
        {"offline_orders": [(order_ts, "d", PHONE, "a.example", 1.0, order_ts)]},
        {"chat_touches": [(touch_ts, PHONE, "a.example", "v", touch_ts)]},
    ):
        streams = Inputs.streamed_from_folder(
            spark, write_tables(tmp_path / "landing", **batch)
        )
        job = LiveAttributionStream(streams, store, reliable_receiver()).drain()
    assert collect_sorted_rows(job.result(), "label", "cid", "correction") == [
        ("d", "v", 0)
    ]


def make_crashing_sender(receiver: RecordingReceiver) -> Sender:
    record_event = receiver.sender.send

    def send(event: dict) -> int:
        if TaskContext.get().attemptNumber() == 0:
            record_event(event)
        raise KeyboardInterrupt

    return Sender(send, tasks=1)


def test_each_interrupted_live_batch_attempt_gets_separate_receipts(
    spark, store, tmp_path
):
    noon = at("2024-01-30 12:00")
    receiver = RecordingReceiver(tmp_path)
    landing_dir = write_tables(
        tmp_path / "landing",
        offline_orders=[(noon, doc, PHONE, "a.example", 1.0, noon) for doc in "ab"],
        chat_touches=[(noon, PHONE, "a.example", "v", noon)],
    )
    streams = Inputs.streamed_from_folder(spark, landing_dir)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="KeyboardInterrupt"):
            LiveAttributionStream(
                streams, store, make_crashing_sender(receiver)
            ).drain()
    receipts_df = (
        LiveAttributionStream(streams, store, receiver.sender).drain().result()
    )

    assert len(receiver.events()) == 4 and not receiver.unrecorded(receipts_df)
    unconfirmed_df = receipts_df.filter(
        "status_code IS NULL AND error LIKE 'DeliveryStopped%'"
    )
    assert collect_sorted_rows(unconfirmed_df.distinct(), "label") == list(zip("aabb"))
    assert collect_sorted_rows(
        receipts_df.filter("status_code = 200"), "label"
    ) == list(zip("ab"))


def test_resend_after_outage_sends_only_latest_event_per_undelivered_order(
    spark, store, tmp_path
):
    noon = at("2024-01-30 12:00")
    receiver = RecordingReceiver(tmp_path)
    landing_dir = tmp_path / "landing"
    rejected_events = {("healed", 0), ("outdated", 1), ("never", 0), ("never", 1)}

    def send_during_outage(event: dict) -> int:
        if event["label"] is None:
            raise TimeoutError
        return 503 if (event["label"], event["correction"]) in rejected_events else 200

    def make_job(sender: Sender, **batch) -> LiveAttributionStream:
        streams = Inputs.streamed_from_folder(spark, write_tables(landing_dir, **batch))
        return LiveAttributionStream(streams, store, sender)

    docs = "fine", "healed", "outdated", "never", None
    orders = [(noon, doc, PHONE, "a.example", 1.0, noon) for doc in docs]
    chat_touches, request_touches = (
        [(noon, PHONE, "a.example", cid, noon)] for cid in ("first", "better")
    )
    make_job(
        Sender(send_during_outage), offline_orders=orders, chat_touches=chat_touches
    ).drain()
    outage_receipts_df = (
        make_job(Sender(send_during_outage), request_touches=request_touches)
        .drain()
        .result()
    )
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        make_job(make_crashing_sender(receiver)).resend()

    resent_df = make_job(receiver.sender).resend()
    expected_resends = {
        (doc, 1, "better", "first", 200) for doc in ("outdated", "never", None)
    }
    assert (
        set(
            collect_sorted_rows(
                resent_df, "label", "correction", "cid", "previous_cid", "status_code"
            )
        )
        == expected_resends
    )
    assert set(collect_sorted_rows(resent_df, "event_id")) < set(
        collect_sorted_rows(outage_receipts_df, "event_id")
    )
    receipts = make_job(receiver.sender).receipts
    assert len(receiver.events()) == 4 and not receiver.unrecorded(
        receipts.read().exceptAll(outage_receipts_df)
    )

    path_args = ["--tables", str(landing_dir), "--store", store.root]
    cli.main(
        [
            "stream",
            "live-attribution",
            *path_args,
            "--resend",
            f"--sender={__name__}:ACCEPT_ALL",
        ]
    )
    assert (
        receipts.read_last_write().isEmpty() and receipts.read().count() == 10 + 3 + 3
    )


def test_rejects_malformed_bodies_on_ingest(spark, store, tmp_path):
    # Synthetic malformed bodies: one has a numeric cell, the other has unbalanced brackets.
    numeric_cell_body = (
        '{"reports": [{"data": {"rows": [{"dimensions": [1234567890.1234567890]}]}}]}'
    )
    responses = [
        (request_id, 1, "1", date(2024, 1, 30), 4, 0, at("2024-01-30"), 200, body)
        for request_id, body in enumerate([numeric_cell_body, '{}],"x":[{}', "{}"])
    ]
    landing_dir = write_tables(tmp_path / "landing", report_responses=responses)
    job = ReportIngestStream(
        Inputs.streamed_from_folder(spark, landing_dir), store
    ).drain()
    assert collect_sorted_rows(job.rejects.read(), "request_id", "reason") == [
        (0, "bad_body"),
        (1, "bad_body"),
    ]
