"""Tests for batch job outputs and idempotency."""

from __future__ import annotations

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, lit

from tests import worked_example
from tests.building import (
    SITES,
    at,
    get_executed_plan,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_same_rows
from tests.mailbox import RecordingReceiver
from tilltrace import Inputs, Sender, Store, cli, rehearse_yesterday, run_daily
from tilltrace.analysis.deliveries import failed_statuses
from tilltrace.operators.identity import best_touches
from tilltrace.plans import daily, identity, loads, outbox
from tilltrace.plans.daily import RunTotals
from tilltrace.plans.reports import touches_from_events
from tilltrace.queries import RUN_DATE
from tilltrace.queries.conversions.receivers import (
    reliable_receiver,
    unreliable_receiver,
)
from tilltrace.rules import LIVE_CATEGORY, TEST_CATEGORY
from tilltrace.sinks.delivery import deliver_conversions
from tilltrace.sources.registry import RegistryError

MATCHED_DOCS = [doc for doc, cid, _, _ in worked_example.EXPECTED if cid]
ACCEPT_ALL = reliable_receiver()


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


def test_daily_rerun_retries_only_failed_events(spark, store, example, tmp_path):
    inputs = Inputs.from_folder(spark, example)
    receiver = RecordingReceiver(tmp_path)
    first_run = run_daily(inputs, store, RUN_DATE, sender=unreliable_receiver())
    assert first_run.totals == RunTotals(11, 5, 9, frozenset({204, 429}))
    assert collect_sorted_rows(first_run.match_stats) == [
        ("a.example", 8, 7, 87.5),
        ("b.example", 3, 2, 66.67),
    ]

    second_run = run_daily(inputs, store, RUN_DATE, sender=receiver.sender)
    for _ in range(2):
        retried = collect_sorted_rows(
            second_run.receipts, "label", "earlier_attempts", "status_code"
        )
        assert retried == [("o01", 1, 200), ("o02", 1, 200)]
    assert outbox.resume_delivery(store, receiver.sender).isEmpty()

    first_run_ids = dict(collect_sorted_rows(first_run.receipts, "label", "event_id"))
    assert len(set(first_run_ids.values())) == 9
    sent = sorted((event["label"], event["event_id"]) for event in receiver.events())
    assert sent == [(label, first_run_ids[label]) for label in ("o01", "o02")]
    assert collect_sorted_rows(store.outbox(LIVE_CATEGORY).read(), "label") == [
        (doc,) for doc in MATCHED_DOCS
    ]
    receipts = store.receipts(LIVE_CATEGORY).read()
    assert receipts.count() == 11
    assert collect_sorted_rows(
        failed_statuses(receipts), "status_code", "undelivered"
    ) == [(204, 0), (429, 0)]


@pytest.mark.parametrize("waves", [1, 3])
def test_totals_match_stored_tables_without_extra_spark_jobs(
    spark, store, awkward, monkeypatch, waves
):
    def flaky_send(event: dict) -> int:
        return [200, 503][event["value"] % 3]

    def get_job_count() -> int:
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    def resume_and_record_job_count(*args, **kwargs):
        receipts = outbox.resume_delivery(*args, **kwargs)
        job_counts.append(get_job_count())
        return receipts

    job_counts = []
    inputs = Inputs.from_folder(spark, awkward)
    monkeypatch.setattr(daily, "resume_delivery", resume_and_record_job_count)
    run = run_daily(inputs, store, RUN_DATE, sender=Sender(flaky_send, waves=waves))
    assert job_counts == [get_job_count()]
    web_touches = touches_from_events(inputs, store, RUN_DATE)
    counts = run.attributed.count(), web_touches.count(), run.receipts.count()
    assert run.totals == RunTotals(*counts, frozenset({503, None})) and all(counts)


def test_web_touches_are_counted_on_day_without_orders(spark, store, example):
    inputs = Inputs.from_folder(spark, example)
    no_orders_date = date(2023, 1, 1)
    run = run_daily(inputs, store, no_orders_date, sender=ACCEPT_ALL, as_of=RUN_DATE)
    assert run.totals == RunTotals(0, 5, 0, frozenset())


def test_rerun_sends_only_late_arriving_postings(spark, store, tmp_path):
    noon, phone = at("2024-01-30 12:00"), "9000000001"

    def run_and_collect_receipts(cid: str, *amounts: float) -> list[tuple]:
        folder = write_tables(
            tmp_path / "tables",
            offline_orders=[
                (noon, "d", phone, "a.example", amount, noon) for amount in amounts
            ],
            request_touches=[(noon, phone, "a.example", cid, noon)],
        )
        run = run_daily(
            Inputs.from_folder(spark, folder), store, RUN_DATE, sender=ACCEPT_ALL
        )
        return collect_sorted_rows(run.receipts, "occurrence", "value")

    assert run_and_collect_receipts("v", 100.0) == [(1, 100)]
    assert run_and_collect_receipts("w", 40.0, 100.0) == [(2, 40), (3, 100)]


def test_outbox_is_committed_before_delivery(spark, store, example):
    def raise_interrupt(event: dict) -> int:
        raise KeyboardInterrupt

    with pytest.raises(Exception, match="KeyboardInterrupt"):
        run_daily(
            Inputs.from_folder(spark, example),
            store,
            RUN_DATE,
            sender=Sender(raise_interrupt),
        )
    assert store.receipts(LIVE_CATEGORY).version == 0
    assert collect_sorted_rows(outbox.resume_delivery(store, ACCEPT_ALL), "label") == [
        (d,) for d in MATCHED_DOCS
    ]


@pytest.mark.parametrize("waves", [1, 2])
def test_resume_writes_receipts_for_in_doubt_events_of_interrupted_run(
    spark, store, example, tmp_path, waves
):
    receiver = RecordingReceiver(tmp_path)
    next_day = date(2024, 1, 31)
    record_event = receiver.sender.send

    def send_then_interrupt(event: dict) -> int:
        status = record_event(event) if TaskContext.get().attemptNumber() == 0 else 200
        if event["label"] == "o05":
            raise KeyboardInterrupt
        return status

    outbox.backfill_conversions(Inputs.from_folder(spark, example), store)
    interrupting_sender = Sender(send_then_interrupt, tasks=1, waves=waves)
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        outbox.resume_delivery(store, interrupting_sender, days=(RUN_DATE, RUN_DATE))
    next_day_receipts = outbox.resume_delivery(
        store, receiver.sender, days=(next_day, next_day)
    )
    assert collect_sorted_rows(next_day_receipts, "label", "earlier_attempts") == [
        ("o13", 0)
    ]
    resumed_receipts = outbox.resume_delivery(store, receiver.sender)
    assert ("o05", 1) in collect_sorted_rows(
        resumed_receipts, "label", "earlier_attempts"
    )

    receipts = store.receipts(LIVE_CATEGORY).read()
    in_doubt = receipts.filter("status_code IS NULL AND error LIKE 'DeliveryStopped%'")
    assert (in_doubt.count() == len(MATCHED_DOCS)) == (waves == 1)
    assert collect_sorted_rows(receipts.filter("status_code = 200"), "label") == sorted(
        zip([*MATCHED_DOCS, "o13"])
    )
    assert not receiver.unrecorded(receipts)


def test_sender_rejects_callable_without_event_parameter():
    with pytest.raises(TypeError):
        Sender(reliable_receiver)


def test_task_failure_writes_receipts_for_all_possibly_sent_events(
    spark, store, example, tmp_path
):
    receiver = RecordingReceiver(tmp_path)
    record_event = receiver.sender.send

    def crash_on_first_attempt(event: dict) -> int:
        status = record_event(event)
        if event["label"] == "o05" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return status

    outbox.backfill_conversions(Inputs.from_folder(spark, example), store)
    receipts = outbox.resume_delivery(store, Sender(crash_on_first_attempt, tasks=2))
    acknowledged = receipts.filter("error IS NULL")
    lost = receipts.filter("error LIKE 'TaskLost%'")
    assert collect_sorted_rows(acknowledged, "label", "status_code") == sorted(
        (d, 200) for d in [*MATCHED_DOCS, "o13"]
    )
    assert ("o05", None) in collect_sorted_rows(lost, "label", "status_code")
    assert lost.count() < acknowledged.count()
    received_counts = Counter((event["label"],) for event in receiver.events())
    assert received_counts["o05",] == 2 and received_counts <= Counter(
        collect_sorted_rows(receipts, "label")
    )
    assert outbox.resume_delivery(store, ACCEPT_ALL).isEmpty()


def test_all_events_have_receipts_after_executor_and_shuffle_loss(
    spark, store, example, tmp_path
):
    receiver = RecordingReceiver(tmp_path)
    midway_marker = tmp_path / "midway"
    lost_marker = tmp_path / "lost"
    record_event = receiver.sender.send

    def wait_for_marker(marker: Path) -> None:
        deadline = time.monotonic() + 60
        while not marker.exists() and time.monotonic() < deadline:
            time.sleep(0.02)

    def crash_after_shuffle_loss(event: dict) -> int:
        status = record_event(event)
        if event["label"] == "o05" and not midway_marker.exists():
            midway_marker.touch()
            wait_for_marker(lost_marker)
            os._exit(1)
        return status

    def simulate_shuffle_loss() -> None:
        wait_for_marker(midway_marker)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        lost_marker.touch()

    outbox.backfill_conversions(Inputs.from_folder(spark, example), store)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_shuffle_loss)
        receipts = outbox.resume_delivery(
            store, Sender(crash_after_shuffle_loss, tasks=2)
        )
        future.result()
    assert [event["label"] for event in receiver.events()].count("o05") == 2
    assert collect_sorted_rows(receipts.filter("status_code = 200"), "label") == sorted(
        zip([*MATCHED_DOCS, "o13"])
    )
    assert not receiver.unrecorded(receipts)


@pytest.mark.parametrize("tasks", [1, 3, 20])
def test_events_are_partitioned_evenly_across_sender_tasks(spark, store, tasks):
    events = spark.range(6000).select("id", lit(RUN_DATE).alias("run_date"))
    partition_id_sender = Sender(lambda event: TaskContext.get().partitionId(), tasks)
    receipts = deliver_conversions(
        events, partition_id_sender, store.table("receipts"), ["id"]
    )
    partition_sizes = Counter(collect_sorted_rows(receipts, "status_code"))
    assert len(partition_sizes) == tasks and partition_sizes.total() == 6000
    assert max(partition_sizes.values()) < 1.5 * 6000 / tasks


def test_interruption_between_waves_preserves_earlier_receipts(
    spark, store, example, tmp_path, monkeypatch
):
    outbox.backfill_conversions(Inputs.from_folder(spark, example), store)
    receiver = RecordingReceiver(tmp_path)
    original_deliver = outbox.deliver_conversions

    def deliver_first_wave_only(events, sender, receipts, **kwargs):
        if receipts.version:
            raise InterruptedError
        return original_deliver(events, sender, receipts, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(outbox, "deliver_conversions", deliver_first_wave_only)
        outbox.resume_delivery(store, replace(receiver.sender, waves=2))
    assert 0 < len(receiver.events()) < len(MATCHED_DOCS)
    outbox.resume_delivery(store, replace(receiver.sender, waves=3))
    assert sorted(event["label"] for event in receiver.events()) == sorted(
        [*MATCHED_DOCS, "o13"]
    )


def test_dry_run_and_rehearsal_do_not_modify_live_outbox_or_receipts(
    spark, store, example
):
    inputs = Inputs.from_folder(spark, example)
    dry_run = run_daily(inputs, store, RUN_DATE)
    assert dry_run.receipts is None and dry_run.totals.attempts == 0

    rehearsal = rehearse_yesterday(inputs, store, date(2024, 1, 31), ACCEPT_ALL)
    # As of the next day, the form submission matching order o05 is outside the lookback window.
    expected = [(doc, TEST_CATEGORY) for doc in MATCHED_DOCS if doc != "o05"]
    assert collect_sorted_rows(rehearsal.receipts, "label", "category") == expected
    assert (
        store.outbox(LIVE_CATEGORY).version
        == store.receipts(LIVE_CATEGORY).version
        == 0
    )


def test_duplicate_site_fails_jobs_before_any_write(spark, store, tmp_path):
    folder = write_tables(
        tmp_path / "tables", sites=[*SITES, ("3", "a.example", "TRK-C")]
    )
    with pytest.raises(RegistryError):
        run_daily(Inputs.from_folder(spark, folder), store, RUN_DATE, sender=ACCEPT_ALL)
    with pytest.raises(RegistryError):
        loads.load_orders(Inputs.from_folder(spark, folder), store)
    assert not Path(store.root).exists()


def test_backfill_overwrites_only_requested_date_partitions(
    spark, store, awkward, tmp_path
):
    inputs = Inputs.from_folder(spark, awkward)
    table = store.outbox(LIVE_CATEGORY)
    all_conversions = outbox.backfill_conversions(inputs, store)
    partition_dirs = Path(store.root, "outbox", "category=Verified Order").glob(
        "run_date=*"
    )
    assert (
        len(list(partition_dirs))
        == all_conversions.select("run_date").distinct().count()
        > 3
    )

    outbox.backfill_conversions(inputs, store, days=(date(2024, 1, 29), RUN_DATE))
    assert_same_rows(table.read(), all_conversions)

    empty_inputs = Inputs.from_folder(spark, write_tables(tmp_path / "empty"))
    outbox.backfill_conversions(empty_inputs, store, days=(RUN_DATE, RUN_DATE))
    assert_same_rows(table.read(), all_conversions.filter(col("run_date") != RUN_DATE))


def test_late_order_catch_up_is_idempotent(spark, store, awkward):
    inputs = Inputs.from_folder(spark, awkward)
    first_result = outbox.late_order_catch_up(inputs, store).toArrow()
    assert_same_rows(outbox.late_order_catch_up(inputs, store), first_result)


def test_loads_are_idempotent_and_preserve_raw_values_in_quarantine(
    spark, store, example
):
    inputs = Inputs.from_folder(spark, example)
    for _ in range(2):
        orders = loads.load_orders(inputs, store)
        touches = loads.load_touches(inputs, store)
    assert (orders.clean.count(), touches.clean.count()) == (12, 14)
    assert collect_sorted_rows(
        orders.quarantined, "doc", "raw_phone", "raw_site", "status"
    ) == [
        ("o10", "n/a", "a.example", "no_phone"),
        ("o11", None, "a.example", "no_phone"),
        ("o12", "9000000001", "A.example", "unknown_site"),
    ]
    invalid_phones = collect_sorted_rows(
        touches.quarantined.filter("status != 'bad_id'"), "raw_phone", "status"
    )
    assert invalid_phones == [("1-2-3", "short_phone"), ("unknown", "no_key")]

    loaded = loads.LoadedInputs(inputs, store)
    assert_same_rows(loaded.attributed_on(RUN_DATE), inputs.attributed_on(RUN_DATE))
    assert "PartitionFilters: [isnotnull(order_day" in get_executed_plan(
        loaded.orders_of(RUN_DATE)
    )


@pytest.mark.parametrize("job", [loads.load_orders, loads.load_touches])
def test_incremental_loads_match_full_load(spark, store, awkward, job):
    inputs = Inputs.from_folder(spark, awkward)
    full_load = job(inputs, store).all_rows()
    partial_load = job(inputs, store, RUN_DATE).all_rows()
    assert_same_rows(partial_load, full_load.filter(col("loaded_at") < str(RUN_DATE)))
    for day in (date(2024, 3, 1), date(2024, 3, 1), RUN_DATE):
        assert_same_rows(job(inputs, store, day).all_rows(), full_load)


@pytest.mark.parametrize(
    "layout",
    [identity.IdentityTable, partial(identity.BucketedIdentityTable, buckets=3)],
)
def test_merged_identities_match_full_rebuild_and_give_same_attribution(
    spark, store, awkward, layout
):
    inputs = Inputs.from_folder(spark, awkward)
    table = layout(store)
    failing_touches = inputs.touches.withColumn(
        "cid", expr("if(cid < 'v', cid, raise_error('stopped'))")
    )
    with pytest.raises(Exception, match="stopped"):
        identity.merge_touches(failing_touches, table)
    with pytest.raises(FileNotFoundError):
        table.read()
    is_recent = col("loaded_at") >= "2024-01-29"
    for batch_filter in (is_recent, ~is_recent, ~is_recent):
        identity.merge_touches(inputs.touches.filter(batch_filter), table)
    assert_same_rows(table.read(), best_touches(inputs.touches))
    run = run_daily(inputs, store, RUN_DATE, identity=table)
    assert_same_rows(run.attributed, inputs.attributed_on(RUN_DATE))


@pytest.mark.parametrize("buckets", [2, 16])
def test_bucketed_identities_are_never_shuffled(
    cluster_like, example, tmp_path, buckets
):
    inputs = Inputs.from_folder(cluster_like, example)
    table = identity.BucketedIdentityTable(
        Store(cluster_like, f"{tmp_path}/it's a store"), buckets
    )
    identity.merge_touches(inputs.touches, table)
    assert len(table.read().inputFiles()) <= buckets
    assert "Exchange" not in get_executed_plan(table.read())
    plan_above_scan, bucketed_marker, _ = get_executed_plan(
        table.candidates(inputs.orders)
    ).partition("Bucketed: true")
    assert bucketed_marker and "Exchange" not in plan_above_scan
    assert not cluster_like.catalog.listTables()


def test_bucketed_identities_are_compacted_to_one_file_per_bucket(
    spark, store, example
):
    touches = Inputs.from_folder(spark, example).touches
    table = identity.BucketedIdentityTable(store, 1, fold_every=2)
    for source in ("chat", "request", "contact"):
        identity.merge_touches(touches.filter(col("source") == source), table)
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(
        table.read(), best_touches(touches.filter("source != 'communication'"))
    )


def test_cli_runs_jobs(spark, store, example, tmp_path, capsys):
    path_args = ["--tables", example, "--store", store.root]
    cli.main(["identity", *path_args])
    cli.main(["daily", *path_args, "--date", "2024-01-30", "--use-identity"])
    assert "66.67" in capsys.readouterr().out
    cli.main(["backfill", *path_args, "--days", "2024-01-31", "2024-02-01"])
    cli.main(["resume", *path_args, "--sender", f"{__name__}:ACCEPT_ALL"])
    assert collect_sorted_rows(
        store.receipts(LIVE_CATEGORY).read(), "label", "status_code"
    ) == [("o13", 200)]
    cli.main(["stream", "web-touches", *path_args, "--batch-mib", "4096"])
    assert "w6-old" in capsys.readouterr().out
    cli.main(
        ["query", "scan_orders", "--tables", example, "--output", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 15
