"""Tests for streaming restarts, batch replays and late-arriving data, using synthetic uploads."""

import os
from dataclasses import dataclass, field
from datetime import date, timedelta
from time import monotonic

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, signum, unix_seconds

from tests.support import (
    NOON_UTC,
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    upload,
)
from tillbook.entities import BILLING, CATEGORY, ORDER, PRODUCT, REVIEW
from tillbook.jobs import streams_sql
from tillbook.operators.loading import load_uploads
from tillbook.sources.batched import UpsertTable
from tillbook.sources.landing import scan_landing_zone
from tillbook.sources.literal import create_dataframe
from tillbook.sources.store import Store
from tillbook.sources.uploads import filter_csv_lines, read_upload_lines
from tillbook.streaming import summaries
from tillbook.streaming.late_parents import CategorySales
from tillbook.streaming.loads import StreamLoader
from tillbook.streaming.replay import (
    run_available_now,
    assign_batches_by_time,
    replay,
    replay_as_files,
)


@dataclass(frozen=True)
class RecordingLoader(StreamLoader):
    """Loader that records each batch's row count and fails once, after writing its first batch."""

    batches: list = field(default_factory=list)

    def load_batch(self, lines, batch_id):
        super().load_batch(lines, batch_id)
        self.batches.append((batch_id, lines.count()))
        if len(self.batches) == 1:
            raise OSError("stopped before the batch was committed")


def test_restart_replays_batch_idempotently_then_reads_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "zone"
    checkpoint = str(tmp_path / "checkpoint")
    (landing_dir / "review").mkdir(parents=True)
    (landing_dir / "review/z.csv").write_text("review_id,review_score\nr1,5\nr2,9\n")
    store = Store(spark, str(tmp_path / "store"))
    loader = RecordingLoader(store, [REVIEW, BILLING], str(tmp_path / "quarantine"))

    with pytest.raises(StreamingQueryException):
        run_available_now(loader.from_landing_zone(str(landing_dir)), checkpoint)
    run_available_now(loader.from_landing_zone(str(landing_dir)), checkpoint)
    (landing_dir / "review/a.csv").write_text(
        "review_score,review_id\n1,r1\n2,r2\n3,r3\n"
    )
    run_available_now(loader.from_landing_zone(str(landing_dir)), checkpoint)

    assert loader.batches == [(0, 2), (0, 2), (1, 3)]
    stored_rows = collect_rows(store.read(REVIEW), "review_id", "review_score")
    assert_same_rows(stored_rows, [("r1", 5), ("r2", 2), ("r3", 3)])
    assert collect_rows(loader.quarantine.read()) == [
        ("review", "z.csv", 3, "r2,9", "review_score", 1)
    ]


def test_hidden_and_old_files_are_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "zone"
    checkpoint = str(tmp_path / "checkpoint")
    (landing_dir / "review").mkdir(parents=True)
    stream_store, batch_store = (
        Store(spark, str(tmp_path / name)) for name in ("streamed", "batched")
    )
    loader = StreamLoader(stream_store, [REVIEW], str(tmp_path / "quarantine"))

    for new_files in [
        {"a.csv": 0},
        {"_b.csv": 0, "old [1].csv": 30},
        {".c.csv": 400},
        {},
    ]:
        for name, days_old in new_files.items():
            (landing_dir / "review" / name).write_text(
                f"review_id,review_score\n{name},5\nbad,9\n"
            )
            os.utime(
                landing_dir / "review" / name,
                ((NOON_UTC - timedelta(days_old)).timestamp(),) * 2,
            )
        run_available_now(loader.from_landing_zone(str(landing_dir)), checkpoint)
        load_uploads(batch_store, scan_landing_zone(spark, str(landing_dir)), [REVIEW])

    expected = [("a.csv",), ("_b.csv",), ("old [1].csv",), (".c.csv",)]
    assert_same_rows(collect_rows(loader.quarantine.read(), "file_name"), expected)
    for store in (stream_store, batch_store):
        assert_same_rows(collect_rows(store.read(REVIEW), "review_id"), expected)


def measure_max_stage_tasks(spark, tmp_path, file_names: list[str]) -> int:
    """Stream one review file per name and return the maximum task count of any stage."""
    (tmp_path / "zone/review").mkdir(parents=True)
    for name in file_names:
        (tmp_path / "zone/review" / name).write_text(
            f"review_id,review_score\n{name},5\nbad,9\n"
        )
    loader = StreamLoader(
        Store(spark, str(tmp_path / "store")), [REVIEW], str(tmp_path / "bad")
    )
    writer = loader.from_landing_zone(str(tmp_path / "zone")).trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert_same_rows(
        collect_rows(loader.store.read(REVIEW), "review_id"), zip(file_names)
    )
    assert_same_rows(
        collect_rows(loader.quarantine.read(), "file_name"), zip(file_names)
    )
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_glob_characters_in_file_names_do_not_inflate_listing_tasks(spark, tmp_path):
    file_names = [
        f"{n} {suffix}.csv"
        for n in range(3)
        for suffix in ("[copy] 5%+", "{a}", "?", "*", "a")
    ]
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 10_000}
    ):
        assert measure_max_stage_tasks(spark, tmp_path, file_names) <= len(file_names)


def test_stream_does_not_create_one_task_per_file(spark, tmp_path):
    file_names = [
        f"{n}.csv" for n in range(40 + 4 * spark.sparkContext.defaultParallelism)
    ]
    assert (
        measure_max_stage_tasks(spark.newSession(), tmp_path, file_names)
        < len(file_names) / 2
    )


def test_running_stream_discovers_hidden_and_glob_like_file_names(spark, tmp_path):
    (tmp_path / "zone/review").mkdir(parents=True)
    loader = StreamLoader(
        Store(spark, str(tmp_path / "store")), [REVIEW], str(tmp_path / "bad")
    )
    with settings(spark, {"spark.sql.streaming.noDataProgressEventInterval": "1s"}):
        writer = loader.from_landing_zone(str(tmp_path / "zone")).trigger(
            processingTime="1 second"
        )
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        try:
            for name in ("a [1].csv", "_b.csv"):
                (tmp_path / "sent").write_text("review_id,review_score\nbad,9\n")
                (tmp_path / "sent").rename(tmp_path / "zone/review" / name)
            deadline = monotonic() + 120
            while loader.quarantine.read().count() < 2 and monotonic() < deadline:
                query.awaitTermination(1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        collect_rows(loader.quarantine.read(), "file_name"),
        [("a [1].csv",), ("_b.csv",)],
    )


def test_streamed_files_store_the_same_orders_as_streamed_lines(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    loader = StreamLoader(Store.writable_copy(spark, data_dir), [ORDER])
    replay_as_files(
        filter_csv_lines(read_upload_lines(spark, data_dir), [ORDER]),
        loader.from_landing_zone,
    )
    expected = run_sql(data_dir, streams_sql.ORDERS_ADDED_ON_ARRIVAL)[1]
    assert_same_rows(collect_rows(loader.store.read_additions(ORDER)), expected)


def test_deduplication_keeps_earliest_upload_within_batch(spark, make_data):
    header = "review_id,review_score"
    data_dir = make_data(
        upload_lines=upload(
            "review", "a.csv", header, "r1,1", at=NOON_UTC + timedelta(hours=1)
        )
        + upload("review", "z.csv", header, "r1,5", at=NOON_UTC)
    )
    loader = StreamLoader(Store.writable_copy(spark, data_dir), [REVIEW, BILLING])
    replay(read_upload_lines(spark, data_dir), lit(0), loader.from_lines)
    assert collect_rows(loader.store.read(REVIEW), "review_score") == [(5,)]


@dataclass(frozen=True)
class FailOnceTable(UpsertTable):
    """Table that fails once, after writing its first upsert."""

    upserts: list = field(default_factory=list)

    def upsert(self, batch_id, df):
        super().upsert(batch_id, df)
        self.upserts.append(batch_id)
        if len(self.upserts) == 1:
            raise OSError("stopped before the batch was committed")


@pytest.mark.parametrize(("customers", "expected"), [([1], [(1, 2)]), ([], [])])
def test_replayed_batch_is_not_counted_twice(
    spark, make_data, tmp_path, customers, expected
):
    store = Store(
        spark, make_data(shop_customer=[(n, "", "", "", "", None) for n in customers])
    )
    table = FailOnceTable(
        **vars(summaries.customer_orders_table(spark, str(tmp_path / "t")))
    )
    input_dir = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")
    order_writer = create_dataframe(
        spark, [("o", None, 1, "p", 1)], ORDER.schema
    ).write.mode("append")
    order_writer.parquet(input_dir)
    orders_stream = spark.readStream.schema(ORDER.schema).parquet(input_dir)
    stream_writer = summaries.track_customer_orders(orders_stream, store, table)

    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_available_now(stream_writer, checkpoint)
    order_writer.parquet(input_dir)
    run_available_now(stream_writer, checkpoint)

    assert table.upserts == [0, 0, 1]
    assert collect_rows(table.read(), "customer_id", "number_of_orders") == expected


def test_replay_delivers_every_row_once_in_time_order(spark, messy_dir):
    lines_df = read_upload_lines(spark, messy_dir)
    batches = []

    def record_batch(batch_df, _batch_id):
        batches.append(
            [uploaded_at for (uploaded_at,) in collect_rows(batch_df, "uploaded_at")]
        )

    replay(
        lines_df,
        assign_batches_by_time(lines_df, "uploaded_at"),
        lambda s: s.writeStream.foreachBatch(record_batch),
    )
    first, second, third = batches
    assert max(first) < min(second) and max(second) < min(third)
    assert len(first + second + third) == lines_df.count()


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "reversed"])
def test_orders_match_bills_regardless_of_arrival_order(
    spark, make_data, tmp_path, direction
):
    due_at = NOON_UTC + timedelta(hours=72)
    bill_times = {
        "early": NOON_UTC - timedelta(days=30),
        "due": due_at,
        "late": due_at + timedelta(microseconds=1),
        "stray": NOON_UTC,
    }
    order_lines = [
        f"{order_id},2024-07-01,1,p"
        for order_id in ("early", "due", "late", "unbilled")
    ]
    rows = upload(
        ORDER.folder, "o.csv", "order_id,order_date,quantity,product_id", *order_lines
    )
    for order_id, billed_at in bill_times.items():
        rows += upload(
            BILLING.folder,
            f"{order_id}.csv",
            "billing_id,order_id",
            f"1,{order_id}",
            at=billed_at,
        )
    lines_df = read_upload_lines(spark, make_data(upload_lines=rows))
    table = summaries.billing_match_table(spark, str(tmp_path / "match"))

    batch_key = direction * signum(
        unix_seconds("uploaded_at") - NOON_UTC.timestamp()
    ).cast("int")
    replay(
        lines_df,
        batch_key,
        lambda stream: summaries.match_orders_to_bills(stream, table),
    )

    overdue = dict(
        collect_rows(
            table.read().filter("order_seen_at IS NOT NULL"), "order_id", "overdue"
        )
    )
    assert overdue == {"early": False, "due": False, "late": True, "unbilled": True}


def test_late_order_updates_daily_totals_after_far_future_order(
    spark, make_data, tmp_path
):
    data_dir = make_data(
        shop_product=[("p", 1, *[None] * 5)], shop_category=[(1, "Toys", "")]
    )
    store = Store(spark, data_dir)
    table = summaries.category_units_table(spark, str(tmp_path / "units"))
    past, future = date(2022, 1, 1), date(2099, 1, 1)
    order_rows = [
        ("0", past, None, "p", 1),
        ("1", future, 1, "p", 1),
        ("2", past, 4, "p", 1),
    ]

    orders_df = create_dataframe(spark, order_rows, ORDER.schema)
    batch_key = col("order_id")
    replay(
        orders_df,
        batch_key,
        lambda stream: summaries.track_category_units(stream, store, table),
    )

    assert_same_rows(
        collect_rows(table.read()), [(past, 1, "Toys", 2, 4), (future, 1, "Toys", 1, 1)]
    )


def test_late_arriving_category_reassigns_orders_and_replays_are_idempotent(
    spark, make_data, tmp_path
):
    store = Store(spark, make_data(shop_order=[("o1", date(2024, 3, 5), 2, "p", 1)]))
    sales = CategorySales(store, str(tmp_path / "sales"))
    sales.count_stored_orders()
    assert collect_rows(sales.read()) == [(None, "2024-03", 1, 2, None, 0)]
    steps = [
        (
            {PRODUCT: "p,7,Kite,Flies,2023-01-01,2.5,Acme"},
            (None, "2024-03", 1, 2, 5.0, 0),
        ),
        (
            {CATEGORY: "7,Toys,Things", ORDER: "o2,2024-03-09,1,p,1"},
            (7, "2024-03", 2, 3, 7.5, 1),
        ),
    ]
    for batch_id, (line_by_entity, expected) in enumerate(steps):
        uploaded_at = NOON_UTC + timedelta(batch_id)
        files = [
            upload(e.folder, "a.csv", ",".join(e.columns), line, at=uploaded_at)
            for e, line in line_by_entity.items()
        ]
        lines_df = read_upload_lines(spark, make_data(upload_lines=sum(files, [])))
        for _ in range(batch_id + 1):
            sales.apply_batch(lines_df, batch_id)
            assert collect_rows(sales.read()) == [expected]
