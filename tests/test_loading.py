"""Tests for loading uploads. All test data, including malformed lines, is synthetic."""

import re
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from tests.support import (
    NOON_UTC,
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql,
    settings,
    upload,
    disable_broadcast_joins,
)
from tillbook.entities import (
    ADDRESS,
    BILLING,
    ENTITIES,
    ORDER,
    PROMOTION,
    REVIEW,
    SHIPPING,
)
from tillbook.functions import checks
from tillbook.jobs import loads, loads_sql
from tillbook.operators.loading import load_uploads
from tillbook.sources import files
from tillbook.sources.literal import create_dataframe
from tillbook.sources.store import Store
from tillbook.sources.uploads import read_upload_lines
from tillbook.workflows import gated_loads
from tillbook.workflows.legacy_load import load_with_legacy_checks
from tillbook.workflows.load_runs import load_until_stopped

orders = partial(upload, "order_data")
ORDER_HEADER = "order_id,order_date,quantity,product_id,customer_id"


@pytest.fixture
def waiting(spark, make_data):
    """Return a factory that builds a writable store and a DataFrame of pending upload lines."""

    def prepare(*uploads, **tables):
        data_dir = make_data(upload_lines=sum(uploads, []), **tables)
        return Store.writable_copy(spark, data_dir), read_upload_lines(spark, data_dir)

    return prepare


def keys(store, entity):
    return sorted(key for (key,) in collect_rows(store.read(entity), entity.key))


def test_load_preserves_existing_rows_and_is_idempotent(waiting):
    lines = ["changed,2", "y,3", "x,003", ",", "z,4.0"]
    store, lines = waiting(
        upload(BILLING.folder, "a.csv", "order_id,billing_id", *lines),
        upload(BILLING.folder, "b.csv.part", "order_id,billing_id", "unfinished,5"),
        shop_billing=[(1, "a"), (2, "b")],
    )
    [first] = load_uploads(store, lines, [BILLING])
    [second] = load_uploads(store, lines, [BILLING])
    assert first.status[1:] == (5, 2, 1, 1, 1)
    assert second.status[1:] == (5, 2, 3, 0, 0)
    assert collect_rows(second.added) == []
    assert store.read_additions(BILLING).inputFiles() == first.added.inputFiles()
    assert_same_rows(collect_rows(store.read(BILLING)), [(1, "a"), (2, "b"), (3, "x")])


def test_deduplication_orders_by_file_name_then_typed_values(waiting):
    store, lines = waiting(
        orders("c.csv", ORDER_HEADER, "2,2024-01-01,10,p,1", "2,2024-01-01,9,p,1"),
        orders("b.csv", ORDER_HEADER, "1,2020-01-01,1,p,1"),
        orders(
            "a.csv",
            ORDER_HEADER,
            "1,2024-01-01,5,p,7",
            "1,2024-01-01,5,p,",
            "2,bad,1,p,1",
        ),
        shop_order=[(None,) * 5, (None,) * 5],
    )
    [load] = load_uploads(store, lines, [ORDER])
    day = date(2024, 1, 1)
    assert_same_rows(
        collect_rows(load.added), [("1", day, 5, "p", None), ("2", day, 9, "p", 1)]
    )


def test_multi_file_append_is_atomic(spark, waiting, monkeypatch):
    store, lines = waiting(
        upload(BILLING.folder, "a.csv", "billing_id", *map(str, range(100)))
    )
    original_move, move_calls = files.move, []

    def fail_first_move(*args):
        move_calls.append(args)
        if len(move_calls) == 1:
            raise OSError("storage is gone")
        original_move(*args)

    monkeypatch.setattr(files, "move", fail_first_move)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        with pytest.raises(OSError):
            load_uploads(store, lines, [BILLING])
        assert keys(store, BILLING) == []
        [load] = load_uploads(store, lines, [BILLING])
    assert (len(move_calls), len(load.added.inputFiles())) == (2, 10)
    assert keys(store, BILLING) == list(range(100))


def test_run_resumed_after_order_append_matches_uninterrupted_run(
    spark, messy_dir, caplog
):
    lines = read_upload_lines(spark, messy_dir)
    baseline, resumed = (Store.writable_copy(spark, messy_dir) for _ in range(2))
    with caplog.at_level("INFO", "tillbook"):
        load_until_stopped(resumed, lines, stop_after=ORDER)
    assert [record.args[0] for record in caplog.records] == [
        e.table for e in ENTITIES[:6]
    ]
    assert [e for e in ENTITIES if not resumed.read_additions(e).isEmpty()] == list(
        ENTITIES[:7]
    )
    for store in (baseline, resumed):
        load_uploads(store, lines)
    for entity in ENTITIES:
        assert_same_rows(
            collect_rows(resumed.read(entity)), collect_rows(baseline.read(entity))
        )


def test_load_is_deterministic_across_partitioning_and_restarts(spark, messy_dir):
    lines = read_upload_lines(spark, messy_dir)
    entities = [PROMOTION, ORDER, BILLING]
    baseline, resumed = (Store.writable_copy(spark, messy_dir) for _ in range(2))
    load_uploads(baseline, lines, entities)
    load_uploads(resumed, lines.repartition(7), entities[:2])
    load_uploads(resumed, lines.repartition(3), entities)
    for entity in entities:
        assert_same_rows(
            collect_rows(resumed.read(entity)), collect_rows(baseline.read(entity))
        )


def test_small_batch_detects_existing_keys_in_large_table(spark, waiting):
    store, lines = waiting(
        upload(BILLING.folder, "a.csv", "billing_id", "7", "007", "-1", "x"),
        shop_billing=[(n, None) for n in range(100_000)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        [load, _] = load_uploads(store, lines, [BILLING, ORDER])
    assert load.status[1:] == (4, 1, 2, 0, 1)


@pytest.fixture
def append_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every append."""
    original_prepare, plans = Store.prepare, []

    def capture_plan(self, entity, df, scratch):
        plans.append(physical_plan(df))
        return original_prepare(self, entity, df, scratch)

    monkeypatch.setattr(Store, "prepare", capture_plan)
    return plans


def test_small_batch_is_broadcast_to_avoid_shuffling_large_table(
    spark, waiting, append_plans
):
    store, lines = waiting(
        upload(BILLING.folder, "a.csv", "billing_id", "7"),
        shop_billing=[(n, None) for n in range(100_000)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        load_uploads(store, lines, [BILLING])
    assert re.search(r"BroadcastHashJoin .* LeftSemi", append_plans[0])
    assert "line_text" not in append_plans[0]


def test_bucketed_join_shuffles_only_the_batch(
    spark, make_data, tmp_path, append_plans
):
    store = Store(
        spark, str(tmp_path / "it's 100%"), make_data(shop_billing=[(1, None)])
    )
    with disable_broadcast_joins(spark):
        for ids in ("12", "123", "34"):
            batch_dir = make_data(
                upload_lines=upload(BILLING.folder, "a.csv", "billing_id", *ids)
            )
            load_uploads(store, read_upload_lines(spark, batch_dir), [BILLING])
    assert keys(store, BILLING) == [1, 2, 3, 4]
    assert all(
        "Bucketed: true" in plan and plan.count("Exchange") == 1
        for plan in append_plans
    )


def test_key_index_is_hash_joined_without_deduplication(spark, make_data, append_plans):
    data_dir = make_data(
        shop_billing=[(1, None)],
        upload_lines=upload(BILLING.folder, "a.csv", "billing_id", *"11222x"),
    )
    store = Store.writable_copy(spark, data_dir, keep_keys=True)
    store.keys(BILLING)
    store.append(BILLING, create_dataframe(spark, [(1, None)], BILLING.schema))
    with disable_broadcast_joins(spark):
        [load] = load_uploads(store, read_upload_lines(spark, data_dir), [BILLING])
    assert load.status[1:] == (6, 1, 2, 2, 1)
    assert re.search(r"ShuffledHashJoin .* BuildLeft", append_plans[-1])
    assert not re.search(r"HashAggregate.*functions=\[\]", append_plans[-1])


def test_key_index_is_invalidated_when_table_files_change(spark, make_data, tmp_path):
    store = Store(spark, str(tmp_path / "store"), make_data(shop_billing=[(1, None)]))
    store.append(BILLING, create_dataframe(spark, [(2, None)], BILLING.schema))
    assert sorted(collect_rows(store.keys(BILLING))) == [(1,), (2,)]
    assert collect_rows(replace(store, base=None).keys(BILLING)) == [(2,)]


def test_malformed_quotes_reject_only_the_affected_line(waiting):
    malformed = ['"1,a', '2",b', '"' * 5001, '"3"x,c']
    store, lines = waiting(
        upload(BILLING.folder, "a.csv", "billing_id,order_id", *malformed, "4,d")
    )
    [load] = load_uploads(store, lines, [BILLING])
    assert (load.status.rejected, collect_rows(load.added)) == (4, [(4, "d")])


def test_loads_entity_with_custom_range_rule(waiting):
    store, lines = waiting(orders("a.csv", ORDER_HEADER, "1,2024-01-01,50,p,1"))
    bulk_rule = partial(checks.in_range, low=1, high=50)
    fields = [
        replace(f, rule=bulk_rule) if f.name == "quantity" else f for f in ORDER.fields
    ]
    [load] = load_uploads(store, lines, [replace(ORDER, fields=tuple(fields))])
    assert load.status.inserted == 1


def test_later_week_inserts_corrected_order_without_updating_loaded_orders(
    spark, make_data
):
    sunday = NOON_UTC + timedelta(days=6, hours=11)
    monday = NOON_UTC + timedelta(days=6, hours=12)
    data_dir = make_data(
        upload_lines=orders("y.csv", ORDER_HEADER, "1,2020-01-01,5,p,", at=sunday)
        + orders("z.csv", ORDER_HEADER, "2,2020-01-01,0,p,", at=sunday)
        + orders(
            "a.csv", ORDER_HEADER, "1,2020-01-01,1,p,", "2,2020-01-01,2,p,", at=monday
        )
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        inserted_df = loads.load_orders_week_by_week(spark, data_dir)
    assert_same_rows(
        collect_rows(inserted_df, "order_id", "quantity", "run_week"),
        [("1", 5, date(2024, 7, 1)), ("2", 2, date(2024, 7, 8))],
    )


def test_invalid_line_blocks_its_folder_unless_ungated(waiting):
    store, lines = waiting(
        upload("review", "a.csv", "review_id,review_score", "r1,5", "r2,6"),
        upload("shipping", "a.csv", "shipping_id,shipment_status", "1,Shipped"),
        upload(BILLING.folder, "a.csv", "billing_id", "1", "x"),
    )
    gated_loads.load_all_or_nothing(store, lines, [REVIEW, SHIPPING, BILLING])
    assert [keys(store, entity) for entity in (REVIEW, SHIPPING, BILLING)] == [
        [],
        [1],
        [1],
    ]


def test_rejected_file_does_not_block_same_key_in_another_file(waiting):
    store, lines = waiting(
        upload("review", "a.csv", "review_id,review_score", "r1,1", "r2,6"),
        upload("review", "b.csv", "review_id,review_score", "r1,5"),
    )
    status_df = gated_loads.load_clean_files(store, lines, [REVIEW])
    assert_same_rows(
        collect_rows(status_df, "file_name", "inserted"), [("a.csv", 0), ("b.csv", 1)]
    )
    assert collect_rows(store.read(REVIEW), "review_score") == [(5,)]


_PROMOTION_HEADER = "promotion_id,promotion_price"
_ADDRESS_HEADER = "address_id,city,country,detailed_address,postal_code"


def test_legacy_checks_reject_valid_lines(spark, make_data):
    data_dir = make_data(
        upload_lines=upload("promotion_data", "a.csv", _PROMOTION_HEADER, "AB12,0.9")
        + upload(
            "address_data",
            "a.csv",
            _ADDRESS_HEADER,
            "1,c,c,d,AB1 2CD",
            "2,c,c,d,AB( [CD",
        )
        + upload("seller_data", "a.csv", "seller_id,seller_name,contact", "1,S,0")
        + upload("shipping", "a.csv", "shipping_id,shipment_status", "1,Shipped")
        + orders("a.csv", ORDER_HEADER, "1,2024-01-01,99,p,", "2,2024-01-01,0,p,")
        + orders("c.csv", ORDER_HEADER, "3,2024-01-01,1,p,", "4,16-09-2023,1,p,")
        + orders("b.csv", ORDER_HEADER, "2,2024-01-01,1,p,")
    )
    comparison = {
        row[0]: row[1:]
        for row in collect_rows(loads.load_with_literal_checks(spark, data_dir))
    }
    assert len(comparison) == len(ENTITIES)
    assert comparison["promotion_data"] == (
        "promotion_data",
        1,
        False,
        0,
        1,
        0,
        1,
        0,
        0,
    )
    assert comparison["address_data"] == ("address_data", 2, False, 0, 2, 0, 2, 0, 0)
    assert comparison["shipping"] == ("seller_data", 1, False, 0, 1, 0, 1, 0, 0)
    assert comparison["order_data"] == (None, 0, True, 4, 2, 2, 0, 1, 1)


def test_legacy_checks_accept_invalid_lines(waiting):
    store, lines = waiting(
        upload("promotion_data", "a.csv", _PROMOTION_HEADER, "A.Z,0.09", "d,1.01"),
        upload("address_data", "a.csv", _ADDRESS_HEADER, "1,c,c,d,3", "2,,c,d,3"),
        upload("review", "a.csv", "review_id,review_score", "r1,0", "r2,6"),
        upload("shipping", "a.csv", "shipping_id,shipment_status", "1,Lost", ",Lost"),
    )
    failures, _ = load_with_legacy_checks(store, lines)
    assert failures == {}
    loaded_keys = [
        keys(store, entity) for entity in (PROMOTION, ADDRESS, REVIEW, SHIPPING)
    ]
    assert loaded_keys == [["A.Z", "d"], ["1"], ["r1", "r2"], [1]]


def test_legacy_load_comparison_reconciles_all_inserted_keys(spark, messy_dir):
    sql = f"SELECT folder, inserted FROM ({loads_sql.LOAD_STATUS})"
    inserted_by_folder = dict(run_sql(messy_dir, sql)[1])
    comparison = loads.load_with_literal_checks(spark, messy_dir).collect()
    assert {
        row.folder: row.standard_inserted for row in comparison
    } == inserted_by_folder
    for row in comparison:
        matched_count = row.same_rows + row.differing_rows
        assert row.standard_inserted == matched_count + row.only_standard
        assert row.legacy_inserted == matched_count + row.only_legacy
        assert (
            row.legacy_loaded == (row.gate_failures == 0) == (row.legacy_inserted > 0)
        )
