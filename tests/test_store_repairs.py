"""Tests for corrections, key constraint enforcement and run comparison, using synthetic data."""

from datetime import timedelta
from decimal import Decimal

from tests.support import NOON_UTC, assert_same_rows, collect_rows, upload
from tillbook.entities import ORDER, SHIPPING
from tillbook.jobs import loads, reports
from tillbook.sources.scratch import Scratch
from tillbook.sources.store import Store
from tillbook.sources.uploads import read_upload_lines
from tillbook.workflows.corrections import apply_corrections, read_history
from tillbook.workflows.key_enforcement import enforce_key_constraints


def test_corrections_are_idempotent_and_keep_version_history(
    spark, make_data, tmp_path
):
    header = "shipping_id,billing_id,shipment_status"
    next_day = NOON_UTC + timedelta(1)
    data_dir = make_data(
        shop_shipping=[
            (1, 5, "Shipped"),
            (2, 6, "lost"),
            (None, 7, None),
            (None, 7, None),
        ],
        upload_lines=upload(
            "shipping", "b.csv", header, "1,5,In-Transit", "1,5,Delivered"
        )
        + upload(
            "shipping",
            "a.csv",
            header,
            "1,5,Shipped",
            "2,6,Lost",
            "3,,Shipped",
            at=next_day,
        ),
    )
    lines_df = read_upload_lines(spark, data_dir)
    first_store, rerun_store = (
        Store(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    apply_corrections(Store(spark, data_dir), lines_df, first_store, [SHIPPING])
    apply_corrections(first_store, lines_df, rerun_store, [SHIPPING])

    expected = [
        (1, 5, "Shipped"),
        (2, 6, "lost"),
        (3, None, "Shipped"),
        *[(None, 7, None)] * 2,
    ]
    for store in (first_store, rerun_store):
        assert_same_rows(collect_rows(store.read(SHIPPING)), expected)
    history_df = read_history(first_store, SHIPPING)
    assert_same_rows(
        collect_rows(history_df, "shipping_id", "version", "shipment_status"),
        [(1, 1, "Shipped"), (1, 2, "Delivered"), (1, 3, "Shipped"), (3, 1, "Shipped")],
    )
    assert_same_rows(
        collect_rows(read_history(rerun_store, SHIPPING)), collect_rows(history_df)
    )


def test_orphan_removal_cascades_to_dependent_rows(spark, make_data, tmp_path):
    valid_row = ("o2", None, 1, "fine", None)
    data_dir = make_data(
        shop_product=[("lost", 9, *[None] * 5), ("fine", *[None] * 6)],
        shop_order=[
            ("o1", None, 1, "lost", None),
            valid_row,
            valid_row,
            ("o2", *[None] * 4),
            (None,) * 5,
        ]
        + [("o3", None, 1, "lost", 4)],
        shop_billing=[(1, "o1"), (2, "o2")],
        shop_shipping=[(7, 1, None), (8, 2, None)],
    )
    removed_df = loads.enforce_store_keys(spark, data_dir, str(tmp_path / "new"))
    assert_same_rows(
        collect_rows(removed_df),
        [
            ("shop_product", "lost", "orphan"),
            ("shop_order", "o1", "parent_removed"),
            ("shop_billing", "1", "parent_removed"),
            ("shop_shipping", "7", "parent_removed"),
            ("shop_order", "o2", "repeated_key"),
            ("shop_order", "o2", "repeated_key"),
            ("shop_order", "o3", "orphan"),
            ("shop_order", None, "null_key"),
        ],
    )
    assert collect_rows(Store(spark, str(tmp_path / "new")).read(ORDER)) == [valid_row]


def test_key_enforcement_does_not_stage_valid_rows(
    spark, make_data, tmp_path, monkeypatch
):
    original_stage, staged_counts = Scratch.stage, []

    def stage_and_record_count(*args):
        staged_df = original_stage(*args)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(Scratch, "stage", stage_and_record_count)
    valid_rows = [(n, None, "Shipped") for n in range(100)]
    source = Store(
        spark, make_data(shop_shipping=[*valid_rows, valid_rows[0], (100, 5, None)])
    )
    target = Store(spark, str(tmp_path / "new"))
    removed_df = enforce_key_constraints(source, target, str(tmp_path / "quarantine"))
    expected = [("0", "repeated_key"), ("100", "orphan")]
    assert_same_rows(collect_rows(removed_df, "row_key", "reason"), expected)
    assert_same_rows(collect_rows(target.read_as_written(SHIPPING)), valid_rows)
    assert max(staged_counts) == 2


def test_comparison_reports_new_and_reranked_rows_and_distinguishes_na_from_null(
    spark, make_data
):
    header = "order_id,order_date,quantity,product_id"
    data_dir = make_data(
        shop_product=[
            (product_id, None, name, None, None, Decimal(2), None)
            for product_id, name in [("a", "NA"), ("b", None)]
        ],
        shop_order=[("o1", None, 1, "a", None)],
        upload_lines=upload("order_data", "o.csv", header, "o2,2024-07-01,3,b"),
    )
    assert_same_rows(
        collect_rows(reports.compare_report_runs(spark, data_dir)),
        [
            ("rank_order_value", "o1", None, 1, 2, 2.0, 2.0),
            ("rank_order_value", "o2", None, None, 1, None, 6.0),
            ("most_profitable_products", "NA", None, 1, 2, 2.0, 2.0),
            ("most_profitable_products", None, None, None, 1, None, 6.0),
            ("product_sales_rank", "a", "NA", 1, 2, 1.0, 1.0),
            ("product_sales_rank", "b", None, None, 1, None, 3.0),
        ],
    )
