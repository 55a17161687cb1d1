"""Tests for the store, landing zone, exports, batched tables and scratch directories."""

import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, desc

from tests.support import assert_same_rows, physical_plan, collect_rows, settings
from tillbook.entities import BILLING, ENTITIES, SELLER
from tillbook.functions.csv_text import BYTE_ORDER_MARK
from tillbook.operators import fields
from tillbook.sources import files, uploads
from tillbook.sources.batched import AppendTable, UpsertTable
from tillbook.sources.exports import TIMESTAMP_FORMAT_MINUTES, OutputFolder
from tillbook.sources.landing import read_landing_zone, scan_landing_zone
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import Scratch, get_shared_folder
from tillbook.sources.store import Shop, Store

FIXED_TIMESTAMP = datetime(2024, 3, 9, 4, 5, 6)


def bills(spark, *ids):
    rows = [(f"o{n}", n, "x") for n in ids]
    return create_dataframe(spark, rows, "order_id string, billing_id int, note string")


def test_create_missing_preserves_rows_and_append_matches_columns_by_name(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "my store 100%"))
    assert store.create_missing() == list(ENTITIES)
    assert collect_rows(store.append(BILLING, bills(spark, 1))) == [(1, "o1")]
    assert store.create_missing() == []
    assert collect_rows(store.append(BILLING, bills(spark, 2))) == [(2, "o2")]
    written_df = store.read_as_written(BILLING)
    assert written_df.dtypes == [("billing_id", "bigint"), ("order_id", "string")]
    assert_same_rows(collect_rows(written_df), [(1, "o1"), (2, "o2")])
    assert len(list(Path(store.root).iterdir())) == len(ENTITIES)


def test_writable_copy_does_not_modify_base_store(spark, make_data):
    base_dir = make_data(shop_billing=[(1, "o1")])
    store_copy = Store.writable_copy(spark, base_dir)
    assert store_copy.create_missing() == [SELLER]
    store_copy.append(BILLING, bills(spark, 2))
    assert store_copy.read(BILLING).count() == 2
    assert collect_rows(store_copy.read_additions(BILLING)) == [(2, "o2")]
    assert collect_rows(Store(spark, base_dir).read(BILLING)) == [(1, "o1")]
    assert not Path(base_dir, "shop_seller.parquet").exists()


def test_pinned_snapshot_excludes_later_appends(spark, make_data):
    store = Store.writable_copy(spark, make_data())
    store.append(BILLING, bills(spark, 1))
    shop = Shop(store.read).pinned()
    store.append(BILLING, bills(spark, 2))
    assert collect_rows(shop.sql("SELECT count(*) FROM Shop_BILLING")) == [(1,)]


def test_reading_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "misspelt")).read(BILLING)


def test_landing_zone_reads_only_csv_files_directly_in_folders(spark, tmp_path):
    for name, text in {
        "review/a 100%+é.csv": "id,score\r\n1,5\r\n\r\n2,4",
        "review/b.tmp": "id\n3\n",
        "review/header only.csv": "id\n",
        "review/empty.csv": "",
        "review/archive/old.csv": "id\n4\n",
        "stray.csv": "id\n5\n",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    lines = (
        read_landing_zone(spark, str(tmp_path)).drop("uploaded_at").orderBy("line_no")
    )
    assert collect_rows(lines) == [
        ("review", "a 100%+é.csv", line_no, "id,score\r", text)
        for line_no, text in [(2, "1,5\r"), (3, "\r"), (4, "2,4")]
    ]


def test_large_file_keeps_header_and_line_numbers_across_splits(spark, tmp_path):
    (tmp_path / "review").mkdir()
    (tmp_path / "review/big.csv").write_text(
        "no\n" + "".join(f"{n}\n" for n in range(2, 5000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_landing_zone(spark, str(tmp_path))
        unnumbered = collect_rows(
            scan_landing_zone(spark, str(tmp_path)), "header_text", "line_text"
        )
    expected = [(n, "no", str(n)) for n in range(2, 5000)]
    assert_same_rows(
        collect_rows(lines, "line_no", "header_text", "line_text"), expected
    )
    assert_same_rows(unnumbered, [line[1:] for line in expected])


@pytest.mark.parametrize("read", [read_landing_zone, scan_landing_zone])
def test_reads_uploads_with_hidden_file_names(spark, tmp_path, read):
    names = [
        "a.csv",
        "_b.csv",
        "_B.csv",
        ".c.csv",
        "_[1] 5%+.csv",
        "_parts.csv/part-0.csv",
    ]
    for name in [*names, "_unfinished.csv.part", "_parts.csv/_SUCCESS"]:
        path = tmp_path / "zone [1]/review" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"id\n{name}\n")
    lines = collect_rows(
        read(spark, str(tmp_path / "zone [1]")), "folder", "file_name", "line_text"
    )
    assert_same_rows(
        lines, [("review", name.partition("/")[0], name) for name in names]
    )


def test_scan_landing_zone_does_not_shuffle(spark, tmp_path):
    (tmp_path / "review").mkdir()
    (tmp_path / "review/a.csv").write_text("id\n1\nid\n2\n")
    lines = scan_landing_zone(spark, str(tmp_path))
    plan = physical_plan(lines)
    assert "FileScan text" in plan and "hashpartitioning" not in plan
    assert_same_rows(collect_rows(lines, "line_text"), [("1",), ("2",)])


def test_field_alignment_is_unchanged_when_headers_exceed_broadcast_limit(
    spark, messy_dir, monkeypatch
):
    def collect_aligned_fields():
        df = fields.align_fields(uploads.read_upload_lines(spark, messy_dir), ENTITIES)
        return collect_rows(df.orderBy("folder", "file_name", "line_no"), "fields")

    expected = collect_aligned_fields()
    monkeypatch.setattr(fields, "MAX_SHARED_HEADERS", 2)
    assert collect_aligned_fields() == expected


def test_csv_export_preserves_sort_order_and_round_trips(spark, tmp_path):
    names = [
        'a,"b"',
        "two\r\nlines",
        "lone\rreturn",
        "#",
        " padded ",
        "back\\",
        "",
        "NA",
        None,
    ]
    df = create_dataframe(spark, enumerate(names), "n int, name string").orderBy(
        desc("n")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export = OutputFolder(str(tmp_path / "new"), FIXED_TIMESTAMP).write_csv(
            df, "names"
        )
    assert export.name == "names_2024-03-09_04_05_06.csv"
    exported_names = []
    for part in sorted((tmp_path / "new" / export.name).glob("part-*")):
        with part.open(newline="") as csv_file:
            exported_names += [record["name"] for record in csv.DictReader(csv_file)]
    assert exported_names == ["NA", *reversed(names[:-1])]
    assert_same_rows(collect_rows(export.rows), enumerate(names))


def test_export_does_not_overwrite_existing_outputs(spark, tmp_path):
    output = OutputFolder(str(tmp_path), FIXED_TIMESTAMP)
    first, second = (
        output.write_csv(spark.range(n), "x", TIMESTAMP_FORMAT_MINUTES) for n in (1, 0)
    )
    assert (first.name, first.rows.count()) == ("x_2024-03-09_04_05.csv", 1)
    assert (second.name, second.rows.count()) == ("x_2024-03-09_04_05-2.csv", 0)
    assert (
        "".join(part.read_text() for part in (tmp_path / second.name).glob("part-*"))
        == '"id"\n'
    )


def test_single_file_export_distinguishes_nulls_from_strings(spark, tmp_path):
    rows = [(1, "NA"), (2, None), (3, ""), (None, 'a "b"')]
    df = create_dataframe(spark, rows, "n int, name string").orderBy(
        asc_nulls_last("n")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export = OutputFolder(str(tmp_path), FIXED_TIMESTAMP).write_csv(
            df, "x", single_file=True
        )
    [output_file] = tmp_path.iterdir()
    assert output_file.read_text() == '"n","name"\n1,"NA"\n2,NA\n3,""\nNA,"a ""b"""\n'
    assert collect_rows(export.rows) == rows


def test_large_export_is_split_into_part_files_with_headers(spark, tmp_path):
    export = OutputFolder(str(tmp_path), FIXED_TIMESTAMP).write_csv(
        spark.range(0, 300_000, 1, 2), "x"
    )
    parts = (tmp_path / export.name).glob("part-*")
    assert [part.read_text()[:5] for part in parts] == ['"id"\n'] * 4
    assert collect_rows(export.rows.agg(count("*"), count_distinct("id"))) == [
        (300_000, 300_000)
    ]


def test_append_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    uncommitted_writer = spark.range(50).write.option(success_marker_option, False)
    uncommitted_writer.parquet(str(tmp_path / "batch-1-crashed"))
    for batch_id in (0, 1, 1, 0):
        table.append(batch_id, spark.range(2))
    assert table.read().count() == 4


def test_upsert_table_merges_each_batch_once_across_snapshots(spark, tmp_path):
    schema = "key string, total bigint"
    table = UpsertTable(spark, str(tmp_path), schema, ("key",), snapshot_every=2)

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    for batch_id, keys in [
        (0, ["a", None]),
        (1, ["a"]),
        (1, ["a"]),
        (2, ["b", None]),
        (3, ["a"]),
    ]:
        table.merge(
            batch_id,
            create_dataframe(spark, [(key, 1) for key in keys], schema),
            sum_by_key,
        )
    assert_same_rows(collect_rows(table.read()), [("a", 3), ("b", 1), (None, 2)])
    assert not any("batch-0" in path for path in table.read().inputFiles())


def test_upsert_table_directory_count_stays_bounded(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", ("id",), snapshot_every=4)
    for batch_id in [*range(50), 3]:
        table.upsert(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert len(list(tmp_path.iterdir())) <= 10
    assert_same_rows(collect_rows(table.read()), zip(range(50)))


def test_upsert_table_rejects_out_of_order_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id bigint", ("id",))
    table.upsert(5, spark.range(1))
    with pytest.raises(ValueError, match="older"):
        table.upsert(4, spark.range(1))


def test_scratch_dir_defaults_to_shared_folder_and_deletes_only_its_own_files(
    spark, tmp_path
):
    assert Scratch(spark).path("x").startswith(get_shared_folder(spark))
    (tmp_path / "kept").write_text("")
    with Scratch(spark, str(tmp_path)) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_get_shared_folder_creates_checkpoint_dir_once_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(checkpoint_dirs[1]).is_dir() and len(checkpoint_dirs) == 2
