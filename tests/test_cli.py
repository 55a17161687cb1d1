"""End-to-end CLI tests, from CSV files on disk to reports. All upload data is synthetic."""

import pytest

from tillbook.cli import main

UPLOADS = {
    "category_data/c.csv": "category_id,category_name,category_description\n1,Toys,Things\n",
    "product_data/p.csv": (
        "product_id,category_id,product_name,product_description,price,brand,registration_date\n"
        'p1,1,"Kite, red",Flies,12.5,Acme,2023-01-01\n'
    ),
    "order_data/o.csv": (
        "order_id,quantity,order_date,customer_id,product_id\r\n"
        "o1,2,2024-01-01,1,p1\r\no2,77,2024-01-02,1,p1\r\n,,,,\r\n"
    ),
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands each bare ``--name`` to ``--name=<tmp_path>/name``."""
    for name, text in UPLOADS.items():
        path = tmp_path / "uploads" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(text.encode())

    def run_cli(*args: str) -> str:
        needs_path = [arg.startswith("--") and "=" not in arg for arg in args]
        main(
            [
                f"{arg}={tmp_path / arg[2:]}" if expand else arg
                for arg, expand in zip(args, needs_path)
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_update_creates_store_and_is_idempotent(run, tmp_path):
    update_args = (
        "update",
        "--uploads",
        "--store",
        "--output",
        "--clock=2024-03-09T04:05:06",
    )
    first = run(*update_args)
    second = run(*update_args)
    assert first == second
    assert (
        "|table|shop_order|1|NULL|" in first
        and "|report|rank_order_value|1|25.0|" in first
    )
    report = tmp_path / "output/most_profitable_products_2024-03-09_04_05_06.csv"
    assert (
        report.read_text() == '"product_name","total_amount_sold"\n"Kite, red",25.0\n'
    )
    assert len(list((tmp_path / "output").iterdir())) == 2 * (1 + 6 + 11)


def test_load_can_reject_entire_files(run):
    output = run("load", "--uploads", "--store", "--hold-back=file")
    assert (
        "|order_data|o.csv|3|2|false|0|" in output
        and "|product_data|p.csv|1|0|true|1|" in output
    )


@pytest.mark.parametrize(
    ("option", "stored"),
    [("--date-format=dd-MM-yyyy", "2023-09-16"), ("--checks=legacy", "NULL")],
)
def test_load_accepts_day_first_order_dates(run, tmp_path, option, stored):
    orders_csv = "order_id,order_date,quantity,product_id\no9,16-09-2023,1,p1\n"
    (tmp_path / "uploads/order_data/sheet.csv").write_text(orders_csv)
    run("load", "--uploads", "--store", option)
    assert f"|o9|{stored}|" in run("sql", "--store", "SELECT * FROM shop_order")


def test_streamed_uploads_can_be_queried(run, tmp_path):
    run("stream", "--uploads", "--store", "--checkpoint", "--quarantine")
    assert "|o1|" in run("sql", "--store", "--save", "SELECT order_id FROM SHOP_ORDER")
    assert list((tmp_path / "save").glob("query_*.csv"))


def test_copy_does_not_overwrite_existing_store(run, spark, tmp_path):
    run("stream", "--uploads", "--store", "--checkpoint", "--files-per-batch=2")
    run("copy", "--store", "--to")
    with pytest.raises(FileExistsError):
        run("copy", "--store", "--to")
    assert spark.read.parquet(str(tmp_path / "to/shop_order.parquet")).count() == 1
