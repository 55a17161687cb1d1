"""Edge-case tests for column expressions. All emails, phone and card numbers are synthetic."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from tests.support import collect_rows, settings
from tillbook.functions import aggregates, checks, conversion, csv_text, labels
from tillbook.functions.student_t import critical_value
from tillbook.sources.literal import create_dataframe


def apply_column_function(spark, function, values, data_type="string"):
    df = create_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("check", "passing", "failing"),
    [
        (
            checks.is_email,
            ["a.b&%+-_@x-1.y.com"],
            ["a@x.org", "a@x.COM", "a b@x.com", "a@x.com\n"],
        ),
        (
            checks.is_customer_phone,
            ["044-00000000001"],
            ["44-00000000001", "044-0000000000١"],
        ),
        (
            checks.is_seller_phone,
            ["44-00000000001"],
            ["044-00000000001", "4400000000001"],
        ),
        (checks.is_card_number, ["0000111122223333"], ["1.5E+15", "000011112222333"]),
        (checks.is_present, ["a", " a", "\N{NO-BREAK SPACE}"], ["", " \t\r\n"]),
        (checks.is_alphabetic, ["Ana"], ["", "Zoë", "Ann Lee", "Ann-Lee"]),
        (
            checks.has_iso_date_shape,
            ["2024-02-29", "2024-13-45"],
            ["29-02-2024", "2024-2-9"],
        ),
        (checks.has_promotion_code, ["AB12", "xxAB123"], ["ab12", "A12", "AB1"]),
        (checks.is_postcode, ["AB1 2CD", "\U0001f600b\r \n d"], ["AB12CD", "AB12 3CD"]),
        (partial(checks.shorter_than, length=50), ["", "\U0001f600" * 49], ["x" * 50]),
        (
            partial(checks.is_one_of, allowed=checks.SHIPMENT_STATUSES),
            ["Shipped"],
            ["shipped"],
        ),
    ],
)
def test_string_checks_accept_valid_and_reject_invalid_or_null(
    spark, check, passing, failing
):
    expected = [True] * len(passing) + [False] * (len(failing) + 1)
    assert apply_column_function(spark, check, [*passing, *failing, None]) == expected


@pytest.mark.parametrize(
    ("check", "passing", "failing"),
    [
        (partial(checks.in_range, low=1, high=5), ["1", "5"], ["0", "6"]),
        (checks.is_discount, ["0.1", "1"], ["0.0999", "1.0001"]),
        (partial(checks.at_most, high=10_000), ["10000", "-1"], ["10000.0001"]),
    ],
)
def test_numeric_checks_have_inclusive_bounds(spark, check, passing, failing):
    values = [*map(Decimal, passing + failing), None]
    expected = [True] * len(passing) + [False] * (len(failing) + 1)
    assert apply_column_function(spark, check, values, "decimal(14,4)") == expected


@pytest.mark.parametrize(
    ("data_type", "parsed", "refused"),
    [
        ("int", {"+7": 7, "-007": -7}, ["7.0", "1e3", "2147483648", "7\r", "٧"]),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808"]),
        (
            "decimal(6,4)",
            {
                "0.00005": Decimal("0.0001"),
                "-0.00005": Decimal("-0.0001"),
                "1": Decimal(1),
            },
            ["99.99995", ".5", "5.", "1e0"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2023-02-29", "2024-6-3", "2024-06-03 10:00", "2024", "0000-01-01"],
        ),
    ],
)
def test_parse_converts_valid_values_and_returns_null_otherwise(
    spark, data_type, parsed, refused
):
    convert = partial(conversion.parse, data_type=data_type)
    expected = [*parsed.values(), *[None] * len(refused)]
    assert apply_column_function(spark, convert, [*parsed, *refused]) == expected


def test_day_first_date_format_is_parsed_strictly(spark):
    convert = partial(conversion.parse_date, date_format="dd/MM/yyyy")
    date_strings = ["03/07/2024", "07/13/2024", "3/7/2024", "03-07-2024", "31/04/2024"]
    assert apply_column_function(spark, convert, date_strings) == [
        date(2024, 7, 3),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("date_format", ["yy-MM-dd", "yyyy-MM", "yyyy-MM-dd HH"])
def test_unsupported_date_format_raises(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        conversion.parse_date(lit(""), date_format)


_FIELD = strategies.text(alphabet='a é,"\\\t\U0001f600', max_size=6)
_LINES = strategies.lists(strategies.lists(_FIELD, min_size=1, max_size=5), min_size=30)


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    _LINES,
    strategies.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    strategies.booleans(),
)
def test_csv_parsing_round_trips_with_stdlib_writer(spark, records, quoting, use_crlf):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator="\r\n" if use_crlf else "\n"
    )
    writer.writerows(records)

    def parse_line(line):
        return transform(csv_text.split_fields(line), csv_text.unquote)

    assert (
        apply_column_function(spark, parse_line, buffer.getvalue().split("\n")[:-1])
        == records
    )


def test_split_fields_keeps_very_long_quoted_field_intact(spark):
    field = '"' + 'a,""' * 100_000 + '"'
    assert apply_column_function(spark, csv_text.split_fields, [f"{field},b"]) == [
        [field, "b"]
    ]


def test_header_names_strips_bom_quotes_whitespace_and_carriage_return(spark):
    header = f'{csv_text.BYTE_ORDER_MARK}"id", name\t,,"a,b",NA\r'
    assert apply_column_function(spark, csv_text.header_names, [header]) == [
        ["id", "name", "", "a,b", "NA"]
    ]


def test_deviation_bands_have_exclusive_lower_bounds(spark):
    band = partial(labels.deviation_band, mean=lit(100), deviation=lit(10))
    expected = [*labels.DEVIATION_BANDS, None, None]
    assert (
        apply_column_function(spark, band, [101, 100, 90, 80, None], "int") == expected
    )


def test_value_equal_to_mean_is_labelled_below(spark):
    side = partial(labels.side_of_mean, mean=lit(5), above="up", below="down")
    assert apply_column_function(spark, side, [6, 5, None], "int") == [
        "up",
        "down",
        None,
    ]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 7, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        days = apply_column_function(spark, labels.utc_day, timestamps, "timestamp")
    assert days == [date(2024, 7, 1), date(1969, 12, 31)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2], (3, True, True)),
        ([1, None], (None, False, True)),
        ([], (None, True, False)),
    ],
)
def test_sum_all_and_any_aggregates_handle_nulls_and_empty_input(
    spark, values, expected
):
    is_positive = col("value") > 0
    result_df = create_dataframe(
        spark, [(value,) for value in values], "value int"
    ).agg(
        aggregates.aggregate_propagating_nulls(F.sum, "value"),
        aggregates.all_rows_match(is_positive),
        aggregates.any_row_matches(is_positive),
    )
    assert collect_rows(result_df) == [expected]


def test_critical_values_match_published_t_table(spark):
    t_table = {
        1: 12.706204736,
        2: 4.302652730,
        3: 3.182446305,
        10: 2.228138852,
        30: 2.042272456,
        80: 1.990063421,
        100: 1.983971519,
        1000: 1.962339081,
        10**10: 1.959963985,
    }
    *values, zero_dof_value = apply_column_function(
        spark, critical_value, [*t_table, 0], "bigint"
    )
    assert values == pytest.approx(list(t_table.values()), abs=2e-9)
    assert zero_dof_value is None
