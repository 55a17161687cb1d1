"""Generate a small shop dataset with the data quality issues that the table schemas allow.

All data is synthetic, including the emails, phone and card numbers and the deliberately
malformed lines. Every foreign key is skewed: one value accounts for about a third of the rows.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import NOON_UTC
from tillbook.entities import ENTITIES, Entity, Field

_NAMES = ["Ana", "ana", "Zoë", "", " \t", "NA", 'Bo "B", Jr', "two\nlines", "a\\"]
_NAMES += ["\N{GRINNING FACE}", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"]
_PRICES = [
    None,
    "0",
    "-5",
    "0.0001",
    "99",
    "99.5",
    "100",
    "999",
    "999.0001",
    "1000",
    "12.3456",
]
_DAYS = [
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2021, 12, 31),
    date(2024, 6, 30),
]
_DAYS += [date(2022, 1, 1) + timedelta(days=61 * n) for n in range(15)]
_STATUSES = ["Delivered", "Delivered", "Shipped", "delivered", "", None]
_FILE_NAMES = [
    "b.csv",
    "a 100%+é.csv",
    "_x:[1]*.csv",
    "Z%20.csv",
    ".csv",
    "c.CSV",
    "d.csv.tmp",
]

# Raw upload values by data type or field name: (well-formed values, invalid or edge-case values).
_TEXTS = {
    "bigint": (
        ["3", "+4", "005", "-6"],
        ["7.0", "1e3", "x", "9223372036854775808", "٣", "- 1"],
    ),
    "int": (["1", "5", "02"], ["0", "6", "10", "11", "-1", "2.5", "2147483648"]),
    "date": (
        ["2024-02-29", "1500-01-01", "2024-07-03"],
        [
            "2023-02-29",
            "2024-13-45",
            "03-07-2024",
            "03/07/2024",
            "31-04-2024",
            "03-07/2024",
        ]
        + ["2024-6-3", "2024-07-03 10:00", "0000-01-01"],
    ),
    "decimal(14,4)": (
        ["10000", "-1.5", "0.00005", "10000.00004"],
        ["10000.00005", "1e2", ".5", "5.", "-10000000000", "1,5"],
    ),
    "decimal(6,4)": (
        ["0.1", "1", "0.09995", "1.00004"],
        ["0.09", "1.01", "100", "99.99995"],
    ),
    "string": (
        ["p1", "p2", "a,b", 'say "hi"', "back\\", "é" * 49],
        ["é" * 50, "x" * 6000, "na"],
    ),
    "email": (
        ["a.b+c@example.com"],
        ["a@example.org", "a b@example.com", "a@example.COM"],
    ),
    "contact_number": (["044-00000000001"], ["44-00000000001", "044-0000000001"]),
    "contact": (["44-00000000001"], ["044-00000000001"]),
    "card_number": (["0000111122223333"], ["4.20000E+15", "000011112222333"]),
    "postal_code": (["AB1 2CD", "\U0001f600b, éCD"], ["AB12CD", "AB12 3CD"]),
    "shipment_status": (["In-Transit", "Out for Delivery"], ["delivered", "Lost"]),
    "order_id": ([f"o{n}" for n in range(190, 215)], ["o1.0"]),
}


def generate_messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def skewed_key(parent_count: int, prefix: str | None = None):
        number = 1 if rng.random() < 1 / 3 else rng.randrange(parent_count + 3)
        if rng.random() < 0.08:
            return None
        return number if prefix is None else f"{prefix}{number}"

    def pick_decimal(choices: list):
        text = pick(choices)
        return None if text is None else Decimal(text)

    def messy_string(template: str) -> str:
        return pick(
            [template, template, f" {template}\n", template.upper(), "", "\t"]
        ).format(rng.randrange(90))

    orders = [
        (
            f"o{rng.randrange(200)}" if rng.random() < 0.9 else None,
            pick(_DAYS),
            (
                pick([1, 1, 1, 2, 2, 3, 10, 0, -2])
                if rng.random() < 0.95
                else pick([None, 365])
            ),
            skewed_key(30, "p"),
            skewed_key(40),
        )
        for _ in range(300)
    ]
    return {
        "shop_order": orders + orders[:20] + [(None,) * 5] * 5,
        "shop_customer": [
            (
                customer_id,
                messy_string("u{}@example.com"),
                pick(_NAMES),
                pick(_NAMES),
                messy_string("044-{:011}"),
                pick([None, messy_string("{:016}")]),
            )
            for customer_id in [*range(40), None, None]
        ],
        "shop_address": [
            (
                f"{n}",
                pick(["Aby", "aby", "", "Cray", "Dun"]),
                pick("XYx"),
                "",
                "",
                skewed_key(40),
            )
            for n in range(45)
        ],
        "shop_product": [
            (
                f"p{n}",
                skewed_key(6),
                pick([None, *_NAMES]),
                "",
                pick(_DAYS),
                pick_decimal(_PRICES),
                pick([None, "A", "B"]),
            )
            for n in range(2, 30)
        ]
        + [("p1", 2, "Best", None, None, Decimal("7.7777"), "A")],
        "shop_category": [
            (n, pick(["Toys", "Tools", "a,\r\nb"]), "") for n in [*range(6), 77]
        ],
        "shop_subcategory": [
            (f"{n}", pick([None, *_NAMES]), skewed_key(6)) for n in range(5, 14)
        ],
        "shop_promotion": [
            (
                f"AB{n}",
                skewed_key(6),
                pick_decimal([None, "0.5", "0.5", "0.3333", "1.2"]),
                None,
                pick(_DAYS),
            )
            for n in range(5, 16)
        ],
        "shop_provide": [
            (f"{n}", skewed_key(12), skewed_key(30, "p")) for n in range(60)
        ],
        "shop_review": [
            (
                f"{n}",
                skewed_key(40),
                skewed_key(30, "p"),
                pick([1, 2, 3, 4, 5, 5, 9, None]),
            )
            for n in range(50)
        ],
        "shop_billing": [(n, skewed_key(200, "o")) for n in range(150)],
        "shop_shipping": [
            (pick([n, n, n, None]), skewed_key(150), pick(_STATUSES))
            for n in range(120)
        ],
        "upload_lines": [
            line for entity in ENTITIES for line in _generate_uploads(rng, entity)
        ]
        + [
            (
                "returns_data",
                "r.csv",
                2,
                NOON_UTC,
                "order_id,reason,,REASON",
                "17,bent,x",
            )
        ],
        "branch_lines": [
            (
                folder,
                f"_[{file_name}",
                line_no,
                uploaded_at,
                header,
                text,
                uploaded_at - timedelta(len(file_name) * 9),
            )
            for entity in ENTITIES
            for folder, file_name, line_no, uploaded_at, header, text in _generate_uploads(
                rng, entity
            )
        ],
    }


def generate_fully_priced_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return the messy tables, adjusted so every sales row has an amount and a review score."""
    tables = generate_messy_tables(seed)
    priced_product_ids = {
        key for key, *_, price, _ in tables["shop_product"] if price is not None
    }
    tables["shop_order"] = [
        (order_id, order_date, quantity, product_id, customer_id)
        for order_id, order_date, quantity, product_id, customer_id in tables[
            "shop_order"
        ]
        if quantity is not None and product_id in priced_product_ids
    ]
    tables["shop_review"] = [(f"{n}", n % 40, None, 1 + n % 7 % 5) for n in range(55)]
    return tables


def _generate_uploads(rng: random.Random, entity: Entity) -> list[tuple]:
    """Generate an entity's upload lines. Two files are clean; others may change header mid-file."""
    lines = []
    for file_no, file_name in enumerate(_FILE_NAMES):
        error_rate = 0 if file_no < 2 else 0.12
        uploaded_at = NOON_UTC + timedelta(hours=12 * rng.randrange(40))
        for line_no in range(2, 26):
            if line_no == 2 or rng.random() < error_rate / 2:
                fields, header = _generate_header(rng, entity, error_rate)
            values = [_value(rng, entity, field, error_rate) for field in fields]
            if rng.random() < error_rate:
                values = rng.choice(
                    [values[:-1], [*values, "surplus"], [""] * len(values), [""]]
                )
            text = ",".join(
                _format_csv_field(rng, value) for value in values
            ) + rng.choice(["", "\r"])
            lines.append((entity.folder, file_name, line_no, uploaded_at, header, text))
    return lines


def _generate_header(
    rng: random.Random, entity: Entity, error_rate: float
) -> tuple[list[Field], str]:
    fields = list(entity.fields)
    if rng.random() < 0.5:
        rng.shuffle(fields)
    if rng.random() < 4 * error_rate:
        extra_names = ["", "note, long", entity.key.upper(), entity.columns[-1]]
        fields.insert(
            rng.randrange(len(fields)), Field(rng.choice(extra_names), "string")
        )
    if rng.random() < error_rate:
        fields.pop()
    header = ",".join(_format_csv_field(rng, field.name) for field in fields)
    return fields, rng.choice(["", "\N{BYTE ORDER MARK}"]) + header + rng.choice(
        ["", "\r"]
    )


def _value(rng: random.Random, entity: Entity, field: Field, error_rate: float) -> str:
    valid_values, edge_cases = _TEXTS.get(field.name) or _TEXTS[field.data_type]
    if rng.random() < error_rate:
        return rng.choice([*edge_cases, "", "NA"])
    if field.name == entity.key and field.name != "order_id":
        prefix = {"promotion_id": "AB", "product_id": "p"}.get(
            field.name, rng.choice(["", "0"])
        )
        return (
            f"{prefix}{rng.choice([41, rng.randrange(10, 60), rng.randrange(10, 200)])}"
        )
    return rng.choice(valid_values)


def _format_csv_field(rng: random.Random, value: str) -> str:
    padded = rng.choice([value, value, f" {value}\t"])
    if "," in value or '"' in value or rng.random() < 0.2:
        return '"' + padded.replace('"', '""') + '"'
    return padded
