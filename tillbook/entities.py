"""Definitions of the shop's twelve entities: schemas, upload folders, keys and validation rules.

These definitions drive table creation, validation, loading and auditing.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from tillbook.functions import checks

Rule = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``not_null`` is a table-level constraint. ``rule`` validates the parsed value of an upload;
    null values fail it. ``parent`` is the referenced table if the column is a foreign key.
    """

    name: str
    data_type: str
    not_null: bool = False
    rule: Rule | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Entity:
    """A table definition and its upload folder. The first field is the primary key."""

    table: str
    folder: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def requires(self, field: Field) -> bool:
        """Return whether the field must be non-null for a row to be valid."""
        return field.name == self.key or field.not_null or field.rule is not None


CUSTOMER = Entity(
    "shop_customer",
    "customer_data",
    (
        Field("customer_id", "bigint"),
        Field("email", "string", not_null=True, rule=checks.is_email),
        Field("first_name", "string", not_null=True, rule=checks.is_known),
        Field("last_name", "string", not_null=True, rule=checks.is_known),
        Field("contact_number", "string", not_null=True, rule=checks.is_customer_phone),
        Field("card_number", "string", rule=checks.is_card_number),
    ),
)
CATEGORY = Entity(
    "shop_category",
    "category_data",
    (
        Field("category_id", "bigint"),
        Field("category_name", "string", not_null=True, rule=checks.is_known),
        Field(
            "category_description",
            "string",
            not_null=True,
            rule=partial(checks.shorter_than, length=50),
        ),
    ),
)
PRODUCT = Entity(
    "shop_product",
    "product_data",
    (
        Field("product_id", "string"),
        Field("category_id", "bigint", parent="shop_category"),
        Field("product_name", "string", rule=partial(checks.shorter_than, length=50)),
        Field(
            "product_description",
            "string",
            rule=partial(checks.shorter_than, length=100),
        ),
        Field("registration_date", "date", rule=checks.is_known),
        Field("price", "decimal(14,4)", rule=partial(checks.at_most, high=10_000)),
        Field("brand", "string", rule=checks.is_known),
    ),
)
PROMOTION = Entity(
    "shop_promotion",
    "promotion_data",
    (
        Field("promotion_id", "string", rule=checks.has_promotion_code),
        Field("category_id", "bigint", parent="shop_category"),
        Field("promotion_price", "decimal(6,4)", rule=checks.is_discount),
        Field("promotion_description", "string"),
        Field("promo_expiration_date", "date"),
    ),
)
ADDRESS = Entity(
    "shop_address",
    "address_data",
    (
        Field("address_id", "string"),
        Field("city", "string", not_null=True),
        Field("country", "string", not_null=True),
        Field("postal_code", "string", not_null=True, rule=checks.is_postcode),
        Field("detailed_address", "string", not_null=True),
        Field("customer_id", "bigint", parent="shop_customer"),
    ),
)
SHIPPING = Entity(
    "shop_shipping",
    "shipping",
    (
        Field("shipping_id", "bigint"),
        Field("billing_id", "bigint", parent="shop_billing"),
        Field(
            "shipment_status",
            "string",
            rule=partial(checks.is_one_of, allowed=checks.SHIPMENT_STATUSES),
        ),
    ),
)
ORDER = Entity(
    "shop_order",
    "order_data",
    (
        Field("order_id", "string"),
        Field("order_date", "date", rule=checks.is_known),
        Field("quantity", "int", rule=partial(checks.in_range, low=1, high=10)),
        Field("product_id", "string", rule=checks.is_known, parent="shop_product"),
        Field("customer_id", "bigint", parent="shop_customer"),
    ),
)
SUBCATEGORY = Entity(
    "shop_subcategory",
    "sub_category_data",
    (
        Field("sub_category_id", "string"),
        Field("sub_category_name", "string", rule=checks.is_known),
        Field("category_id", "bigint", parent="shop_category"),
    ),
)
PROVIDE = Entity(
    "shop_provide",
    "provide_data",
    (
        Field("provide_id", "string"),
        Field("seller_id", "bigint", parent="shop_seller"),
        Field("product_id", "string", parent="shop_product"),
    ),
)
REVIEW = Entity(
    "shop_review",
    "review",
    (
        Field("review_id", "string"),
        Field("customer_id", "bigint", parent="shop_customer"),
        Field("product_id", "string", parent="shop_product"),
        Field("review_score", "int", rule=partial(checks.in_range, low=1, high=5)),
    ),
)
SELLER = Entity(
    "shop_seller",
    "seller_data",
    (
        Field("seller_id", "bigint"),
        Field("seller_name", "string", not_null=True),
        Field("contact", "string", not_null=True, rule=checks.is_seller_phone),
        Field("email", "string", not_null=True, rule=checks.is_email),
    ),
)
BILLING = Entity(
    "shop_billing",
    "transaction_billing_data",
    (
        Field("billing_id", "bigint"),
        Field("order_id", "string", parent="shop_order"),
    ),
)

ENTITIES = (
    CUSTOMER,
    CATEGORY,
    PRODUCT,
    PROMOTION,
    ADDRESS,
    SHIPPING,
    ORDER,
    SUBCATEGORY,
    PROVIDE,
    REVIEW,
    SELLER,
    BILLING,
)

# Entities whose attributes change over time, so later uploads may correct existing rows.
UPDATABLE_ENTITIES = (CUSTOMER, PRODUCT, ADDRESS, SHIPPING)


def read_by_folder(read_entity: Callable[[Entity], DataFrame]) -> dict[str, DataFrame]:
    """Return a DataFrame for each entity, keyed by upload folder name."""
    return {entity.folder: read_entity(entity) for entity in ENTITIES}
