"""Data quality checks for stored tables, which have unenforced keys and unvalidated legacy rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    when,
)

from tillbook.entities import CUSTOMER, ENTITIES, PRODUCT, SELLER, Entity, Field
from tillbook.functions import checks
from tillbook.operators import rules
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup_join
from tillbook.operators.keys import count_distinct_keys, count_orphans
from tillbook.operators.line_checks import validate_lines, typed_value, get_valid_rows
from tillbook.plans.orders import list_value
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import stage
from tillbook.sources.store import Shop


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its position, data type, and row and null counts."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_stats_sql = ", ".join(
            f"('{field.name}' AS column_name, {position} AS position, "
            f"'{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
            f"count_if(`{field.name}` IS NULL) AS null_count)"
            for position, field in enumerate(df.schema, start=1)
        )
        stats = df.selectExpr(f"array({column_stats_sql}) AS columns")
        return stats.select(lit(name).alias("table_name"), inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def with_uploaded_sellers(shop: Shop, lines: DataFrame) -> Shop:
    """Return the shop with its seller table replaced by the stored and valid uploaded seller IDs."""
    uploaded_sellers = get_valid_rows(validate_lines(lines, [SELLER]), SELLER)
    return shop.replacing(
        SELLER, shop.sellers.union(uploaded_sellers).select("seller_id").distinct()
    )


def check_primary_keys(shop: Shop, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Check each stored table for null or duplicate primary keys."""
    table_names = [(entity.table,) for entity in entities]
    keys = union_all(
        shop.table(entity).select(
            lit(entity.table).alias("table_name"),
            col(entity.key).cast("string").alias("key"),
        )
        for entity in entities
    )
    return count_distinct_keys(
        keys, create_dataframe(keys.sparkSession, table_names, "table_name string")
    )


def count_stored_rule_failures(
    shop: Shop, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """For each column validated on upload, count the stored rows that would fail validation."""

    def is_valid(field: Field) -> Column:
        value = col(field.name)
        has_value = (
            checks.is_present if field.data_type == "string" else checks.is_known
        )
        return has_value(value) & field.rule(value) if field.rule else has_value(value)

    def count_failures(entity: Entity) -> DataFrame:
        column_rules = {
            field.name: is_valid(field)
            for field in entity.fields
            if entity.requires(field)
        }
        counts = rules.count_rule_failures(shop.table(entity), column_rules)
        return counts.select(lit(entity.table).alias("table_name"), "*")

    return union_all(map(count_failures, entities)).withColumnRenamed(
        "rule", "column_name"
    )


def foreign_key_orphans(shop: Shop, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Count the orphaned rows and values for each foreign key. Null keys are not orphans."""
    entities_by_table = {entity.table: entity for entity in entities}
    return union_all(
        count_orphans(
            shop.table(child), shop.table(entities_by_table[field.parent]), field.name
        ).select(
            lit(child.table).alias("child_table"),
            lit(field.name).alias("column_name"),
            lit(field.parent).alias("parent_table"),
            "*",
        )
        for child in entities
        for field in child.fields
        if field.parent
    )


def find_orphans_with_pending_parents(shop: Shop, lines: DataFrame) -> DataFrame:
    """Find products and customers that orders reference but are not stored, with their upload state."""

    def find_missing_parents(parent_kind: str, parent: Entity) -> DataFrame:
        key = parent.key
        upload_states = (
            validate_lines(lines, [parent])
            .groupBy(typed_value(parent, parent.fields[0]).alias(key))
            .agg(
                when(bool_or("valid"), "ready")
                .otherwise("rejected")
                .alias("upload_state")
            )
        )
        return (
            shop.orders.filter(isnotnull(key))
            .groupBy(key)
            .agg(
                count("*").alias("order_count"),
                F.min("order_date").alias("first_order_date"),
            )
            .join(shop.table(parent), key, "left_anti")
            .join(upload_states, key, "left")
            .select(
                lit(parent_kind).alias("parent_kind"),
                col(key).cast("string").alias("parent_key"),
                "order_count",
                "first_order_date",
                coalesce("upload_state", lit("absent")).alias("upload_state"),
            )
        )

    return union_all(
        [
            find_missing_parents("product", PRODUCT),
            find_missing_parents("customer", CUSTOMER),
        ]
    )


def find_duplicate_purchases(shop: Shop) -> DataFrame:
    """Find purchases duplicated under a different order ID, which key checks cannot detect.

    A purchase is identified by its date, customer, product and quantity, all non-null, and
    ``kept_order_id`` is its lowest order ID. ``surplus_value`` is the amount by which every sales
    report is overstated if the duplicates are really a single order.
    """
    purchase_columns = ["order_date", "customer_id", "product_id", "quantity"]
    keyed_orders = shop.orders.dropna().withColumn(
        "purchase", concat_ws("/", *purchase_columns)
    )
    duplicate_groups = (
        keyed_orders.groupBy("purchase")
        .agg(
            F.min("order_id").alias("kept_order_id"), F.max("order_id").alias("last_id")
        )
        .filter("kept_order_id != last_id")
    )
    duplicates = lookup_join(keyed_orders, stage(duplicate_groups), "purchase").filter(
        "order_id != kept_order_id"
    )
    prices = shop.products.select("product_id", "price")
    with_prices = lookup_join(
        duplicates.distinct(), prices, "product_id", "left", source=shop.orders
    )
    surplus_value = list_value().cast("double").alias("surplus_value")
    return with_prices.select(
        "order_id", "kept_order_id", *purchase_columns, surplus_value
    )


def check_customer_formats(shop: Shop) -> DataFrame:
    """Flag whether each stored customer's untrimmed values pass the format checks."""
    first_name = col("first_name")
    last_name = col("last_name")
    format_rules = {
        "email_ok": checks.is_email(col("email")),
        "phone_ok": checks.is_customer_phone(col("contact_number")),
        "card_ok": checks.is_card_number(col("card_number")),
        "names_present": checks.all_present(first_name, last_name),
        "names_alphabetic": checks.is_alphabetic(first_name)
        & checks.is_alphabetic(last_name),
    }
    return rules.add_rule_flags(shop.customers, format_rules).select(
        "customer_id", *format_rules
    )


def validate_orders(shop: Shop, order_rules: rules.Rules) -> DataFrame:
    """Validate each order row with ``rules.validate``. Rules may reference product columns."""
    with_products = lookup_join(shop.orders, shop.products, "product_id", "left")
    validated = rules.validate(with_products, order_rules)
    return validated.select(*shop.orders.columns, "failed_rules", "outcome")


def build_order_sanity_rules(today: date) -> rules.Rules:
    """Return the sanity checks that a plausible order must pass."""
    return {
        "has_id": isnotnull("order_id"),
        "quantity_range": col("quantity").between(1, 10),
        "product_priced": col("price") > 0,
        "after_registration": col("order_date") >= col("registration_date"),
        "not_future": col("order_date") <= today,
    }
