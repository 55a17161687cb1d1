"""Data quality audit jobs that report on the stored tables without modifying them."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.defaults import EXPORT_TIMESTAMP
from tillbook.operators.rules import Rules, split_valid
from tillbook.plans import store_quality
from tillbook.sources.exports import OutputFolder
from tillbook.sources.store import open_shop
from tillbook.sources.uploads import read_upload_lines


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each of the 12 foreign keys, treating uploaded sellers as existing."""
    shop = open_shop(spark, data_dir)
    lines = read_upload_lines(spark, data_dir)
    return store_quality.foreign_key_orphans(
        store_quality.with_uploaded_sellers(shop, lines)
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored table for null and duplicate primary keys."""
    return store_quality.check_primary_keys(open_shop(spark, data_dir))


def audit_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table that would fail each upload validation rule."""
    return store_quality.count_stored_rule_failures(open_shop(spark, data_dir))


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases duplicated across order IDs and the excess value they add to reports."""
    return store_quality.find_duplicate_purchases(open_shop(spark, data_dir))


def orphan_orders_awaiting_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched product and customer keys of stored orders, with their upload status."""
    shop = open_shop(spark, data_dir)
    lines = read_upload_lines(spark, data_dir)
    return store_quality.find_orphans_with_pending_parents(shop, lines)


def check_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return format validation flags for each stored customer's email, phone, card and names."""
    return store_quality.check_customer_formats(open_shop(spark, data_dir))


def validate_orders_custom_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Validate stored orders against the given named rules and return the rejected rows.

    The ``outcome=passed`` and ``outcome=rejected`` partitions are written in a single pass.
    """
    if rules is None:
        rules = store_quality.build_order_sanity_rules(EXPORT_TIMESTAMP.date())
    validated_df = store_quality.validate_orders(open_shop(spark, data_dir), rules)
    output = OutputFolder.of(spark, output_dir)
    written_df = output.write_table(validated_df, "validated_orders", "outcome").rows
    return split_valid(written_df).rejected
