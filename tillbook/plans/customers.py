"""Customer analytics: spend, cohort retention, regional subtotals and duplicate accounts."""

import string
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    months_between,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    translate,
    trunc,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.checks import strip_white_space
from tillbook.functions.labels import deviation_band, year_month
from tillbook.operators.components import connected_components
from tillbook.operators.frames import (
    cast_decimals_to_double,
    union_with_missing_columns,
    union_all,
)
from tillbook.operators.joins import lookup_join
from tillbook.plans.orders import get_primary_addresses, priced_orders, valued_orders
from tillbook.sources.scratch import stage
from tillbook.sources.store import Shop


def spend_bands(shop: Shop) -> DataFrame:
    """Return total spend per buyer, banded by deviation from the mean across buyers."""
    customer_spend = stage(
        valued_orders(shop)
        .groupBy("customer_id")
        .agg(F.sum("value").alias("spend"))
        .join(shop.customers.select("customer_id"), "customer_id")
    )
    stats = struct(
        avg("spend").alias("mean_spend"), stddev_samp("spend").alias("sd_spend")
    )
    band = deviation_band(col("spend"), col("mean_spend"), col("sd_spend"))
    return cast_decimals_to_double(
        customer_spend.withColumn("overall", customer_spend.agg(stats).scalar())
        .select("customer_id", "spend", "overall.*")
        .withColumn("band", band)
    )


def cohort_retention(shop: Shop, start_date: date, end_date: date) -> DataFrame:
    """Compute monthly retention for cohorts defined by first order month within the date range.

    ``retention`` is the fraction of the cohort that ordered in a month. ``value_per_customer`` is
    the cohort's cumulative list-price revenue through that month, divided by the cohort size.
    Only known customers are included.
    """
    months = sequence("cohort", lit(end_date), expr("INTERVAL 1 MONTH"))
    activity = stage(
        priced_orders(shop, "left", col("order_date").between(start_date, end_date))
        .groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("value").alias("revenue"))
        .join(shop.customers.select("customer_id"), "customer_id")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )
    month_spine = activity.filter("month = cohort").select(
        "cohort", explode(months).alias("month")
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("customers").over(cumulative_window)
    return (
        union_with_missing_columns([activity, month_spine])
        .groupBy("cohort", "month")
        .agg(*(sum_or_zero(name).alias(name) for name in ("customers", "revenue")))
        .select(
            year_month("cohort").alias("cohort_month"),
            months_between("month", "cohort").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            col("customers").alias("active_customers"),
            (col("customers") / cohort_size).alias("retention"),
            col("revenue").cast("double"),
            (
                F.sum("revenue").over(cumulative_window).cast("double") / cohort_size
            ).alias("value_per_customer"),
        )
    )


def regional_subtotals(shop: Shop) -> DataFrame:
    """Total orders, buyers and revenue by city, by country and overall, using primary addresses."""
    city_totals = (
        priced_orders(shop, "left")
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), F.sum("value").alias("revenue"))
        .join(get_primary_addresses(shop), "customer_id")
        .groupBy("country", "city")
        .agg(
            F.sum("order_count").alias("order_count"),
            count("*").alias("buyer_count"),
            F.sum("revenue").alias("revenue"),
        )
    )

    # Each buyer has one primary address, so distinct buyer counts are additive. Unlike rollup,
    # this produces a grand total row even when there are no orders.
    def aggregate_level(level_name: str, *keys: str) -> DataFrame:
        metrics = ("order_count", "buyer_count", "revenue")
        location_cols = [
            col(name) if name in keys else lit(None).cast("string").alias(name)
            for name in ("country", "city")
        ]
        totals = city_totals.groupBy(*keys).agg(
            *(sum_or_zero(m).alias(m) for m in metrics)
        )
        return totals.select(
            lit(level_name).alias("area_level"), *location_cols, *metrics
        )

    levels = [
        aggregate_level("city", "country", "city"),
        aggregate_level("country", "country"),
        aggregate_level("all"),
    ]
    return cast_decimals_to_double(union_all(levels))


def find_duplicate_accounts(shop: Shop) -> DataFrame:
    """Group accounts that are transitively linked by a shared email, phone or card number.

    ``group_id`` is the lowest customer id in the group.
    """
    customers = shop.customers.filter(isnotnull("customer_id"))
    components = connected_components(_build_account_edges(customers))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_account_edges(customers: DataFrame) -> DataFrame:
    """Build an edge from each account to the lowest customer id sharing each of its identifiers.

    This star topology yields the same components as all-pairs edges, with one edge per account and
    identifier, so a placeholder phone number on millions of accounts causes no quadratic blow-up.
    """
    email = translate("email", string.ascii_uppercase, string.ascii_lowercase)
    match_keys = map(
        strip_white_space, (email, col("contact_number"), col("card_number"))
    )
    identifiers = (
        customers.select(
            "customer_id", posexplode(array(*match_keys)).alias("kind", "value")
        )
        .filter(col("value") != "")
        .select(
            col("customer_id").alias("a"),
            concat_ws(":", "kind", "value").alias("detail"),
        )
    )
    shared_identifiers = (
        identifiers.groupBy("detail")
        .agg(F.min("a").alias("b"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    return lookup_join(identifiers, shared_identifiers, "detail").filter("a != b")
