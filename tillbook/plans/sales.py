"""Denormalised tables: sales detail with full join fan-out, order facts and seller detail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, struct

from tillbook.operators.frames import cast_decimals_to_double
from tillbook.operators.joins import KeySketch, JoinSide, fanout_join, lookup_join
from tillbook.plans.orders import (
    categorised_products,
    get_primary_addresses,
    sketch_order_keys,
)
from tillbook.session import run_concurrently
from tillbook.sources.store import Shop

# Price and multiplier each have four decimal places, so scaling their product gives an integer.
_CURRENCY_SCALE = 10**8


def sales_detail(shop: Shop) -> DataFrame:
    """Build the ten-table join behind the sales charts, with ``sales_amount`` after promotions.

    Each order fans out to one row per combination of its buyer's addresses and reviews, its bills'
    shipments, and its category's subcategories and promotions. To aggregate these rows, use
    ``sales_totals``, which avoids materialising them.
    """
    order_sketch, address_sketch, review_sketch, bill_sketch, shipment_sketch = (
        _compute_sketches(
            sketch_order_keys(shop),
            KeySketch(shop.addresses, ("customer_id",)),
            KeySketch(shop.reviews, ("customer_id",)),
            KeySketch(shop.bills, ("order_id",)),
            KeySketch(shop.shipments, ("billing_id",)),
        )
    )
    addresses = lookup_join(
        shop.addresses, shop.customers.select("customer_id"), "customer_id"
    )
    buyers = fanout_join(
        JoinSide(addresses, ["address_id"], address_sketch["customer_id"]),
        JoinSide(
            shop.reviews.drop("product_id"), ["review_id"], review_sketch["customer_id"]
        ),
        "customer_id",
        "left",
    )
    bill_shipments = fanout_join(
        JoinSide(shop.bills, ["billing_id"]),
        JoinSide(shop.shipments, ["shipping_id"], shipment_sketch["billing_id"]),
        "billing_id",
        "left",
    )
    category_details = (
        shop.categories.join(shop.subcategories, "category_id", "left")
        .join(shop.promotions, "category_id", "left")
        .select("category_id", "category_name", "sub_category_name", "promotion_price")
    )
    catalogue = _products_with_promotions(
        shop, category_details, "product_name", "price", "brand"
    )
    catalogue = catalogue.withColumn("known_product_id", col("product_id"))

    # Fan-out from one join also adds to the key skew of subsequent joins.
    shipments_per_order = shipment_sketch["billing_id"].carried(
        shop.bills, "billing_id", "order_id"
    )
    order_fanout = bill_sketch["order_id"] + shipments_per_order
    buyer_fanout = address_sketch["customer_id"] * review_sketch["customer_id"]
    bill_shipment_keys = ["billing_id", "shipping_id"]

    def build_sales_side(df: DataFrame, join_key: str) -> JoinSide:
        key_counts = order_sketch[join_key] + order_fanout.carried(
            shop.orders, "order_id", join_key
        )
        return JoinSide(df, [*shop.orders.columns, *bill_shipment_keys], key_counts)

    # Run the join with the largest potential fan-out last, so its output is not shuffled again.
    joined = fanout_join(
        JoinSide(shop.orders, shop.orders.columns, order_sketch["order_id"]),
        JoinSide(bill_shipments, bill_shipment_keys, order_fanout),
        "order_id",
        "left",
    )
    joined = fanout_join(
        build_sales_side(joined, "product_id"),
        JoinSide(catalogue, ["product_id"]),
        "product_id",
        "left",
    )
    joined = fanout_join(
        build_sales_side(joined, "customer_id"),
        JoinSide(buyers, ["address_id", "review_id"], buyer_fanout),
        "customer_id",
    )
    return joined.select(
        "customer_id",
        "city",
        "country",
        "quantity",
        "shipment_status",
        "price",
        "brand",
        "sub_category_name",
        "review_score",
        "category_name",
        "product_name",
        col("known_product_id").alias("product_id"),
        "promotion_price",
        "order_date",
        _sales_amount(),
    )


def order_facts(shop: Shop) -> DataFrame:
    """Build the sales fact table with one row per order row, so that amounts are additive.

    Multiple matches are deduplicated to the address and shipment with the lowest id and the lowest
    promotion multiplier. ``product_score`` is the mean review score of the product itself.
    """
    first_shipments = (
        shop.shipments.filter(isnotnull("shipping_id"))
        .groupBy("billing_id")
        .agg(F.min(struct("shipping_id", "shipment_status")).alias("first"))
        .join(shop.bills, "billing_id")
        .groupBy("order_id")
        .agg(F.min("first")["shipment_status"].alias("shipment_status"))
    )
    best_promotions = shop.promotions.groupBy("category_id").agg(
        F.min("promotion_price").alias("promotion_price")
    )
    categories = shop.categories.select("category_id", "category_name")
    scores = shop.reviews.groupBy("product_id").agg(
        avg("review_score").alias("product_score")
    )
    products = _products_with_promotions(
        shop, categories.join(best_promotions, "category_id", "left")
    )
    products = products.join(scores, "product_id", "left")

    order_sketch = sketch_order_keys(shop)
    joined = lookup_join(
        shop.orders, first_shipments, "order_id", "left", source=order_sketch
    )
    joined = lookup_join(
        joined, get_primary_addresses(shop), "customer_id", source=order_sketch
    )
    joined = lookup_join(joined, products, "product_id", "left", source=order_sketch)
    return joined.select(
        *shop.orders.columns,
        "city",
        "country",
        "category_name",
        "promotion_price",
        "shipment_status",
        "product_score",
        _sales_amount(),
    )


def seller_detail(shop: Shop) -> DataFrame:
    """Return one row per product, offer and review. ``seller_id`` is null for unmatched sellers."""
    sellers = shop.sellers.select(
        "seller_id", col("seller_id").alias("known_seller_id")
    )
    offer_sketch, review_sketch = _compute_sketches(
        KeySketch(shop.offers, ("seller_id", "product_id")),
        KeySketch(shop.reviews, ("product_id",)),
    )
    offers = lookup_join(shop.offers, sellers, "seller_id", "left", source=offer_sketch)
    products = categorised_products(shop, "category_name", "product_name", how="left")
    product_offers = fanout_join(
        JoinSide(products, ["product_id"]),
        JoinSide(offers, ["provide_id"], offer_sketch["product_id"]),
        "product_id",
        "left",
    )
    joined = fanout_join(
        JoinSide(
            product_offers, ["product_id", "provide_id"], offer_sketch["product_id"]
        ),
        JoinSide(shop.reviews, ["review_id"], review_sketch["product_id"]),
        "product_id",
        "left",
    )
    seller_id = col("known_seller_id").alias("seller_id")
    return joined.select("category_name", "product_name", seller_id, "review_score")


def _compute_sketches(*sketches: KeySketch) -> tuple[KeySketch, ...]:
    """Eagerly compute the sketches in parallel and return them."""
    run_concurrently(sketches[0].table.sparkSession, KeySketch.counts, sketches)
    return sketches


def _products_with_promotions(
    shop: Shop, categories: DataFrame, *columns: str
) -> DataFrame:
    """Left join products to ``categories`` and add ``promoted_units``.

    ``promoted_units`` is the price times the promotion multiplier (1 if null), scaled to an integer
    that a double represents exactly. This avoids decimal arithmetic on the much larger sales table.
    """
    multiplier = coalesce("promotion_price", lit(1).cast("decimal(6,4)"))
    scaled_price = (col("price") * multiplier * _CURRENCY_SCALE).alias("promoted_units")
    joined = lookup_join(shop.products, categories, "category_id", "left")
    return cast_decimals_to_double(
        joined.select("product_id", *columns, *categories.columns, scaled_price)
    )


def _sales_amount() -> Column:
    # Adding zero normalises -0.0 (a zero price times a negative quantity) to 0.0.
    amount = col("promoted_units") * col("quantity") / _CURRENCY_SCALE + 0.0
    return amount.alias("sales_amount")
