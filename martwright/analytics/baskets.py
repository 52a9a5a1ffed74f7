"""Market basket analysis. A basket is the set of valid products on a valid order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, greatest, least

from martwright.operators.components import with_components
from martwright.operators.itemsets import find_frequent_pairs, frequent_sets
from martwright.operators.joins import lookup_join
from martwright.sources.feeds import PRODUCTS
from martwright.sources.records import read_sales, read_valid
from martwright.storage.scratch import materialize

MIN_PAIR_BASKETS = 3
MIN_BUNDLE_BASKETS = 5
MAX_BUNDLE_SIZE = 4

# Link two products into a family if they co-occur in at least 1/N of each product's baskets.
FAMILY_SAMPLE_MODULUS = 10


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Return frequent product pairs with their lift and confidence in both directions."""
    basket_items = _load_basket_items(spark, data_dir)
    pair_items = [
        expr(f"struct(item_{n} AS product, support_{n} AS orders)") for n in (1, 2)
    ]
    a = least(*pair_items)
    b = greatest(*pair_items)
    pair_count = col("baskets")
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    return find_frequent_pairs(basket_items, min_baskets).select(
        a["product"].alias("product_a"),
        b["product"].alias("product_b"),
        pair_count.alias("pair_orders"),
        a["orders"].alias("orders_a"),
        b["orders"].alias("orders_b"),
        (pair_count / a["orders"]).alias("confidence_a_to_b"),
        (pair_count / b["orders"]).alias("confidence_b_to_a"),
        (
            pair_count.cast("double")
            * total_baskets
            / (a["orders"] * 1.0 * b["orders"])
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_BUNDLE_BASKETS
) -> DataFrame:
    """Find bundle candidates: itemsets of 2 to 4 products in at least `min_baskets` baskets."""
    itemsets = frequent_sets(
        _load_basket_items(spark, data_dir), min_baskets, MAX_BUNDLE_SIZE
    )
    product_exprs = [
        f"get(items, {i}) AS product_{i + 1}" for i in range(MAX_BUNDLE_SIZE)
    ]
    return itemsets.selectExpr("size(items) AS set_size", *product_exprs, "baskets")


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: connected components of strongly co-purchased pairs."""
    pairs = find_frequent_pairs(_load_basket_items(spark, data_dir), MIN_PAIR_BASKETS)
    strong_pairs = pairs.filter(
        col("baskets") * FAMILY_SAMPLE_MODULUS >= greatest("support_1", "support_2")
    )
    edges = strong_pairs.selectExpr("item_1 AS a", "item_2 AS b")

    products = read_valid(spark, data_dir, PRODUCTS).select("product_id")
    members = materialize(with_components(products, edges, "product_id"))
    families = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    return lookup_join(members, families, "component", "inner").drop("component")


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_sales(spark, data_dir)
    return materialize(
        sales.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
