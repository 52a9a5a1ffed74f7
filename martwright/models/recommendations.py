"""Recommend products using association rules and each customer's category affinity.

A product's score for a customer has two terms. The first is the product's share of its category's
buyers, times the customer's purchases in that category. The second is the total confidence of the
association rules from the customer's purchases to that product, based on exact counts over all
orders. All accounts are treated the same, and the top candidates are computed exactly, without a
self-join of each customer's products or a cross join of customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from martwright.operators.grouping import repartition_by_key
from martwright.operators.itemsets import find_frequent_pairs
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.ranking import with_running_totals
from martwright.settings import CUTOFF_DATE
from martwright.sources.feeds import CUSTOMERS
from martwright.sources.records import read_sales, read_valid
from martwright.storage.scratch import materialize

RECOMMENDATIONS_PER_CUSTOMER = 10

# Minimum support (in orders) and confidence for a rule. The confidence denominator is padded to
# down-weight rules from rarely bought products.
MIN_SHARED_ORDERS = 3
MIN_CONFIDENCE = 0.01
ORDER_PADDING = 10

# Pseudocount of purchases added to each customer, distributed according to overall popularity.
PRIOR_PURCHASES = 10

# Sentinel key for the ranking of all products. Safe because category names are never empty.
OVERALL = ""

# Product columns needed for scoring. Candidate rows include them to avoid another join.
PRODUCT_COLUMNS = ("product_id", "category", "buyers", "category_buyers")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend ten unpurchased products to each valid customer who ordered before `cutoff`."""
    history = read_sales(spark, data_dir).filter(col("order_date") < cutoff)
    customers = read_valid(spark, data_dir, CUSTOMERS)
    return recommend_products(
        lookup_join(history, customers, "customer_id", "left_semi")
    )


def recommend_products(
    sales: DataFrame, per_customer: int = RECOMMENDATIONS_PER_CUSTOMER
) -> DataFrame:
    """Return each buyer's top products that only others have bought, with `position` and `score`."""
    sales = materialize(
        sales.select("customer_id", "order_id", "product_id", "category")
    )
    purchases = materialize(sales.drop("order_id").distinct())
    buyer_count = count("*").alias("buyers")
    products = materialize(purchases.groupBy("product_id", "category").agg(buyer_count))
    categories = products.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    product_stats = lookup_join(products, categories, "category")

    consequents = product_stats.withColumnRenamed("product_id", "suggested")
    rules = materialize(
        lookup_join(_build_association_rules(sales), consequents, "suggested")
    )
    rule_matches = lookup_join(purchases.drop("category"), rules, "product_id", "inner")
    signals = union_all(
        rule_matches.drop("product_id").withColumnRenamed("suggested", "product_id"),
        _get_unowned_best_sellers(purchases, product_stats, per_customer),
        purchases.withColumn("is_owned", lit(True)),
    )
    antecedents = lookup_join(rules.select("product_id"), products, "product_id")
    match_count = antecedents.agg(zeroifnull(F.sum("buyers"))).first()[0]
    estimated_rows = match_count + purchases.count() * (per_customer + 1)

    keys = ["customer_id", "category"]
    totals = (
        repartition_by_key(signals, keys, estimated_rows)
        .groupBy(*keys, "product_id")
        .agg(
            zeroifnull(F.sum("vote")).alias("votes"),
            count("is_owned").alias("times_owned"),
            *[F.max(name).alias(name) for name in ("buyers", "category_buyers")],
        )
    )
    candidates = totals.withColumn(
        "owns", F.sum("times_owned").over(Window.partitionBy(keys))
    )
    affinity = col("owns") / col("category_buyers")
    prior = PRIOR_PURCHASES / products.agg(F.sum("buyers")).scalar()
    score = col("buyers") * (affinity + prior) + col("votes")
    scored = candidates.filter("times_owned = 0").select(
        *keys, "product_id", score.alias("score")
    )

    def rank_by_score(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(partition_cols).orderBy(desc("score"), "product_id")
        return df.withColumn("position", row_number().over(window))

    # Prune per category first: a customer's overall top N is a subset of their per-category top N.
    pruned = rank_by_score(scored, keys).filter(col("position") <= per_customer)
    ranked = rank_by_score(
        repartition_by_key(pruned, ["customer_id"], estimated_rows), ["customer_id"]
    )
    recommendations = ranked.filter(col("position") <= per_customer)
    return recommendations.select("customer_id", "position", "product_id", "score")


def _build_association_rules(sales: DataFrame) -> DataFrame:
    """Build `product_id` -> `suggested` rules. `vote` is the confidence, decimal for exact sums."""
    basket_items = materialize(
        sales.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    both_directions = "stack(2, item_1, item_2, support_1, item_2, item_1, support_2)"
    rules = find_frequent_pairs(basket_items, MIN_SHARED_ORDERS).selectExpr(
        f"{both_directions} AS (product_id, suggested, orders)", "baskets"
    )
    confidence = col("baskets") / (col("orders") + ORDER_PADDING)
    strong_rules = rules.filter(confidence >= MIN_CONFIDENCE)
    return strong_rules.select(
        "product_id", "suggested", confidence.cast("decimal(8,7)").alias("vote")
    )


def _get_unowned_best_sellers(
    purchases: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return candidates that include each customer's `top_n` unpurchased best sellers.

    Best sellers are ranked overall and in each of the customer's categories. No other product can
    score higher without a matching rule. In its ranking, each lies within `top_n` positions of the
    top or of a purchased product, and its rank is at most the number of purchased products plus
    `top_n`. Rankings are joined in pages of `top_n` positions, so rows explode only after the join.
    """

    def explode_ranking_keys(df: DataFrame) -> DataFrame:
        return df.withColumn("chart", explode(array("category", lit(OVERALL))))

    popularity_order = [desc("buyers"), "product_id"]
    counter = {"place": lit(1)}
    rankings = with_running_totals(
        explode_ranking_keys(products), popularity_order, counter, ["chart"]
    )
    rankings = materialize(rankings)
    page_size = max(top_n, 1)
    pages = rankings.groupBy(
        "chart", expr(f"(place - 1) div {page_size}").alias("page")
    ).agg(collect_list(struct("place", *PRODUCT_COLUMNS)).alias("listed"))

    exploded = explode_ranking_keys(purchases)
    keys = ["customer_id", "chart"]
    counts = exploded.groupBy(keys).agg(count("*").alias("owns"))
    ranks = rankings.selectExpr("chart", "product_id", "place AS start")
    purchase_ranks = lookup_join(
        lookup_join(exploded, ranks, ["chart", "product_id"]), counts, keys
    )
    start = col("start")
    top_purchases = purchase_ranks.filter(start < col("owns") + top_n)
    range_starts = union_all(top_purchases, counts.withColumn("start", lit(0)))
    page_expr = f"explode(sequence(start div {page_size}, (start + {page_size - 1}) div {page_size})) AS page"
    page_lookups = range_starts.selectExpr(*keys, "start", page_expr)
    matched_pages = lookup_join(page_lookups, pages, ["chart", "page"], "inner")
    page_items = matched_pages.select("customer_id", "start", inline("listed"))
    candidates = page_items.filter(col("place").between(start + 1, start + top_n))
    return candidates.select("customer_id", *PRODUCT_COLUMNS)
