"""Exact frequent itemset mining for baskets of any size.

The input, `basket_items`, has one row per `basket` and `item`. Generating all pairs is quadratic in
basket size, which is too expensive for bulk orders. Three optimisations avoid that:

- Items below the minimum support are dropped first.
- Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): two items that share `t` baskets still
  co-occur in one if each skips its `t - 1` largest. Skipped baskets generate no candidate pairs;
  they are only probed for candidates generated elsewhere.
- Larger candidates are generated from the distinct frequent smaller itemsets and pruned by their
  subsets (Apriori; Agrawal and Srikant, 1994), and only those are counted. Items are ordered by
  ascending support, so a best seller comes last in an itemset and is never extended.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from martwright.operators.joins import lookup_join, union_all
from martwright.storage.scratch import materialize

# Up to this basket size, pairing is cheaper than prefix filtering. Also the slice size used to
# pair larger baskets.
SMALL_BASKET_SIZE = 32

PAIR_COLUMNS = ["item_1", "item_2", "support_1", "support_2"]


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs: `item_1`, `item_2`, `support_1`, `support_2` and a `baskets` count."""
    frequent, _ = _find_pairs(basket_items, min_support)
    return frequent


def frequent_sets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets of size 2 to `max_size` as sorted `items` and a `baskets` count."""
    frequent, occurrences = _find_pairs(basket_items, min_support)
    levels = []
    for size in range(2, max_size):
        frequent = materialize(frequent)
        levels.append(_as_itemsets(frequent, size))
        *item_columns, new_item = candidate_columns = _item_columns(size + 1)
        candidates = _generate_candidates(frequent, size)
        candidate_occurrences = lookup_join(
            occurrences.select("basket", *item_columns),
            candidates,
            item_columns,
            "inner",
        )
        members = basket_items.selectExpr("basket", f"item AS {new_item}")
        occurrences = materialize(
            lookup_join(candidate_occurrences, members, members.columns, "left_semi")
        )
        itemset_counts = _count(
            occurrences, [*candidate_columns, f"support_{size + 1}"]
        )
        frequent = itemset_counts.filter(col("baskets") >= min_support)
    return union_all(*levels, _as_itemsets(frequent, max_size))


def _generate_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of `size + 1` items whose subsets of `size` items are all frequent."""
    item_columns = _item_columns(size)
    candidate_columns = _item_columns(size + 1)
    candidates = _extend_itemsets(frequent, frequent, size, same=[])
    for excluded in item_columns[:-1]:
        subset = [item for item in candidate_columns if item != excluded]
        candidates = lookup_join(
            candidates, frequent.select(item_columns).toDF(*subset), subset, "left_semi"
        )
    return candidates


def _as_itemsets(df: DataFrame, size: int) -> DataFrame:
    return df.select(sort_array(array(_item_columns(size))).alias("items"), "baskets")


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _count(occurrences: DataFrame, columns: list[str]) -> DataFrame:
    return occurrences.groupBy(columns).agg(count("*").alias("baskets"))


def _find_pairs(
    basket_items: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs and the candidate occurrences, one row per pair and basket."""
    is_frequent = col("baskets") >= min_support
    supports = (
        _count(basket_items, ["item"]).filter(is_frequent).toDF("item", "support_1")
    )
    basket_sizes = (
        _count(basket_items, ["basket"]).toDF("basket", "size").filter("size > 1")
    )
    enriched = lookup_join(
        lookup_join(basket_items, supports, "item", "inner"),
        basket_sizes,
        "basket",
        "inner",
    )
    entries = materialize(enriched.withColumnRenamed("item", "item_1"))

    is_large = col("size") > SMALL_BASKET_SIZE
    small_baskets = entries.filter(~is_large)
    large_baskets = entries.filter(is_large)
    item_window = Window.partitionBy("item_1").orderBy(desc("size"), "basket")
    ranked = large_baskets.select(
        "item_1", "basket", row_number().over(item_window).alias("place")
    )
    skipped = ranked.filter(col("place") < min_support).drop("place")

    candidates = _generate_sliced_pairs(
        union_all(
            small_baskets, large_baskets.join(skipped, skipped.columns, "left_anti")
        )
    )
    pair_counts = _count(candidates, PAIR_COLUMNS)
    skipped_occurrences = _find_skipped_occurrences(pair_counts, skipped, large_baskets)
    adjusted_counts = skipped_occurrences.groupBy(PAIR_COLUMNS).agg(
        (F.max("baskets") + count("*")).alias("baskets")
    )
    combined_counts = union_all(pair_counts, adjusted_counts).filter(is_frequent)
    frequent = combined_counts.groupBy(PAIR_COLUMNS).agg(
        F.max("baskets").alias("baskets")
    )
    return frequent, union_all(candidates, skipped_occurrences.drop("baskets"))


def _generate_sliced_pairs(entries: DataFrame) -> DataFrame:
    """Pair each item with each slice of its basket, so that a large basket spans many tasks."""
    num_slices = ceil(col("size") / SMALL_BASKET_SIZE)
    replicated = entries.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    sliced = entries.withColumn("slice", pmod(xxhash64("item_1"), num_slices))
    # Force a sort-merge join: the planner underestimates the exploded rows and may broadcast them.
    return _extend_itemsets(
        replicated, sliced.hint("merge"), 1, ["basket", "slice"]
    ).drop("slice")


def _find_skipped_occurrences(
    pairs: DataFrame, skipped: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Find occurrences of pairs in baskets that prefix filtering skipped for either item."""
    both_directions = "stack(2, item_1, item_2, item_2, item_1) AS (one, other)"
    directed_pairs = pairs.selectExpr("*", both_directions)
    candidates = lookup_join(
        directed_pairs, skipped.toDF("one", "basket"), "one", "inner"
    )
    members = large_baskets.selectExpr("basket", "item_1 AS other")
    matched = lookup_join(candidates, members, ["basket", "other"], "left_semi")
    return matched.drop("one", "other").distinct()


def _extend_itemsets(
    left: DataFrame, right: DataFrame, size: int, same: list[str]
) -> DataFrame:
    """Join itemsets that differ only in their last item, putting the lower-support item first."""
    item_columns = _item_columns(size + 1)
    *prefix, last_item, new_item = item_columns
    support = f"support_{size}"
    new_support = f"support_{size + 1}"
    extensions = right.selectExpr(
        *same, *prefix, f"{last_item} AS {new_item}", f"{support} AS {new_support}"
    )
    order_condition = f"({support}, {last_item}) < ({new_support}, {new_item})"
    joined = left.join(extensions, [*same, *prefix]).filter(order_condition)
    return joined.select(*same, *item_columns, support, new_support)
