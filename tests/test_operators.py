"""Test the generic operators against brute-force Python reference implementations."""

import itertools
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import asc, col, collect_list, desc, expr, lit

from martwright.operators import itemsets
from martwright.operators.changes import diff_states, merge_changes, compute_net_changes
from martwright.operators.components import connected_components
from martwright.operators.joins import as_of_join
from martwright.operators.keys import assign_surrogate_keys, reserve_key_blocks
from martwright.operators.near_text import find_one_edit_edges
from martwright.operators.ranges import covering_ranges
from martwright.operators.ranking import with_running_totals, compute_rank_offsets
from tests.support import to_multiset, make_df, settings, format_rows

DAYS = [datetime(2024, 1, day) for day in range(1, 7)]
CHANGE_COLUMNS = ["id", "value", "change_action", "is_update"]


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def reference_diff(before: dict, after: dict) -> list[tuple]:
    deletes = [
        (*item, "DELETE", item[0] in after) for item in before.items() - after.items()
    ]
    inserts = [
        (*item, "INSERT", item[0] in before) for item in after.items() - before.items()
    ]
    return deletes + inserts


def reference_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_multi_batch_merge_matches_sequential_merges(spark, rng):
    values = [None, 1, 2]
    states = [{key: rng.choice(values) for key in range(15)}]
    upserts, expected = [], []
    for day in DAYS:
        state = dict(states[-1])
        for key in rng.sample(range(30), 20):
            state[key] = rng.choice(values)
            upserts.append((key, state[key], day, is_delete := rng.random() < 0.3))
            if is_delete:
                del state[key]
        expected += [(*change, day) for change in reference_diff(states[-1], state)]
        states.append(state)

    initial_df, final_df = (
        make_df(spark, states[n].items(), "id int, value int") for n in (0, -1)
    )
    upserts_df = make_df(
        spark, upserts, "id int, value int, loaded_at timestamp_ntz, is_delete boolean"
    )
    changes_df = merge_changes(initial_df, upserts_df, ["id"])
    assert to_multiset(
        changes_df.select(*CHANGE_COLUMNS, "loaded_at").collect()
    ) == to_multiset(expected)

    expected_net = to_multiset(reference_diff(states[0], states[-1]))
    net_changes_df = compute_net_changes(
        changes_df.withColumn("version", lit(1)), ["id"]
    )
    assert to_multiset(net_changes_df.select(CHANGE_COLUMNS).collect()) == expected_net
    assert (
        to_multiset(
            diff_states(initial_df, final_df, ["id"], DAYS[0])
            .select(CHANGE_COLUMNS)
            .collect()
        )
        == expected_net
    )


def test_as_of_join_includes_valid_from_and_excludes_valid_to(spark):
    periods = [("k", "old", None, 2), ("k", "new", 2, 4), ("k", "back", 5, None)]
    periods_df = make_df(
        spark, periods, "id string, name string, valid_from int, valid_to int"
    )
    events_df = make_df(
        spark, [*(("k", ts) for ts in range(1, 6)), (None, 6)], "id string, at int"
    )
    joined_df = as_of_join(events_df, periods_df, "id", col("at"))
    assert format_rows(joined_df, "at", "name") == [
        "1|old",
        "2|new",
        "3|new",
        "4|-",
        "5|back",
        "6|-",
    ]


def test_surrogate_keys_are_unique_increasing_and_deterministic(spark, many_partitions):
    new_rows = [(f"id{number}", day) for day in DAYS[:2] for number in range(3000)]

    def assign_keys(rows, max_used_key):
        df = make_df(spark, rows, "id string, loaded_at timestamp_ntz")
        keyed_df = assign_surrogate_keys(
            df, reserve_key_blocks(df, max_used_key), "id", "key"
        )
        return {(row.id, row.loaded_at): row.key for row in keyed_df.collect()}

    keys = assign_keys(new_rows, max_used_key=10)
    assert len(set(keys.values())) == len(new_rows)
    earlier_keys, later_keys = (
        [keys[row] for row in batch] for batch in (new_rows[:3000], new_rows[3000:])
    )
    assert 10 < min(earlier_keys) and max(earlier_keys) < min(later_keys)
    assert assign_keys(new_rows[::-1], max_used_key=10) == keys
    assert assign_keys(new_rows[:3000], max_used_key=10).items() <= keys.items()


def test_running_totals_accumulate_across_range_partitions(spark, rng, many_partitions):
    rows = [(rng.choice("aaab"), row_id, rng.randrange(9)) for row_id in range(400)]
    df = make_df(spark, rows, "kind string, id int, amount int")
    totals_df = with_running_totals(df, [desc("id")], {"sum": col("amount")}, ["kind"])
    expected = [
        (k, i, a, sum(r[2] for r in rows if r[0] == k and r[1] >= i))
        for k, i, a in rows
    ]
    assert to_multiset(totals_df.collect()) == to_multiset(expected)


def test_rank_offsets_count_strictly_preceding_rows(spark, rng, many_partitions):
    rows = [(rng.choice("ab"), rng.choice([0, rng.randrange(60)])) for _ in range(400)]
    scores_df = make_df(spark, rows, "kind string, score int")
    offsets_df = compute_rank_offsets(scores_df, "kind", "score", asc("score"))
    expected = {(k, s, sum(r[0] == k and r[1] < s for r in rows)) for k, s in rows}
    assert to_multiset(offsets_df.collect()) == to_multiset(expected)


def test_connected_components_handle_chains_stars_and_cycles(spark, rng):
    chain = list(itertools.pairwise(rng.sample(range(150), 150)))
    star = [(1000, leaf) for leaf in range(1001, 1060)]
    edges = [*chain, *star, (-1, -2), (-2, -3), (-3, -1), (-2, -1), (-8, -9)]
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        sorted(component) for component in reference_components(edges)
    )


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark, rng):
    words = {"".join(rng.choices("ab é🎁", k=rng.randint(1, 7))) for _ in range(500)}
    long_text = "".join(rng.choices("abc", k=5000))
    long_variants = [long_text, long_text + "x", "y" + long_text[1:], "zz" + long_text]
    texts = [(rng.choice("xy"), word) for word in sorted(words)] + [
        ("x", t) for t in long_variants
    ]

    def is_within_one_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        prefix_len = next(
            (n for n, char in enumerate(shorter) if char != longer[n]), len(shorter)
        )
        return (
            longer[prefix_len + 1 :]
            == shorter[prefix_len + (len(shorter) == len(longer)) :]
        )

    expected_pairs = {
        (m, n)
        for (m, a), (n, b) in itertools.combinations(enumerate(texts), 2)
        if a[0] == b[0] and is_within_one_edit(a[1], b[1])
    }
    nodes = [(node, *text) for node, text in enumerate(texts)]
    edges = find_one_edit_edges(
        make_df(spark, nodes, "node int, scope string, text string")
    ).collect()
    assert set(map(tuple, edges)) <= expected_pairs
    assert reference_components(edges) == reference_components(expected_pairs)


def test_frequent_itemsets_are_exact_with_large_baskets(spark, rng):
    sizes = [1, 2, 3, 5] * 40 + [33, 35, 40, 40, 45, 70]
    baskets = [
        sorted(rng.sample(range(12 if size < 6 else 90), size)) for size in sizes
    ]
    support_counts = Counter(
        items
        for b in baskets
        for size in (2, 3, 4)
        for items in itertools.combinations(b, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = itemsets.frequent_sets(
        make_df(spark, rows, "basket int, item int"), 4, max_size=4
    )
    assert sorted(
        (tuple(row["items"]), row.baskets) for row in itemsets_df.collect()
    ) == sorted(entry for entry in support_counts.items() if entry[1] >= 4)


def test_frequent_pairs_avoid_row_explosion_on_huge_baskets(spark):
    """Enumerating every item pair in the two huge baskets would produce ten billion rows."""
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1, -2, item div 2)) AS basket", "item"
    )
    pairs_df = itemsets.find_frequent_pairs(basket_items_df, min_support=3)
    assert format_rows(
        pairs_df.groupBy(expr("item_2 - item_1"), "baskets").count()
    ) == ["1|3|50000"]


def test_overlapping_bulk_orders_count_only_itemsets_with_frequent_subsets(spark, rng):
    """Each item is in 5 of 16 baskets of about 400 items, so few itemsets reach a support of 5."""
    baskets_by_item = {
        item: tuple(sorted(rng.sample(range(16), 5))) for item in range(1_280)
    }
    baskets_by_item |= dict.fromkeys(range(5), baskets_by_item[0])
    grouped_items = itertools.groupby(
        sorted(baskets_by_item, key=baskets_by_item.get), baskets_by_item.get
    )
    groups = [list(items) for _, items in grouped_items]
    expected = [
        s
        for items in groups
        for n in (2, 3, 4)
        for s in itertools.combinations(items, n)
    ]

    rows = [
        (basket, item)
        for item, baskets in baskets_by_item.items()
        for basket in baskets
    ]
    itemsets_df = itemsets.frequent_sets(
        make_df(spark, rows, "basket int, item int"), 5, max_size=4
    )
    assert sorted(tuple(row["items"]) for row in itemsets_df.collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "value", ["id - 500", "string(id * id)", "date_from_unix_date(int(id))"]
)
def test_covering_ranges_match_every_input_value(spark, value):
    values_df = spark.range(1_000).selectExpr(f"{value} AS value")
    assert values_df.filter(covering_ranges(values_df, "value")).count() == 1_000
    assert values_df.filter(covering_ranges(values_df.limit(0), "value")).isEmpty()
