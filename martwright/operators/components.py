"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node to the lowest-hash node among itself and its neighbours, and the
resulting groups become the nodes of a smaller graph. A constant fraction of the nodes is expected
to be eliminated each time, so even a long chain takes a logarithmic number of iterations. Each hash
seed is used for two iterations, which is enough to contract a star of any size. No component is
ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from martwright.operators.joins import lookup_join
from martwright.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges (`a`, `b`) without self-loops.

    A component's ID is the ID of one of its nodes.
    """
    edges = materialize(edges)
    group_mappings = []
    while not edges.isEmpty():
        group_mappings.append(
            materialize(_choose_groups(edges, seed=len(group_mappings) // 2))
        )
        edges = materialize(_contract_edges(edges, group_mappings[-1]))

    components = edges.selectExpr("a AS node", "a AS component").limit(0)
    for group_mapping in reversed(group_mappings):
        joined = lookup_join(
            group_mapping, components.withColumnRenamed("node", "group"), "group"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, group) AS component"
        )
    return components


def with_components(df: DataFrame, edges: DataFrame, node_column: str) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node_column)
    return lookup_join(df, components, node_column).withColumn(
        "component", coalesce("component", node_column)
    )


def _choose_groups(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = least(
        *[
            struct(
                xxhash64(lit(seed), endpoint).alias("draw"),
                col(endpoint).alias("group"),
            )
            for endpoint in ("a", "b")
        ]
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["group"].alias("group"))


def _contract_edges(edges: DataFrame, group_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, group_mapping.toDF(endpoint, f"group_{endpoint}"), endpoint, "inner"
        )
    cross_group_edges = edges.filter("group_a != group_b")
    endpoint_exprs = "least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b"
    return cross_group_edges.selectExpr(*endpoint_exprs).distinct()
