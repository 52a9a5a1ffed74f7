"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, xxhash64


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    provided: Column | None = None,
) -> DataFrame:
    """Join to a dimension with few rows per key, keeping the plan eligible for skew handling.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
    skewed partitions. It will not split when either side is already partitioned by the join key,
    or the next operator would reuse that partitioning. Also joining on the key's hash prevents both
    cases, so a hot key such as a shared account or default product is not confined to one task.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = [f"_matched_{key}" for key in keys]
    conditions = [xxhash64(*keys) == xxhash64(*key_aliases)]
    conditions += [col(key) == col(alias) for key, alias in zip(keys, key_aliases)]
    if provided is not None:
        conditions.append(provided)
    lookup_df = dimension.withColumnsRenamed(dict(zip(keys, key_aliases)))
    return df.join(lookup_df, conditions, how).drop(*key_aliases)


def as_of_join(
    df: DataFrame, periods: DataFrame, on: str, as_of: Column, how: str = "left"
) -> DataFrame:
    """Join each row to the values that were valid for its key at the time `as_of`.

    A key's `periods` must not overlap. Each runs from `valid_from` (inclusive) to `valid_to`
    (exclusive); a null bound means unbounded.
    """
    has_started = isnull("valid_from") | (col("valid_from") <= as_of)
    not_ended = isnull("valid_to") | (as_of < col("valid_to"))
    return lookup_join(df, periods, on, how, has_started & not_ended).drop(
        "valid_from", "valid_to"
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
