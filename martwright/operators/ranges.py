"""Key range predicates that let a scan of sorted Parquet skip row groups and pages."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, left, lit, sequence

MAX_RANGES = 64
MAX_PREFIX_LENGTH = 20


def covering_ranges(df: DataFrame, column: str) -> Column:
    """Build a predicate matching all values in `column`, and few others if they are clustered.

    Values are grouped by the longest string prefix that yields at most `MAX_RANGES` groups. Each
    group contributes the range from its minimum to its maximum value.
    """
    value = col(column)
    data_type = df.schema[column].dataType
    prefix_lengths = explode(sequence(lit(0), lit(MAX_PREFIX_LENGTH))).alias("length")
    exploded = df.filter(value.isNotNull()).select(value, prefix_lengths)
    prefix_ranges = exploded.groupBy(
        "length", left(value.cast("string"), "length")
    ).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    coarsest_ranges = prefix_ranges.orderBy("length", "low").limit(
        (MAX_PREFIX_LENGTH + 1) * (MAX_RANGES + 1)
    )
    range_rows = coarsest_ranges.selectExpr(
        "length", "string(low)", "string(high)"
    ).collect()

    ranges = []
    for _, group in groupby(range_rows, lambda row: row[0]):
        finer_ranges = [row[1:] for row in group]
        if len(finer_ranges) > MAX_RANGES:
            break
        ranges = finer_ranges
    return _any_of(
        [
            value.between(*[lit(bound).cast(data_type) for bound in bounds])
            for bounds in ranges
        ]
    )


def _any_of(predicates: list[Column]) -> Column:
    if len(predicates) <= 1:
        return predicates[0] if predicates else lit(False)
    middle = len(predicates) // 2
    return _any_of(predicates[:middle]) | _any_of(predicates[middle:])
