"""Forecast units sold per category and day.

The forecast is the product of a category's recent daily level, a weekday factor and a seasonal
factor. The seasonal factor compares the same weeks last year with the level that preceded them.
Category factors are shrunk towards the global factors, more strongly for low-volume categories.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from martwright.sources.records import read_sales
from martwright.storage.scratch import materialize

FORECAST_START = date(2024, 1, 1)
HORIZON_DAYS = 28

# Use whole weeks so that each weekday is equally represented in every window.
WEEK_DAYS = 7
LEVEL_DAYS = 13 * WEEK_DAYS
YEAR_DAYS = 52 * WEEK_DAYS

# Prior strengths: the unit volume at which an observed factor and its prior are weighted equally.
# Category factors shrink towards the global factors, which shrink towards 1.
CATEGORY_PRIOR = 1_000
SHOP_PRIOR = 20


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual units per category and day for the four weeks from `start`."""
    sales = read_sales(spark, data_dir).withColumnRenamed("order_date", "full_date")
    keys = ["category", "full_date"]
    daily_sales = materialize(sales.groupBy(keys).agg(F.sum("quantity").alias("units")))
    forecasts = forecast_units(daily_sales.filter(col("full_date") < start), start)
    return forecasts.join(daily_sales, keys, "left").select(
        *keys, zeroifnull("units").alias("actual_units"), "forecast_units"
    )


def forecast_units(history: DataFrame, start: date) -> DataFrame:
    """Forecast each `category` from its `units` per `full_date` before `start`."""
    age = datediff(lit(start), "full_date")

    def sum_units_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("units"))))

    in_last_year = age <= YEAR_DAYS
    weekday_filters = [
        in_last_year & (F.weekday("full_date") == day) for day in range(WEEK_DAYS)
    ]
    summary = struct(
        F.max(age).alias("days_on_sale"),
        sum_units_if(age <= LEVEL_DAYS).alias("recent"),
        sum_units_if(in_last_year).alias("year"),
        array([sum_units_if(weekday) for weekday in weekday_filters]).alias(
            "by_weekday"
        ),
        sum_units_if((age - YEAR_DAYS).between(1, LEVEL_DAYS)).alias("recent_then"),
        sum_units_if((age - YEAR_DAYS).between(1 - HORIZON_DAYS, 0)).alias(
            "horizon_then"
        ),
    )
    category_stats = history.groupBy("category").agg(summary.alias("own"))
    grid = category_stats.withColumn("shop", history.agg(summary).scalar()).withColumn(
        "full_date", explode(sequence(lit(start), lit(start) + (HORIZON_DAYS - 1)))
    )

    level = col("own.recent") / least("own.days_on_sale", lit(LEVEL_DAYS))
    weekday, season = lit(1.0), lit(1.0)
    for stats, prior_units in ((col("shop"), SHOP_PRIOR), (col("own"), CATEGORY_PRIOR)):
        weekday_units = stats["by_weekday"][F.weekday("full_date")]
        weekday = _smoothed_ratio(
            weekday_units, stats["year"] / WEEK_DAYS, weekday, prior_units
        )
        baseline_units = stats["recent_then"] * HORIZON_DAYS / LEVEL_DAYS
        smoothed = _smoothed_ratio(
            stats["horizon_then"], baseline_units, season, prior_units
        )
        season = when(
            stats["days_on_sale"] >= YEAR_DAYS + LEVEL_DAYS, smoothed
        ).otherwise(season)
    return grid.select(
        "category", "full_date", (level * weekday * season).alias("forecast_units")
    )


def _smoothed_ratio(
    observed: Column, expected: Column, prior_ratio: Column, prior_units: int
) -> Column:
    """Return `observed / expected`, shrunk towards `prior_ratio` with weight `prior_units`."""
    return (observed + prior_ratio * prior_units) / (expected + prior_units)
