"""Predict a product's category from the words in its name using naive Bayes.

The model is a table of word counts joined to the tokenised names, so neither the vocabulary nor the
set of categories has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    size,
    struct,
    substring,
    when,
)

from martwright.functions.text import is_blank, trim_to_null
from martwright.operators.changes import is_removal
from martwright.operators.joins import lookup_join, union_all
from martwright.operators.validation import valid_rows
from martwright.sources.change_logs import FEED_ORDER, read_feed
from martwright.sources.feeds import PRODUCTS
from martwright.storage.scratch import materialize

# Valid products with these ID suffixes are held out from training to measure accuracy.
HELD_OUT_ID_SUFFIXES = ("0", "5")

WORD = r"[\p{L}\p{N}]+"
SMOOTHING = 0.5


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for QUARANTINED products missing one, and for the HELD_OUT test set."""
    raw_products = read_feed(spark, data_dir, PRODUCTS)
    products = materialize(valid_rows(raw_products, PRODUCTS))
    is_held_out = substring("product_id", -1, 1).isin(*HELD_OUT_ID_SUFFIXES)
    held_out = products.filter(is_held_out).selectExpr(
        "product_id",
        "'HELD_OUT' AS kind",
        "product_name",
        "category AS actual_category",
    )
    quarantined = _get_latest_uncategorized(raw_products).join(
        products, "product_id", "left_anti"
    )
    inference_df = union_all(
        held_out, quarantined.withColumn("kind", lit("QUARANTINED"))
    )
    return predict_categories(products.filter(~is_held_out), inference_df)


def predict_categories(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add `predicted_category` to `inference_df`.

    The prediction is the most probable category that shares a word with the product's name. Names
    with no known words fall back to the most frequent category.
    """
    counts = (
        _explode_words(train_df)
        .groupBy("word", "category")
        .agg(count("*").alias("uses"))
    )
    vocab_size = counts.agg(count_distinct("word")).scalar()
    categories = train_df.groupBy("category").agg(
        count("*").alias("products"),
        F.sum(size(_distinct_name_words())).alias("all_uses"),
    )

    # The log-likelihood is a baseline that treats every word as unseen, plus a gain per matched word.
    matches = lookup_join(_explode_words(inference_df), counts, "word", "inner")
    gains = matches.groupBy("product_id", "category", "length").agg(
        F.sum(log1p(col("uses") / SMOOTHING)).alias("gain")
    )
    unseen_log_p = log(SMOOTHING / (col("all_uses") + vocab_size * SMOOTHING))
    log_posterior = F.round(
        log("products") + col("length") * unseen_log_p + col("gain"), 9
    )
    scored = lookup_join(gains, categories, "category").withColumn(
        "belief", log_posterior
    )
    best = scored.groupBy("product_id").agg(
        _best_category_by(-col("belief")).alias("likeliest")
    )

    most_frequent = categories.agg(_best_category_by(-col("products"))).scalar()
    predicted = coalesce("likeliest", most_frequent).alias("predicted_category")
    return inference_df.join(best, "product_id", "left").select(
        *inference_df.columns, predicted
    )


def _get_latest_uncategorized(raw_products: DataFrame) -> DataFrame:
    """Return the ID and name of each product whose latest raw record has a name but no category."""
    name = when(is_blank("category") & ~is_removal(), trim_to_null("product_name"))
    by_product = raw_products.groupBy(trim_to_null("product_id").alias("product_id"))
    return by_product.agg(
        max_by(name, struct(*FEED_ORDER)).alias("product_name")
    ).dropna()


def _distinct_name_words() -> Column:
    return array_distinct(regexp_extract_all(lower("product_name"), lit(WORD), 0))


def _explode_words(products: DataFrame) -> DataFrame:
    words_df = products.withColumn("words", _distinct_name_words())
    return words_df.select(
        "*", size("words").alias("length"), explode("words").alias("word")
    )


def _best_category_by(sort_key: Column) -> Column:
    """Aggregate to the category with the lowest `sort_key`, breaking ties alphabetically."""
    return min_by("category", struct(sort_key, "category"))
