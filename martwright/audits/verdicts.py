"""Row-level validation results, with a common schema across feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from martwright.functions.text import trim_to_null
from martwright.operators.changes import is_removal
from martwright.operators.validation import VALID, classify_rows
from martwright.sources.change_logs import FEED_ORDER
from martwright.sources.feeds import Feed


def row_verdicts(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return each row's trimmed `record_id`, feed sort key (`place`), status and delete flag."""
    return classify_rows(rows, feed).select(
        trim_to_null(feed.key).alias("record_id"),
        "loaded_at",
        struct(*FEED_ORDER).alias("place"),
        "record_status",
        (col("record_status") == VALID).alias("is_accepted"),
        is_removal().alias("is_delete"),
    )


def is_final_state_valid() -> Column:
    """Aggregate to true if the latest accepted row is not a delete; null if none was accepted."""
    return ~max_by("is_delete", when(col("is_accepted"), col("place")))
