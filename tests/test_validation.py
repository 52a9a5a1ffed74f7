"""Test feed validation rules on synthetic rows."""

from datetime import datetime

import pytest

from martwright.operators.validation import (
    accepted,
    get_rejected_rows,
    validate_rows,
    valid_rows,
)
from martwright.sources.change_logs import read_feed
from martwright.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
)
from tests.samples import parse_batch, write_feeds
from tests.support import format_rows

MONDAY = datetime(2024, 1, 1)
TUESDAY = datetime(2024, 1, 2)

# Each row fails the named rule and, where possible, every subsequent rule.
FIRST_FAILURES = {
    CUSTOMERS: {
        " ,,,x": "CUSTOMER_ID NULL",
        "1, ,,x": "NAME NULL",
        "2,n,,x": "INVALID DATE",
    },
    PRODUCTS: {
        " ,,,x": "PRODUCT_ID NULL",
        "1,,,x": "PRODUCT_NAME NULL",
        "2,n, ,x": "CATEGORY NULL",
        "3,n,c,x": "INVALID PRICE",
        "4,n,c,-0.005": "NEGATIVE PRICE",
    },
    ORDERS: {
        " ,,x,x": "ORDER_ID NULL",
        "1,,x,x": "CUSTOMER_ID NULL",
        "2,c,x,x": "INVALID DATE",
        "3,c,2024-01-01,": "INVALID AMOUNT",
        "4,c,2024-01-01,-1": "NEGATIVE AMOUNT",
    },
    ORDER_ITEMS: {
        " ,,,x": "ORDER_ITEM_ID NULL",
        "1,,,x": "ORDER_ID NULL",
        "2,o,,x": "PRODUCT_ID NULL",
        "3,o,p,x": "INVALID QUANTITY",
        "4,o,p,0.4": "NON-POSITIVE QUANTITY",
    },
    USER_ACTIVITY: {
        " ,,,x": "ACTIVITY_ID NULL",
        "1,,,x": "CUSTOMER_ID NULL",
        "2,c,,x": "ACTIVITY_TYPE NULL",
        "3,c,t,x": "INVALID TIMESTAMP",
    },
}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_rejection_reason_is_first_failed_rule(spark, tmp_path, feed):
    cases = FIRST_FAILURES[feed]
    raw_df = read_feed(
        spark, write_feeds(tmp_path, {feed: parse_batch(MONDAY, ";".join(cases))}), feed
    )
    expected = [f"{row[0]}|{reason}" for row, reason in cases.items()]
    assert (
        format_rows(
            get_rejected_rows(validate_rows(raw_df, feed), feed),
            feed.key,
            "error_message",
        )
        == expected
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_every_row_is_either_accepted_or_rejected(spark, small_dir, feed):
    raw_df = read_feed(spark, small_dir, feed)
    assert (
        accepted(raw_df, feed).count()
        + get_rejected_rows(validate_rows(raw_df, feed), feed).count()
        == raw_df.count()
    )


def test_valid_rows_reflect_latest_accepted_change_per_key(spark, tmp_path):
    first_batch = "1,ann,oslo,2020-01-01;01,bo,oslo,2020-01-01;2,cy,rome,2020-01-01;3,di,,2020-01-01"
    second_batch = (
        " 1 ,ann,,2020-01-01;01,bo, ,2020-01-01;~2,cy,rome,bad;~3,di,,2020-01-01"
    )
    changes = parse_batch(MONDAY, first_batch) + parse_batch(TUESDAY, second_batch)
    raw_df = read_feed(spark, write_feeds(tmp_path, {CUSTOMERS: changes}), CUSTOMERS)
    assert format_rows(valid_rows(raw_df, CUSTOMERS), "customer_id", "city") == [
        "01|",
        "1|-",
        "2|Rome",
    ]
