"""End-to-end tests on three batches of synthetic shop data, small enough to verify by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import count_distinct, to_date

from martwright.plans import layers
from martwright.plans.runs import load_star
from martwright.plans.sales_fact import rebuild_sales, repair_sales
from martwright.sources.change_logs import read_single_delivery
from martwright.sources.feeds import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USER_ACTIVITY,
)
from tests.samples import parse_batch, write_feeds
from tests.support import format_rows

FIRST, SECOND, THIRD = (datetime(2024, 3, day) for day in (1, 2, 3))

SHOP_FEEDS = {
    CUSTOMERS: parse_batch(
        FIRST, "c1, ann LEE ,oslo,2024-01-01;c2,bo,,2024-01-02;c3,,rome,n/a"
    )
    + parse_batch(
        SECOND, "c1,ann lee,bergen,2024-01-01;c2,BO,,01/02/2024;c9,cy,rome,2024-01-03"
    ),
    PRODUCTS: parse_batch(FIRST, "p1,Pen,office,10.00;p2,Ink,office,5.00")
    + parse_batch(SECOND, "p1,Pen,office,12.00;~p2,Ink,office,5.00;p9,Pad,office,7.00")
    + parse_batch(THIRD, "p2,Ink,office,5.00"),
    ORDERS: parse_batch(
        FIRST, "o1,c1,2024-01-31,100.00;o2,c1,2024-02-01,50.00;o3,c9,2024-02-03,30.00"
    )
    + parse_batch(SECOND, "o9,c2,2024-02-04,12.00"),
    ORDER_ITEMS: parse_batch(
        FIRST, "i1,o1,p1,2;i2,o1,p9,1;i3,o2,p1,1;i4,o3,p1,3;i5,o9,p1,1;i6,o2,p1,0"
    )
    + parse_batch(THIRD, "i3,o1,p1,1;~i2,o1,p9,1;~i7,o1,p1,1"),
    USER_ACTIVITY: parse_batch(
        FIRST,
        "a1,c1, View ,2024-01-30 23:59;a2,c1,PURCHASE,2024-01-31 00:01;a3,c1,click,2024-01-15",
    ),
}

SALE_COLUMNS = ["fact_order_key", "customer_id", "gross_amount"]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return read_single_delivery(
        spark, write_feeds(tmp_path_factory.mktemp("shop"), SHOP_FEEDS)
    )


def test_later_batches_update_dimensions_without_restating_sales(warehouse, feeds):
    load_star(warehouse, feeds)
    versions_df = warehouse[layers.DIM_CUSTOMERS].read()
    assert format_rows(
        versions_df.select("customer_id", "city", to_date("effective_to"))
    ) == [
        "c1|Bergen|9999-12-31",
        "c1|Oslo|2024-03-02",
        "c2|-|9999-12-31",
        "c9|Rome|9999-12-31",
    ]
    by_product = warehouse[layers.DIM_PRODUCTS].changes().groupBy("product_id")
    assert format_rows(by_product.agg(count_distinct("product_key"))) == [
        "p1|1",
        "p2|2",
        "p9|1",
    ]
    sales = format_rows(warehouse[layers.FACT_SALES].read(), *SALE_COLUMNS)
    assert sales == ["ORD-o1-i1|c1|20.00", "ORD-o1-i3|c1|12.00", "ORD-o3-i4|-|30.00"]


def test_repair_backfills_foreign_keys_once_and_later_loads_preserve_them(
    warehouse, feeds
):
    load_star(warehouse, feeds.before(THIRD))
    repair_columns = ["order_item_id", "customer_repaired", "product_repaired"]
    assert format_rows(repair_sales(warehouse), *repair_columns) == [
        "i2|False|True",
        "i4|True|False",
    ]
    assert repair_sales(warehouse).isEmpty()

    load_star(warehouse, feeds)
    sales = format_rows(warehouse[layers.FACT_SALES].read(), *SALE_COLUMNS)
    assert sales == ["ORD-o1-i1|c1|20.00", "ORD-o1-i3|c1|12.00", "ORD-o3-i4|c9|30.00"]


def test_rebuild_recovers_early_arriving_items_and_later_loads_preserve_them(
    warehouse, feeds
):
    load_star(warehouse, feeds.before(THIRD))
    rebuild_sales(warehouse)
    load_star(warehouse, feeds)
    assert format_rows(warehouse[layers.FACT_SALES].read(), *SALE_COLUMNS) == [
        "ORD-o1-i1|c1|24.00",
        "ORD-o1-i3|c1|12.00",
        "ORD-o3-i4|c9|36.00",
        "ORD-o9-i5|c2|12.00",
    ]
