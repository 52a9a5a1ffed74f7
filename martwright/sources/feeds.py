"""Schemas and validation rules for the source feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lower, trim

from martwright.functions.money import MONEY_TYPE
from martwright.functions.parsing import (
    parse_date,
    parse_money,
    parse_time,
    parse_whole_number,
)
from martwright.functions.text import is_blank, title_case

Expression = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """A business column with its parser and optional case normalization for valid values."""

    name: str
    data_type: str = "string"
    parse: Expression = trim
    recase: Expression | None = None


@dataclass(frozen=True)
class ValidationRule:
    """Rejects a row with `reason` if `fails` is true for the parsed value of `field`."""

    reason: str
    field: str
    fails: Expression


@dataclass(frozen=True)
class Feed:
    """A feed definition. The first field is the business key; rules are evaluated in order."""

    name: str
    fields: tuple[Field, ...]
    rules: tuple[ValidationRule, ...]

    @property
    def columns(self) -> list[str]:
        """The names of all business columns."""
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        """The name of the business key column."""
        return self.fields[0].name

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key business columns."""
        return self.columns[1:]

    @property
    def text_schema(self) -> str:
        """The DDL schema of the raw business columns, all typed as strings."""
        return ", ".join(f"{name} string" for name in self.columns)

    @property
    def typed_schema(self) -> str:
        """The DDL schema of the business columns after parsing."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


FeedRows = Mapping[Feed, DataFrame]

# Rejection reasons are stored in quarantine and used in reports, so these strings must not change.
CUSTOMERS = Feed(
    "customers",
    fields=(
        Field("customer_id"),
        Field("name", recase=title_case),
        Field("city", recase=title_case),
        Field("signup_date", "date", parse_date),
    ),
    rules=(
        ValidationRule("CUSTOMER_ID NULL", "customer_id", is_blank),
        ValidationRule("NAME NULL", "name", is_blank),
        ValidationRule("INVALID DATE", "signup_date", isnull),
    ),
)

PRODUCTS = Feed(
    "products",
    fields=(
        Field("product_id"),
        Field("product_name"),
        Field("category", recase=title_case),
        Field("price", MONEY_TYPE, parse_money),
    ),
    rules=(
        ValidationRule("PRODUCT_ID NULL", "product_id", is_blank),
        ValidationRule("PRODUCT_NAME NULL", "product_name", is_blank),
        ValidationRule("CATEGORY NULL", "category", is_blank),
        ValidationRule("INVALID PRICE", "price", isnull),
        ValidationRule("NEGATIVE PRICE", "price", lambda price: price < 0),
    ),
)

ORDERS = Feed(
    "orders",
    fields=(
        Field("order_id"),
        Field("customer_id"),
        Field("order_date", "date", parse_date),
        Field("total_amount", MONEY_TYPE, parse_money),
    ),
    rules=(
        ValidationRule("ORDER_ID NULL", "order_id", is_blank),
        ValidationRule("CUSTOMER_ID NULL", "customer_id", is_blank),
        ValidationRule("INVALID DATE", "order_date", isnull),
        ValidationRule("INVALID AMOUNT", "total_amount", isnull),
        ValidationRule("NEGATIVE AMOUNT", "total_amount", lambda amount: amount < 0),
    ),
)

ORDER_ITEMS = Feed(
    "order_items",
    fields=(
        Field("order_item_id"),
        Field("order_id"),
        Field("product_id"),
        Field("quantity", "bigint", parse_whole_number),
    ),
    rules=(
        ValidationRule("ORDER_ITEM_ID NULL", "order_item_id", is_blank),
        ValidationRule("ORDER_ID NULL", "order_id", is_blank),
        ValidationRule("PRODUCT_ID NULL", "product_id", is_blank),
        ValidationRule("INVALID QUANTITY", "quantity", isnull),
        ValidationRule(
            "NON-POSITIVE QUANTITY", "quantity", lambda quantity: quantity <= 0
        ),
    ),
)

USER_ACTIVITY = Feed(
    "user_activity",
    fields=(
        Field("activity_id"),
        Field("customer_id"),
        Field("activity_type", recase=lower),
        Field("activity_time", "timestamp_ntz", parse_time),
    ),
    rules=(
        ValidationRule("ACTIVITY_ID NULL", "activity_id", is_blank),
        ValidationRule("CUSTOMER_ID NULL", "customer_id", is_blank),
        ValidationRule("ACTIVITY_TYPE NULL", "activity_type", is_blank),
        ValidationRule("INVALID TIMESTAMP", "activity_time", isnull),
    ),
)

SALES_FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
ACTIVITY_FEEDS = (CUSTOMERS, USER_ACTIVITY)
FEEDS = (*SALES_FEEDS, USER_ACTIVITY)
