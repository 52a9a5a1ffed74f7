"""The warehouse's 25 tables, in five layers: raw, validated, invalid, curated and analytics."""

from martwright.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from martwright.operators.validation import validated_schema, quarantine_schema
from martwright.sources.change_logs import SOURCE_METADATA_SCHEMA
from martwright.sources.feeds import CUSTOMERS, FEEDS, PRODUCTS, Feed
from martwright.storage.warehouse import TableSpec


def raw_table(feed: Feed) -> TableSpec:
    """Return the table spec for all delivered rows, with business fields stored as strings."""
    schema = f"{feed.text_schema}, loaded_at timestamp_ntz, {SOURCE_METADATA_SCHEMA}"
    return TableSpec("raw", f"{feed.name}_raw", schema)


def checked_table(feed: Feed) -> TableSpec:
    """Return the control table spec for rows with their validation results (not in `ALL_TABLES`)."""
    return TableSpec(
        "control", f"{feed.name}_checked", validated_schema(feed), split_by="verdict"
    )


def valid_table(feed: Feed) -> TableSpec:
    """Return the table spec for current cleaned records, each with the batch time of its insert."""
    schema = f"{feed.typed_schema}, load_timestamp timestamp_ntz"
    return TableSpec("validated", f"{feed.name}_valid", schema, key=(feed.key,))


def invalid_table(feed: Feed) -> TableSpec:
    """Return the quarantine table spec: rejected rows with their batch time and rejection reason."""
    return TableSpec("invalid", f"{feed.name}_invalid", quarantine_schema(feed))


DIM_CUSTOMERS = TableSpec(
    "curated",
    "dim_customers",
    f"""customer_key bigint, {CUSTOMERS.typed_schema},
        effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean""",
    key=("customer_id", "customer_key"),
)

DIM_PRODUCTS = TableSpec(
    "curated",
    "dim_products",
    f"""product_key bigint, {PRODUCTS.typed_schema},
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    key=("product_id",),
)

DIM_DATE = TableSpec(
    "curated",
    "dim_date",
    """date_key bigint, full_date date, year int, month int, day int, quarter int,
       day_of_week string, is_weekend boolean""",
    key=("full_date",),
)

DIM_USER_ACTIVITY = TableSpec(
    "curated",
    "dim_user_activity",
    """activity_key bigint, activity_id string,
       customer_key bigint, customer_id string, customer_from timestamp_ntz,
       activity_type string, activity_time timestamp_ntz""",
    key=("activity_id",),
)

# Each surrogate key is stored with its natural key and version start time, so a row can be traced
# after its product is deleted. The activity columns are reserved and always null.
FACT_SALES = TableSpec(
    "curated",
    "fact_sales",
    f"""fact_order_key string, order_id string, order_item_id string, record_type string,
        customer_key bigint, customer_id string, customer_from timestamp_ntz,
        product_key bigint, product_id string, product_from timestamp_ntz,
        order_date date, quantity bigint, total_amount {MONEY_TYPE}, gross_amount {MONEY_TYPE},
        created_at timestamp_ntz, updated_at timestamp_ntz,
        activity_id string, activity_time timestamp_ntz, activity_type string""",
    key=("order_item_id", "order_id"),
)

SALES_SUMMARY = TableSpec(
    "analytics",
    "sales_performance_summary",
    f"""year int, month int, quarter int, total_orders bigint, unique_customers bigint,
        total_units_sold bigint, total_revenue {MONEY_TOTAL_TYPE}, total_gross_amount {MONEY_TOTAL_TYPE},
        avg_order_value {MONEY_TOTAL_TYPE}, revenue_per_customer {MONEY_TOTAL_TYPE}""",
)

CUSTOMER_VALUE = TableSpec(
    "analytics",
    "customer_lifetime_value",
    f"""customer_key bigint, {CUSTOMERS.typed_schema}, days_since_signup int, total_orders bigint,
        total_items_purchased bigint, total_spend {MONEY_TOTAL_TYPE}, total_gross_amount {MONEY_TOTAL_TYPE},
        avg_order_value {MONEY_TOTAL_TYPE}, first_order_date date, last_order_date date,
        customer_lifetime_days int, avg_monthly_spend {MONEY_TOTAL_TYPE}, customer_tier string""",
)

PRODUCT_PERFORMANCE = TableSpec(
    "analytics",
    "product_performance_analytics",
    f"""product_key bigint, product_id string, product_name string, category string,
        unit_price {MONEY_TYPE}, total_orders bigint, unique_buyers bigint, total_units_sold bigint,
        total_gross_revenue {MONEY_TOTAL_TYPE}, total_order_revenue {MONEY_TOTAL_TYPE}, avg_quantity_per_order {MONEY_TOTAL_TYPE},
        revenue_rank bigint, category_revenue_rank bigint, revenue_contribution_pct {MONEY_TOTAL_TYPE}""",
)

CUSTOMER_ENGAGEMENT = TableSpec(
    "analytics",
    "customer_activity_insights",
    """customer_key bigint, customer_id string, name string, city string, total_activities bigint,
       purchase_count bigint, view_count bigint, login_count bigint, logout_count bigint,
       first_activity_time timestamp_ntz, last_activity_time timestamp_ntz,
       days_since_last_activity int, purchase_conversion_rate double, engagement_status string""",
)

REVENUE_TRENDS = TableSpec(
    "analytics",
    "monthly_revenue_trends",
    f"""year int, month int, quarter int, total_orders bigint, unique_customers bigint,
        total_units_sold bigint, total_revenue {MONEY_TOTAL_TYPE}, total_gross_revenue {MONEY_TOTAL_TYPE},
        prev_month_revenue {MONEY_TOTAL_TYPE}, revenue_growth_pct {MONEY_TOTAL_TYPE}, rolling_3m_avg_revenue {MONEY_TOTAL_TYPE},
        ytd_revenue {MONEY_TOTAL_TYPE}""",
)

STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE, DIM_USER_ACTIVITY, FACT_SALES)
MART_TABLES = (
    SALES_SUMMARY,
    CUSTOMER_VALUE,
    PRODUCT_PERFORMANCE,
    CUSTOMER_ENGAGEMENT,
    REVENUE_TRENDS,
)

# The 20 tables derived from the raw layer, and the full set of 25.
DERIVED_TABLES = (
    *map(valid_table, FEEDS),
    *map(invalid_table, FEEDS),
    *STAR_TABLES,
    *MART_TABLES,
)
ALL_TABLES = (*map(raw_table, FEEDS), *DERIVED_TABLES)
