"""Business rules for segmenting customers by value and engagement."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# (tier, minimum spend, minimum order count), highest tier first.
VALUE_TIERS = (("PLATINUM", 150_000, 3), ("GOLD", 80_000, 2), ("SILVER", 30_000, 0))
DEFAULT_VALUE_TIER = "BRONZE"

# (status, maximum days since the last activity), most engaged first.
ENGAGEMENT_THRESHOLDS = (("HIGHLY ACTIVE", 30), ("ACTIVE", 90), ("AT RISK", 180))
INACTIVE_STATUS = "INACTIVE"


def customer_tier(spend: Column, orders: Column) -> Column:
    """Return the highest tier whose spend and order count thresholds are both met."""
    tier_cases = [
        when((spend >= min_spend) & (orders >= min_orders), tier)
        for tier, min_spend, min_orders in VALUE_TIERS
    ]
    return coalesce(*tier_cases, lit(DEFAULT_VALUE_TIER))


def engagement_status(idle_days: Column) -> Column:
    """Return the highest engagement status whose inactivity threshold is not exceeded."""
    status_cases = [
        when(idle_days <= max_days, status)
        for status, max_days in ENGAGEMENT_THRESHOLDS
    ]
    return coalesce(*status_cases, lit(INACTIVE_STATUS))
