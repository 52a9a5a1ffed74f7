-- The value tiers, with the least spend and number of orders that each asks for.
SELECT * FROM (
    VALUES ('PLATINUM', 150000, 3), ('GOLD', 80000, 2), ('SILVER', 30000, 0), ('BRONZE', 0, 0)
) AS tiers(tier, least_spend, least_orders)
