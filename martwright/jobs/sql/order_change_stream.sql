SELECT loaded_at, id AS order_id, change_action, is_update, record.text_2 AS customer_id,
       record.as_date AS order_date, record.as_money AS total_amount
FROM (
    SELECT *, 'DELETE' AS change_action, became IS NOT NULL AS is_update, was AS record
    FROM state_changes
    UNION ALL
    SELECT *, 'INSERT', was IS NOT NULL, became FROM state_changes
)
WHERE feed = 'orders' AND record IS NOT NULL
