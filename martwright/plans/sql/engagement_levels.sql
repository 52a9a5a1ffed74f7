-- The engagement statuses, with the most idle days that each allows.
SELECT * FROM (
    VALUES ('HIGHLY ACTIVE', 30), ('ACTIVE', 90), ('AT RISK', 180), ('INACTIVE', 'inf'::DOUBLE)
) AS levels(status, most_idle_days)
