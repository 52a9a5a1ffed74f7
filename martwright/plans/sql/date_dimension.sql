SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, year(d)::INT AS year,
       month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
       strftime(d, '%a') AS day_of_week, isodow(d) > 5 AS is_weekend
FROM (SELECT DISTINCT record.as_date AS d FROM valid_states WHERE feed = 'orders')
