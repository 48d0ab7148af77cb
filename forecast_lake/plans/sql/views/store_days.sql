SELECT date_id, try_strptime(valid_date, '%Y%m%d')::DATE AS at_date
FROM store_dates
WHERE regexp_full_match(valid_date, '[0-9]{8}') AND valid_date >= '0001' AND at_date IS NOT NULL
