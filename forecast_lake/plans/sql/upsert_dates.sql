-- uses: named_files
SELECT date_id, valid_date, false AS is_new FROM store_dates
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM store_dates)
        + row_number() OVER (ORDER BY min(download_id)),
    valid_date, true
FROM named_files ANTI JOIN store_dates USING (valid_date)
WHERE name_fault IS NULL
GROUP BY valid_date
