-- uses: checked_files, good_features
WITH good AS (
    FROM checked_files WHERE reason IS NULL
), new_days AS (
    SELECT min(download_id) AS first_id
    FROM good ANTI JOIN store_dates USING (valid_date) GROUP BY valid_date
), new_places AS (
    SELECT min(download_id) AS first_id
    FROM good_features ANTI JOIN store_points USING (lon, lat) GROUP BY lon, lat
)
SELECT download_id, file_name,
    (SELECT count(*) FROM new_days WHERE first_id = download_id) AS dates_added,
    (SELECT count(*) FROM new_places WHERE first_id = download_id) AS points_added,
    (SELECT count(*) FROM good_features f WHERE f.download_id = good.download_id) AS facts_written
FROM good
