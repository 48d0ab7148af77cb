WITH places AS (
    SELECT lon, lat, count(*) AS feed_rows
    FROM forecast_feed ANTI JOIN store_points USING (lon, lat)
    WHERE lon IS NOT NULL AND lat IS NOT NULL
    GROUP BY lon, lat
), nearest AS (
    SELECT p.lon, p.lat, point_id, sqrt((p.lon - s.lon) ** 2 + (p.lat - s.lat) ** 2) AS distance
    FROM places p JOIN store_points s ON s.lon BETWEEN p.lon - 1 AND p.lon + 1
    WHERE distance <= 0.2
    QUALIFY 1 = row_number() OVER (PARTITION BY p.lon, p.lat ORDER BY distance, point_id)
)
SELECT lon, lat, point_id, distance, feed_rows FROM places LEFT JOIN nearest USING (lon, lat)
