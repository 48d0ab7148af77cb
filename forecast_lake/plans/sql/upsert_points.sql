SELECT point_id, lon, lat, false AS is_new FROM store_points
UNION ALL
SELECT (SELECT coalesce(max(point_id), 0) FROM store_points)
        + row_number() OVER (ORDER BY min((snapshot_id, pos))),
    lon, lat, true
FROM forecast_feed ANTI JOIN store_points USING (lon, lat)
WHERE lon IS NOT NULL AND lat IS NOT NULL
GROUP BY lon, lat
