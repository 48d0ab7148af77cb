-- uses: mesh_facts
WITH sources AS (
    SELECT at_date, s.lon, s.lat, min_temp, max_temp,
        s.lon = f.lon AND s.lat = f.lat AS at_site,
        (s.lon - f.lon) * (s.lon - f.lon) + (s.lat - f.lat) * (s.lat - f.lat) AS square,
        1 / greatest(square, 1e-280) AS weight
    FROM (SELECT DISTINCT lon, lat FROM forecast_feed) s, mesh_facts f
    WHERE sqrt(square) <= 0.1 AND coalesce(min_temp, max_temp) IS NOT NULL
)
SELECT at_date, lon, lat,
    coalesce(max(min_temp) FILTER (at_site),
        round(sum(min_temp * weight) / sum(weight) FILTER (min_temp IS NOT NULL), 9))
        AS min_estimate,
    coalesce(max(max_temp) FILTER (at_site),
        round(sum(max_temp * weight) / sum(weight) FILTER (max_temp IS NOT NULL), 9))
        AS max_estimate,
    if(count(min_temp) FILTER (at_site) > 0, 1, count(min_temp)) AS min_sources,
    if(count(max_temp) FILTER (at_site) > 0, 1, count(max_temp)) AS max_sources
FROM sources
GROUP BY at_date, lon, lat
