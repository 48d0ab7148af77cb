-- uses: usable_rows
WITH issues AS (
    SELECT * FROM usable_rows
    WHERE value IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY at_date, lon, lat, element, basetime
        ORDER BY validtime DESC, snapshot_id DESC, pos DESC)
), earlier AS (
    SELECT element, (first_value(value) OVER cell)::DOUBLE - value AS revision,
        epoch(try_strptime(validtime, '%Y%m%d%H%M%S'))
            - epoch(try_strptime(basetime, '%Y%m%d%H%M%S')) AS lead_seconds
    FROM issues
    WINDOW cell AS (PARTITION BY at_date, lon, lat, element ORDER BY basetime DESC)
    QUALIFY row_number() OVER cell > 1
)
SELECT element, floor(lead_seconds / 3600)::BIGINT AS lead_hours,
    count(*) AS forecast_count,
    avg(revision) AS mean_revision,
    avg(abs(revision)) AS mean_abs_revision,
    sqrt(avg(revision * revision)) AS rms_revision
FROM earlier
GROUP BY ALL
