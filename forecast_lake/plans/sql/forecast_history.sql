-- uses: usable_rows
WITH issues AS (
    SELECT * FROM usable_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY at_date, lon, lat, element, basetime
        ORDER BY validtime DESC, snapshot_id DESC, pos DESC)
), changes AS (
    SELECT * FROM issues
    WINDOW cell AS (PARTITION BY at_date, lon, lat, element ORDER BY basetime)
    QUALIFY row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell
)
SELECT at_date, lon, lat, element, (row_number() OVER cell)::INT AS version, value,
    basetime AS from_basetime, lead(basetime) OVER cell AS to_basetime
FROM changes
WINDOW cell AS (PARTITION BY at_date, lon, lat, element ORDER BY basetime)
