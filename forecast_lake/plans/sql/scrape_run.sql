-- uses: targets, good_features, sound_facts
WITH winners AS (
    SELECT * FROM good_features SEMI JOIN targets USING (run_id, file_name)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY valid_date, lon, lat, element
        ORDER BY run_id DESC, basetime DESC, validtime DESC, pos DESC)
)
SELECT valid_date, lon, lat,
    if(low.pos IS NULL, min_temp, low.value) AS min_temp,
    if(high.pos IS NULL, max_temp, high.value) AS max_temp
FROM sound_facts
FULL JOIN (FROM winners WHERE element = 'min_temp_point') low USING (valid_date, lon, lat)
FULL JOIN (FROM winners WHERE element = 'max_temp_point') high USING (valid_date, lon, lat)
