-- uses: checked_files, features
SELECT download_id, run_id, file_name, basetime, validtime, valid_date, element,
    pos, lon, lat, value
FROM checked_files JOIN features USING (download_id)
WHERE reason IS NULL
