-- uses: checked_files, good_features
WITH sizes AS (
    SELECT download_id, root_url,
        (SELECT count(DISTINCT (lon, lat)) FROM good_features
            WHERE download_id = f.download_id) AS place_count
    FROM checked_files f LEFT JOIN manifests USING (run_id)
    WHERE reason IS NULL
)
SELECT *,
    median(if(root_url IS NULL, NULL, place_count::DOUBLE)) OVER (PARTITION BY root_url)
        AS usual_count,
    place_count / nullif(usual_count, 0) AS share
FROM sizes
