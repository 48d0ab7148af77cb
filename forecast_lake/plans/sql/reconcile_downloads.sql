-- uses: targets
SELECT run_id,
    count(element) AS planned,
    count(element) FILTER (body <> '') AS received,
    count(element) FILTER (download_id IS NOT NULL AND coalesce(body, '') = '') AS failed,
    count(element) FILTER (download_id IS NULL) AS missing,
    count(download_id) FILTER (element IS NULL) AS unplanned
FROM targets
FULL JOIN snapshot_files USING (run_id, file_name)
FULL JOIN (SELECT run_id FROM manifests) USING (run_id)
GROUP BY run_id
