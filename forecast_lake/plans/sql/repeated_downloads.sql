SELECT root_url, file_name,
    count(*) AS downloads,
    count(DISTINCT f.body) AS versions,
    min(download_id) AS first_download_id,
    max(download_id) AS last_download_id,
    (sum(strlen(f.body)) - strlen(string_agg(DISTINCT f.body, '')))::BIGINT AS wasted_bytes
FROM snapshot_files f JOIN manifests USING (run_id)
WHERE f.body <> ''
GROUP BY root_url, file_name
HAVING count(*) > 1
