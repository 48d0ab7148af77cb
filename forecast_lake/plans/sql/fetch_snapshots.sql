-- uses: targets
SELECT run_id, file_name,
    CASE WHEN download_id IS NULL THEN 'missing' WHEN body <> '' THEN 'landed' ELSE 'empty' END
        AS status,
    strlen(nullif(body, '')) AS byte_count,
    sha256(nullif(body, '')) AS sha256
FROM targets LEFT JOIN snapshot_files USING (run_id, file_name)
