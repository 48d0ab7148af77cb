-- uses: targets, checked_files
WITH listed AS (
    SELECT root_url, max(basetime) AS newest_listed, min(basetime) AS first_listed
    FROM targets WHERE try_strptime(basetime, '%Y%m%d%H%M%S') >= TIMESTAMP '0001-01-01'
    GROUP BY root_url
), landed AS (
    SELECT root_url, max(basetime) AS newest_landed
    FROM checked_files JOIN manifests USING (run_id) WHERE reason IS NULL
    GROUP BY root_url
)
SELECT root_url, last_poll, newest_listed, newest_landed,
    floor(epoch(strptime(newest_listed, '%Y%m%d%H%M%S')
        - strptime(coalesce(newest_landed, first_listed), '%Y%m%d%H%M%S')) / 3600)::BIGINT
        AS hours_behind,
    newest_landed IS NULL AND newest_listed IS NOT NULL AS starved
FROM (SELECT root_url, max(fetched_at) AS last_poll FROM manifests GROUP BY root_url)
LEFT JOIN listed USING (root_url)
LEFT JOIN landed USING (root_url)
