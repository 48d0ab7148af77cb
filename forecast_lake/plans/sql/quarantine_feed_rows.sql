-- uses: checked_feed
SELECT snapshot_id, pos, reason, value, count(*) AS copies
FROM checked_feed
WHERE reason IS NOT NULL
GROUP BY ALL
