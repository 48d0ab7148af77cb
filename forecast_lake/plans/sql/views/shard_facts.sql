SELECT try_strptime(s.at_date, '%Y%m%d')::DATE AS at_date, file_id, point_id, min_temp, max_temp
FROM shard_temperature s
WHERE regexp_full_match(s.at_date, '[0-9]{8}') AND s.at_date >= '0001'
    AND try_strptime(s.at_date, '%Y%m%d') IS NOT NULL
