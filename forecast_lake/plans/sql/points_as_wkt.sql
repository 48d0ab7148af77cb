SELECT point_id,
    format('POINT ({} {})',
        rtrim(rtrim(lon::TEXT::DECIMAL(38, 10)::TEXT, '0'), '.'),
        rtrim(rtrim(lat::TEXT::DECIMAL(38, 10)::TEXT, '0'), '.')) AS wkt
FROM (SELECT DISTINCT point_id, lon, lat FROM shard_points)
