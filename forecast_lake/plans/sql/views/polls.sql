SELECT run_id, fetched_at, root_url, try_cast(body AS JSON) AS document,
    coalesce(json_type(document) = 'ARRAY', false) AS readable
FROM manifests
