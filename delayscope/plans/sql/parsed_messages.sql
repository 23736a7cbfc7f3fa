-- Every landed message row with its typed fields and the first broken rule (null when valid).
SELECT msg_id, msg_value,
  CASE WHEN j IS NULL THEN 'malformed_json'
       WHEN ts IS NULL THEN 'bad_ts'
       WHEN route_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_route'
       WHEN delay_type NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') OR delay_type IS NULL
            OR delay_min IS NULL OR isnan(delay_min) OR isinf(delay_min) THEN 'bad_delay'
  END AS reason,
  ts, route, station, delay_min, weather, event, injected, produced_at_ms
FROM (
  SELECT msg_id, msg_value, j,
    CASE WHEN json_type(j, '$.ts') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.ts'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_cast(json_extract_string(j, '$.ts') AS TIMESTAMP) END AS ts,
    json_type(j, '$.route') AS route_type,
    CASE WHEN json_type(j, '$.route') = 'VARCHAR' THEN json_extract_string(j, '$.route') END AS route,
    json_extract_string(j, '$.station') AS station,
    json_type(j, '$.delay_min') AS delay_type,
    try_cast(json_extract(j, '$.delay_min') AS DOUBLE) AS delay_min,
    coalesce(json_extract_string(j, '$.weather'), 'unknown') AS weather,
    json_extract_string(j, '$.event') AS event,
    coalesce(try_cast(json_extract(j, '$.injected') AS BOOLEAN), false) AS injected,
    try_cast(json_extract(j, '$.produced_at_ms') AS DOUBLE) AS produced_at_ms
  FROM (
    SELECT msg_id, msg_value,
      CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END AS j
    FROM delay_messages
  )
)
