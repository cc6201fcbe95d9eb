-- One row per object-created record of every delivery, envelope unwrapped and key decoded.
WITH b AS (
  SELECT message_id, receive_count,
    CASE WHEN json_type(body, '$.Message') = 'VARCHAR' THEN json_extract_string(body, '$.Message') ELSE body END AS doc
  FROM queue_deliveries WHERE json_valid(body)
),
r AS (
  SELECT message_id, receive_count, unnest(CAST(json_extract(doc, '$.Records') AS JSON[])) AS rec
  FROM b WHERE json_valid(doc) AND json_type(doc, '$.Records') = 'ARRAY'
)
SELECT message_id, receive_count,
  json_extract_string(rec, '$.s3.bucket.name') AS s3_bucket,
  url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) AS s3_key,
  json_extract_string(rec, '$.eventName') AS event_name,
  TRY_CAST(json_extract_string(rec, '$.eventTime') AS TIMESTAMPTZ) AS event_time
FROM r
WHERE json_type(rec, '$.s3.bucket.name') = 'VARCHAR' AND json_extract_string(rec, '$.s3.bucket.name') <> ''
  AND json_type(rec, '$.s3.object.key') = 'VARCHAR' AND json_extract_string(rec, '$.s3.object.key') <> ''
