-- First arrival per object with message and delivery counts.
WITH b AS (
  SELECT message_id, receive_count, received_at, outcome, error_message,
    CASE WHEN json_type(body, '$.Message') = 'VARCHAR' THEN json_extract_string(body, '$.Message') ELSE body END AS doc
  FROM queue_deliveries WHERE json_valid(body)
),
r AS (
  SELECT message_id, receive_count, received_at, outcome, error_message, unnest(CAST(json_extract(doc, '$.Records') AS JSON[])) AS rec
  FROM b WHERE json_valid(doc) AND json_type(doc, '$.Records') = 'ARRAY'
),
ev AS (
  SELECT message_id, receive_count, received_at, outcome, error_message,
    json_extract_string(rec, '$.s3.bucket.name') AS s3_bucket,
    url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) AS s3_key,
    TRY_CAST(json_extract_string(rec, '$.eventTime') AS TIMESTAMPTZ) AS event_time
  FROM r
  WHERE json_type(rec, '$.s3.bucket.name') = 'VARCHAR' AND json_extract_string(rec, '$.s3.bucket.name') <> ''
    AND json_type(rec, '$.s3.object.key') = 'VARCHAR' AND json_extract_string(rec, '$.s3.object.key') <> ''
)
SELECT s3_bucket, s3_key,
  arg_min(message_id, (event_time IS NULL, event_time, received_at, message_id)) AS first_message_id,
  arg_min(event_time, (event_time IS NULL, event_time, received_at, message_id)) AS first_event_time,
  count(DISTINCT message_id) AS messages, count(DISTINCT message_id) - 1 AS duplicate_messages, count(*) AS deliveries
FROM ev GROUP BY s3_bucket, s3_key
