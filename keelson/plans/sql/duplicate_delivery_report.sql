-- Per day: deliveries, messages, redeliveries and repeated object events.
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
),
first_seen AS (SELECT message_id, min(received_at) AS fr FROM queue_deliveries GROUP BY message_id),
pairs AS (SELECT DISTINCT e.message_id, e.s3_bucket, e.s3_key, f.fr FROM ev e JOIN first_seen f USING (message_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY s3_bucket, s3_key ORDER BY fr, message_id) AS rn FROM pairs),
rep AS (SELECT CAST(fr AS DATE) AS day, count(*) AS n FROM ranked WHERE rn > 1 GROUP BY ALL),
daily AS (
  SELECT CAST(received_at AS DATE) AS day, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
    count(*) FILTER (WHERE receive_count > 1) AS redeliveries
  FROM queue_deliveries GROUP BY ALL
)
SELECT d.day, d.deliveries, d.messages, d.redeliveries, coalesce(r.n, 0) AS repeated_object_events FROM daily d LEFT JOIN rep r USING (day)
