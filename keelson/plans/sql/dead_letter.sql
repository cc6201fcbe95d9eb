-- done, retry or dead per notified object.
WITH b AS (
  SELECT row_number() OVER () AS delivery, receive_count, received_at, outcome, error_message,
    CASE WHEN json_type(body, '$.Message') = 'VARCHAR' THEN json_extract_string(body, '$.Message') ELSE body END AS doc
  FROM queue_deliveries WHERE json_valid(body)
),
r AS (
  SELECT delivery, receive_count, received_at, outcome, error_message, unnest(CAST(json_extract(doc, '$.Records') AS JSON[])) AS rec
  FROM b WHERE json_valid(doc) AND json_type(doc, '$.Records') = 'ARRAY'
),
ev AS (
  SELECT DISTINCT delivery, receive_count, received_at, outcome, error_message,
    json_extract_string(rec, '$.s3.bucket.name') AS s3_bucket,
    url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) AS s3_key
  FROM r
  WHERE json_type(rec, '$.s3.bucket.name') = 'VARCHAR' AND json_extract_string(rec, '$.s3.bucket.name') <> ''
    AND json_type(rec, '$.s3.object.key') = 'VARCHAR' AND json_extract_string(rec, '$.s3.object.key') <> ''
),
agg AS (
  SELECT s3_bucket, s3_key, count(*) FILTER (WHERE outcome = 'failed') AS failures, coalesce(bool_or(outcome = 'ok'), false) AS ok,
    arg_max(error_message, (received_at, receive_count)) FILTER (WHERE error_message IS NOT NULL) AS err
  FROM ev GROUP BY s3_bucket, s3_key
)
SELECT s3_bucket, s3_key, failures,
  CASE WHEN ok THEN 'done' WHEN failures >= 5 THEN 'dead' ELSE 'retry' END AS state,
  CASE WHEN NOT ok AND failures >= 5 THEN err END AS last_error
FROM agg
