-- Publish times of video responses and of every comment thread, as zoneless timestamps or errors.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn
    FROM api_responses WHERE resource IN ('videos', 'commentThreads')
  ) WHERE rn = 1
), valid AS (
  SELECT harvest_id, resource, request_id, page_no, CAST(body AS JSON) AS doc FROM latest WHERE json_valid(body)
), counted AS (
  SELECT * FROM valid WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY'
), raw AS (
  SELECT harvest_id, resource, request_id, page_no, 1 AS item_pos,
         json_extract_string(doc, '$.items[0].snippet.publishedAt') AS raw
  FROM counted WHERE resource = 'videos' AND json_array_length(doc, '$.items') > 0
  UNION ALL
  SELECT harvest_id, resource, request_id, page_no, i + 1,
         json_extract_string(doc, '$.items[' || i || '].snippet.topLevelComment.snippet.publishedAt')
  FROM (SELECT *, UNNEST(range(CAST(json_array_length(doc, '$.items') AS BIGINT))) AS i FROM counted WHERE resource = 'commentThreads')
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN TRY_STRPTIME(raw, '%Y-%m-%dT%H:%M:%SZ') END AS value
  FROM raw
)
SELECT harvest_id, resource, request_id, page_no, CAST(item_pos AS INTEGER) AS item_pos, raw, value,
       CASE WHEN raw IS NULL THEN 'publishedAt missing' WHEN value IS NULL THEN 'publishedAt malformed' END AS error
FROM parsed
