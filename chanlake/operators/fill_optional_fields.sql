-- Tags of video responses (empty list when absent) and status of channel responses.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn
    FROM api_responses WHERE resource IN ('videos', 'channels') AND page_no = 0
  ) WHERE rn = 1
), valid AS (
  SELECT harvest_id, resource, request_id, CAST(body AS JSON) AS doc FROM latest WHERE json_valid(body)
), counted AS (
  SELECT * FROM valid WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY'
), items AS (
  SELECT harvest_id, resource, request_id, json_extract(doc, '$.items[0]') AS item
  FROM counted WHERE json_array_length(doc, '$.items') > 0
)
SELECT harvest_id, resource, request_id,
       CASE WHEN resource = 'videos' THEN
         CASE WHEN json_type(item, '$.snippet.tags') = 'ARRAY' THEN json_extract_string(item, '$.snippet.tags[*]')
              ELSE CAST([] AS VARCHAR[]) END
       END AS tags,
       CASE WHEN resource = 'channels' THEN json_extract_string(item, '$.status.privacyStatus') END AS channel_status,
       CASE WHEN resource = 'channels' AND json_type(item, '$.status') = 'OBJECT'
                 AND json_extract_string(item, '$.status.privacyStatus') IS NULL
            THEN 'privacyStatus missing' END AS error
FROM items
