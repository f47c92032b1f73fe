-- Counted copy per response key (latest fetch, then greatest body) and its body's shape.
WITH ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn,
         COUNT(*) OVER (PARTITION BY harvest_id, resource, request_id, page_no) AS copies
  FROM api_responses
  WHERE resource IN ('channels', 'playlists', 'search', 'videos', 'commentThreads')
), counted AS (
  SELECT * FROM ranked WHERE rn = 1
), valid AS (
  SELECT * FROM counted WHERE json_valid(body)
), objects AS (
  SELECT harvest_id, resource, request_id, page_no, fetched_at, copies, CAST(body AS JSON) AS doc
  FROM valid WHERE json_type(CAST(body AS JSON)) = 'OBJECT'
), shaped AS (
  SELECT harvest_id, resource, request_id, page_no, fetched_at, copies, false AS malformed,
         CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN CAST(json_array_length(doc, '$.items') AS INTEGER) END AS item_count,
         CASE WHEN json_type(doc, '$.nextPageToken') = 'VARCHAR' THEN json_extract_string(doc, '$.nextPageToken') END AS next_page_token
  FROM objects
)
SELECT * FROM shaped
UNION ALL
SELECT c.harvest_id, c.resource, c.request_id, c.page_no, c.fetched_at, c.copies, true, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR)
FROM counted c
WHERE NOT EXISTS (
  SELECT 1 FROM objects o
  WHERE o.harvest_id = c.harvest_id AND o.resource = c.resource AND o.request_id = c.request_id AND o.page_no = c.page_no
)
