-- API calls without a usable response: each channel's two, two for each video its search pages list, and the page at which these fail.
WITH requests AS (
  SELECT DISTINCT harvest_id, channel_id FROM harvest_requests
), latest AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) = 'OBJECT' THEN CAST(body AS JSON) END AS doc
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS copy
    FROM api_responses
  ) WHERE copy = 1
), pages AS (
  SELECT r.harvest_id, r.channel_id, l.page_no, l.doc,
         NULLIF(CASE WHEN json_type(l.doc, '$.nextPageToken') <> 'NULL' THEN json_extract_string(l.doc, '$.nextPageToken') END, '') AS token,
         CASE WHEN json_type(l.doc, '$.items') = 'ARRAY' THEN json_extract_string(l.doc, '$.items[*].id.videoId') END AS ids,
         ROW_NUMBER() OVER w AS n
  FROM requests r JOIN latest l ON l.resource = 'search' AND l.harvest_id = r.harvest_id AND l.request_id = r.channel_id
  WINDOW w AS (PARTITION BY r.harvest_id, r.channel_id ORDER BY l.page_no)
), counted AS (
  SELECT *, SUM(COALESCE(len(ids), 0)) OVER (PARTITION BY harvest_id, channel_id ORDER BY page_no) AS held,
         page_no <> n - 1 OR ids IS NULL OR len(list_filter(ids, lambda x: x IS NULL)) > 0 AS bad
  FROM pages
), ends AS (
  SELECT harvest_id, channel_id, MIN(n) FILTER (WHERE token IS NULL OR held >= 50) AS last_page, MAX(n) AS pages FROM counted GROUP BY ALL
), failed AS (
  SELECT e.harvest_id, e.channel_id,
         COALESCE((SELECT MIN(c.n) - 1 FROM counted c WHERE c.harvest_id = e.harvest_id AND c.channel_id = e.channel_id AND c.bad AND c.n <= COALESCE(e.last_page, c.n)),
                  CASE WHEN e.last_page IS NULL THEN e.pages END) AS page_no
  FROM ends e
  UNION ALL
  SELECT harvest_id, channel_id, 0 FROM requests r WHERE NOT EXISTS (SELECT 1 FROM pages p WHERE p.harvest_id = r.harvest_id AND p.channel_id = r.channel_id)
), listed AS (
  SELECT DISTINCT c.harvest_id, u.id AS video_id
  FROM counted c
  JOIN ends e ON e.harvest_id = c.harvest_id AND e.channel_id = c.channel_id AND c.n <= e.last_page
  JOIN failed f ON f.harvest_id = c.harvest_id AND f.channel_id = c.channel_id AND f.page_no IS NULL,
  LATERAL (SELECT UNNEST(c.ids[1:GREATEST(0, 50 - CAST(c.held - len(c.ids) AS BIGINT))]) AS id) u
), calls AS (
  SELECT harvest_id, resource, channel_id AS request_id, 0 AS page_no, NULL AS page_token FROM requests, (VALUES ('channels'), ('playlists')) t(resource)
  UNION ALL
  SELECT harvest_id, resource, video_id, 0, NULL FROM listed, (VALUES ('videos'), ('commentThreads')) t(resource)
  UNION ALL
  SELECT f.harvest_id, 'search', f.channel_id, f.page_no, c.token
  FROM failed f LEFT JOIN counted c ON c.harvest_id = f.harvest_id AND c.channel_id = f.channel_id AND c.n = f.page_no
  WHERE f.page_no IS NOT NULL
)
SELECT c.harvest_id, c.resource, c.request_id, CAST(c.page_no AS INTEGER) AS page_no, c.page_token, l.copy IS NOT NULL AS landed
FROM calls c
LEFT JOIN latest l ON l.harvest_id = c.harvest_id AND l.resource = c.resource AND l.request_id = c.request_id AND l.page_no = c.page_no
WHERE c.resource = 'search' OR l.doc IS NULL
