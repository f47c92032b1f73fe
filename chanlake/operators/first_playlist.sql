-- Each requested channel's first playlist in its counted page-0 response, the placeholder, or an error.
WITH requests AS (
  SELECT DISTINCT harvest_id, channel_id FROM harvest_requests
), latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn
    FROM api_responses WHERE resource = 'playlists' AND page_no = 0
  ) WHERE rn = 1
), valid AS (
  SELECT harvest_id, request_id, CAST(body AS JSON) AS doc FROM latest WHERE json_valid(body)
), objects AS (
  SELECT * FROM valid WHERE json_type(doc) = 'OBJECT'
), pages AS (
  SELECT harvest_id, request_id,
         COALESCE(json_type(doc, '$.items') = 'ARRAY' AND json_array_length(doc, '$.items') > 0, false) AS has_item,
         json_extract_string(doc, '$.items[0].id') AS pid,
         json_extract_string(doc, '$.items[0].snippet.title') AS title
  FROM objects
), joined AS (
  SELECT r.harvest_id, r.channel_id, p.has_item, p.pid, p.title,
         EXISTS (SELECT 1 FROM latest l WHERE l.harvest_id = r.harvest_id AND l.request_id = r.channel_id) AS landed,
         p.request_id IS NOT NULL AS readable
  FROM requests r LEFT JOIN pages p ON p.harvest_id = r.harvest_id AND p.request_id = r.channel_id
), judged AS (
  SELECT *, CASE WHEN NOT landed THEN 'playlists response missing'
                 WHEN NOT readable THEN 'playlists response malformed'
                 WHEN has_item AND pid IS NULL THEN 'playlist id missing'
                 WHEN has_item AND title IS NULL THEN 'playlist title missing' END AS error
  FROM joined
)
SELECT harvest_id, channel_id,
       CASE WHEN error IS NULL THEN CASE WHEN has_item THEN pid ELSE 'No Playlist Found' END END AS playlist_id,
       CASE WHEN error IS NULL THEN CASE WHEN has_item THEN title ELSE '' END END AS playlist_name,
       error
FROM judged
