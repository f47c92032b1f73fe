-- One channel record per requested channel from its counted page-0 response, with its first playlist.
WITH requests AS (
  SELECT DISTINCT harvest_id, channel_id FROM harvest_requests
), latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn
    FROM api_responses WHERE resource IN ('channels', 'playlists') AND page_no = 0
  ) WHERE rn = 1
), valid AS (
  SELECT harvest_id, resource, request_id, CAST(body AS JSON) AS doc FROM latest WHERE json_valid(body)
), objects AS (
  SELECT * FROM valid WHERE json_type(doc) = 'OBJECT'
), pages AS (
  SELECT harvest_id, resource, request_id,
         COALESCE(json_type(doc, '$.items') = 'ARRAY' AND json_array_length(doc, '$.items') > 0, false) AS has_item,
         json_extract(doc, '$.items[0]') AS item
  FROM objects
), playlist AS (
  SELECT r.harvest_id, r.channel_id, p.has_item,
         json_extract_string(p.item, '$.id') AS pid, json_extract_string(p.item, '$.snippet.title') AS title,
         EXISTS (SELECT 1 FROM latest l WHERE l.resource = 'playlists' AND l.harvest_id = r.harvest_id AND l.request_id = r.channel_id) AS landed,
         p.request_id IS NOT NULL AS readable
  FROM requests r LEFT JOIN pages p ON p.resource = 'playlists' AND p.harvest_id = r.harvest_id AND p.request_id = r.channel_id
), playlist_judged AS (
  SELECT *, CASE WHEN NOT landed THEN 'playlists response missing'
                 WHEN NOT readable THEN 'playlists response malformed'
                 WHEN has_item AND pid IS NULL THEN 'playlist id missing'
                 WHEN has_item AND title IS NULL THEN 'playlist title missing' END AS perror
  FROM playlist
), channel AS (
  SELECT r.harvest_id, r.channel_id, COALESCE(p.has_item, false) AS has_item,
         json_extract_string(p.item, '$.snippet.title') AS name,
         json_extract_string(p.item, '$.snippet.description') AS description,
         json_extract_string(p.item, '$.statistics.subscriberCount') AS subs,
         json_extract_string(p.item, '$.statistics.viewCount') AS views,
         COALESCE(json_type(p.item, '$.status') = 'OBJECT', false) AS has_status,
         json_extract_string(p.item, '$.status.privacyStatus') AS status,
         EXISTS (SELECT 1 FROM latest l WHERE l.resource = 'channels' AND l.harvest_id = r.harvest_id AND l.request_id = r.channel_id) AS landed,
         p.request_id IS NOT NULL AS readable
  FROM requests r LEFT JOIN pages p ON p.resource = 'channels' AND p.harvest_id = r.harvest_id AND p.request_id = r.channel_id
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(subs, '[0-9]+') THEN TRY_CAST(subs AS BIGINT) END AS subs_n,
         CASE WHEN regexp_full_match(views, '[0-9]+') THEN TRY_CAST(views AS BIGINT) END AS views_n
  FROM channel
), judged AS (
  SELECT t.*, pj.pid, pj.title, pj.has_item AS pl_has_item,
         COALESCE(
           CASE WHEN NOT t.landed THEN 'channels response missing' WHEN NOT t.readable THEN 'channels response malformed' END,
           CASE WHEN t.has_item THEN COALESCE(
             CASE WHEN t.name IS NULL THEN 'title missing' END,
             CASE WHEN t.description IS NULL THEN 'description missing' END,
             CASE WHEN t.subs IS NULL THEN 'subscriberCount missing' WHEN t.subs_n IS NULL THEN 'subscriberCount malformed' END,
             CASE WHEN t.views IS NULL THEN 'viewCount missing' WHEN t.views_n IS NULL THEN 'viewCount malformed' END,
             CASE WHEN t.has_status AND t.status IS NULL THEN 'privacyStatus missing' END) END,
           pj.perror) AS error
  FROM typed t JOIN playlist_judged pj ON pj.harvest_id = t.harvest_id AND pj.channel_id = t.channel_id
)
SELECT harvest_id, channel_id,
       CASE WHEN error IS NULL THEN CASE WHEN has_item THEN name ELSE '' END END AS channel_name,
       CASE WHEN error IS NULL THEN CASE WHEN has_item THEN subs_n ELSE 0 END END AS subscription_count,
       CASE WHEN error IS NULL THEN CASE WHEN has_item THEN views_n ELSE 0 END END AS channel_views,
       CASE WHEN error IS NULL THEN CASE WHEN has_item THEN description ELSE '' END END AS channel_description,
       CASE WHEN error IS NULL THEN CASE WHEN has_item THEN status ELSE '' END END AS channel_status,
       CASE WHEN error IS NULL THEN CASE WHEN pl_has_item THEN pid ELSE 'No Playlist Found' END END AS playlist_id,
       CASE WHEN error IS NULL THEN CASE WHEN pl_has_item THEN title ELSE '' END END AS playlist_name,
       error
FROM judged
