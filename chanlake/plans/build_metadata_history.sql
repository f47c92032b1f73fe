WITH times AS (
  SELECT harvest_id, min(harvested_at) AS harvest_time FROM lake_channels GROUP BY harvest_id
), channels AS (
  SELECT channel_id AS id, harvest_id, harvest_time, channel_name AS c1, channel_description AS c2,
         channel_status AS c3, playlist_id AS c4, playlist_name AS c5
  FROM lake_channels JOIN times USING (harvest_id)
  QUALIFY row_number() OVER (PARTITION BY id, harvest_id ORDER BY c1 DESC NULLS LAST, c2 DESC NULLS LAST,
    c3 DESC NULLS LAST, c4 DESC NULLS LAST, c5 DESC NULLS LAST) = 1
), videos AS (
  SELECT video_id AS id, harvest_id, harvest_time, video_name AS c1, video_description AS c2,
         tags AS c3, thumbnail AS c4, caption_status AS c5
  FROM lake_videos JOIN times USING (harvest_id)
  QUALIFY row_number() OVER (PARTITION BY id, harvest_id ORDER BY c1 DESC NULLS LAST, c2 DESC NULLS LAST,
    c3 DESC NULLS LAST, c4 DESC NULLS LAST, c5 DESC NULLS LAST) = 1
), observed AS (
  SELECT 'channels' AS dataset, id, harvest_id, harvest_time, c1, c2, [c3] AS c3, c4, c5,
         ['channel_name', 'channel_description', 'channel_status', 'playlist_id', 'playlist_name'] AS names
  FROM channels
  UNION ALL
  SELECT 'videos', id, harvest_id, harvest_time, c1, c2, c3, c4, c5,
         ['video_name', 'video_description', 'tags', 'thumbnail', 'caption_status']
  FROM videos
), compared AS (
  SELECT *, row_number() OVER w AS n, concat_ws(',',
    CASE WHEN c1 IS DISTINCT FROM lag(c1) OVER w THEN names[1] END,
    CASE WHEN c2 IS DISTINCT FROM lag(c2) OVER w THEN names[2] END,
    CASE WHEN c3 IS DISTINCT FROM lag(c3) OVER w THEN names[3] END,
    CASE WHEN c4 IS DISTINCT FROM lag(c4) OVER w THEN names[4] END,
    CASE WHEN c5 IS DISTINCT FROM lag(c5) OVER w THEN names[5] END) AS differing
  FROM observed WINDOW w AS (PARTITION BY dataset, id ORDER BY harvest_time, harvest_id)
)
SELECT dataset, id AS record_id, (row_number() OVER w)::INT AS version, c1 AS name, harvest_time AS valid_from,
       lead(harvest_time) OVER w AS valid_to, CASE WHEN n > 1 THEN differing END AS changed
FROM compared WHERE n = 1 OR differing <> ''
WINDOW w AS (PARTITION BY dataset, id ORDER BY harvest_time, harvest_id)
