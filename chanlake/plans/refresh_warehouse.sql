-- Each channel's latest harvest against the stored warehouse: accepted or refused, rows replaced and inserted, views of its videos.
WITH latest AS (
  SELECT * FROM (
    SELECT channel_id, harvest_id, ROW_NUMBER() OVER (PARTITION BY channel_id ORDER BY harvested_at DESC, harvest_id DESC) AS pick FROM lake_channels
  ) WHERE pick = 1
), current_channels AS (
  SELECT c.*, c.channel_id AS owner FROM lake_channels c JOIN latest l ON l.channel_id = c.channel_id AND l.harvest_id = c.harvest_id
), current_playlists AS (
  SELECT owner, channel_id, playlist_name,
         CASE WHEN playlist_id = 'No Playlist Found' THEN 'No Playlist Found:' || channel_id ELSE playlist_id END AS playlist_id
  FROM current_channels
), current_videos AS (
  SELECT v.*, p.playlist_id, v.channel_id AS owner
  FROM lake_videos v JOIN latest l ON l.channel_id = v.channel_id AND l.harvest_id = v.harvest_id
  LEFT JOIN current_playlists p ON p.channel_id = v.channel_id
), current_comments AS (
  SELECT c.*, c.channel_id AS owner FROM lake_comments c JOIN latest l ON l.channel_id = c.channel_id AND l.harvest_id = c.harvest_id
), ch AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY owner, channel_id ORDER BY channel_id DESC NULLS LAST, channel_name DESC NULLS LAST, subscription_count DESC NULLS LAST, channel_views DESC NULLS LAST, channel_description DESC NULLS LAST, channel_status DESC NULLS LAST) AS pick FROM current_channels
  ) WHERE pick = 1
), pl AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY owner, playlist_id ORDER BY playlist_id DESC NULLS LAST, channel_id DESC NULLS LAST, playlist_name DESC NULLS LAST) AS pick FROM current_playlists
  ) WHERE pick = 1
), vi AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY owner, video_id ORDER BY video_id DESC NULLS LAST, playlist_id DESC NULLS LAST, video_name DESC NULLS LAST, video_description DESC NULLS LAST, published_date DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST, dislike_count DESC NULLS LAST, favorite_count DESC NULLS LAST, comment_count DESC NULLS LAST, duration_secs DESC NULLS LAST, thumbnail DESC NULLS LAST, caption_status DESC NULLS LAST) AS pick FROM current_videos
  ) WHERE pick = 1
), co AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY owner, comment_id ORDER BY comment_id DESC NULLS LAST, video_id DESC NULLS LAST, comment_text DESC NULLS LAST, comment_author DESC NULLS LAST, comment_published_date DESC NULLS LAST) AS pick FROM current_comments
  ) WHERE pick = 1
), batch AS (
  SELECT owner, 'channels' AS t, channel_id AS k, NULL AS parent_table, NULL AS parent, COALESCE(length(channel_id) > 255 OR length(channel_name) > 255 OR length(channel_status) > 255 OR strlen(channel_description) > 65535, false) AS overlong,
         NULL AS views FROM ch
  UNION ALL
  SELECT owner, 'playlists' AS t, playlist_id AS k, 'channels' AS parent_table, channel_id AS parent, COALESCE(length(playlist_id) > 255 OR length(channel_id) > 255 OR length(playlist_name) > 255, false) AS overlong,
         NULL AS views FROM pl
  UNION ALL
  SELECT owner, 'videos' AS t, video_id AS k, 'playlists' AS parent_table, playlist_id AS parent, COALESCE(length(video_id) > 255 OR length(playlist_id) > 255 OR length(video_name) > 255 OR length(thumbnail) > 255 OR length(caption_status) > 255 OR strlen(video_description) > 65535, false) AS overlong,
         view_count AS views FROM vi
  UNION ALL
  SELECT owner, 'comments' AS t, comment_id AS k, 'videos' AS parent_table, video_id AS parent, COALESCE(length(comment_id) > 255 OR length(video_id) > 255 OR length(comment_author) > 255 OR strlen(comment_text) > 65535, false) AS overlong,
         NULL AS views FROM co
), stored AS (
  SELECT 'channels' AS t, channel_id AS k FROM wh_channels
  UNION ALL SELECT 'playlists' AS t, playlist_id AS k FROM wh_playlists
  UNION ALL SELECT 'videos' AS t, video_id AS k FROM wh_videos
  UNION ALL SELECT 'comments' AS t, comment_id AS k FROM wh_comments
), refused AS (
  SELECT DISTINCT owner FROM batch b
  WHERE k IS NULL OR overlong
     OR EXISTS (SELECT 1 FROM batch o WHERE o.t = b.t AND o.k = b.k AND o.owner <> b.owner)
     OR (parent IS NOT NULL AND NOT EXISTS (SELECT 1 FROM batch o WHERE o.t = b.parent_table AND o.k = b.parent)
                            AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.t = b.parent_table AND s.k = b.parent))
), counted AS (
  SELECT b.owner, COUNT(s.k) AS replaced, COUNT(*) - COUNT(s.k) AS inserted, SUM(b.views) AS video_views
  FROM batch b LEFT JOIN (SELECT DISTINCT t, k FROM stored) s ON s.t = b.t AND s.k = b.k
  WHERE b.owner NOT IN (SELECT owner FROM refused) GROUP BY b.owner
)
SELECT l.channel_id, l.harvest_id, c.owner IS NOT NULL AS accepted, COALESCE(c.replaced, 0) AS replaced, COALESCE(c.inserted, 0) AS inserted,
       CAST(COALESCE(c.video_views, 0) AS DECIMAL(38, 0)) AS video_views
FROM latest l LEFT JOIN counted c ON c.owner = l.channel_id
