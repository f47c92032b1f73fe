-- Batch values too long for their declared column.
WITH pl AS (
  SELECT harvest_id,
         CASE WHEN playlist_id = 'No Playlist Found' THEN 'No Playlist Found:' || channel_id ELSE playlist_id END AS playlist_id,
         channel_id, playlist_name
  FROM lake_channels
), vi AS (
  SELECT v.harvest_id, v.channel_id, v.video_id, p.playlist_id, v.video_name, v.video_description, v.published_date,
         v.view_count, v.like_count, v.dislike_count, v.favorite_count, v.comment_count, v.duration_secs,
         v.thumbnail, v.caption_status
  FROM lake_videos v LEFT JOIN pl p ON v.harvest_id = p.harvest_id AND v.channel_id = p.channel_id
), batch AS (
  SELECT harvest_id, 'channels' AS table_name, channel_id AS row_key, channel_id FROM lake_channels
  UNION ALL SELECT harvest_id, 'playlists', playlist_id, channel_id FROM pl
  UNION ALL SELECT harvest_id, 'videos', video_id, channel_id FROM vi
  UNION ALL SELECT harvest_id, 'comments', comment_id, channel_id FROM lake_comments
), stored AS (
  SELECT 'channels' AS t, channel_id AS k FROM wh_channels
  UNION ALL SELECT 'playlists', playlist_id FROM wh_playlists
  UNION ALL SELECT 'videos', video_id FROM wh_videos
  UNION ALL SELECT 'comments', comment_id FROM wh_comments
), counts AS (
  SELECT harvest_id, table_name, row_key, COUNT(*) AS n FROM batch WHERE row_key IS NOT NULL GROUP BY ALL
), pk AS (
  SELECT harvest_id, table_name, row_key, channel_id, 'null_key' AS rule FROM batch WHERE row_key IS NULL
  UNION
  SELECT b.harvest_id, b.table_name, b.row_key, b.channel_id, 'repeated_in_batch'
  FROM batch b JOIN counts c ON b.harvest_id = c.harvest_id AND b.table_name = c.table_name AND b.row_key = c.row_key
  WHERE c.n >= 2
  UNION
  SELECT b.harvest_id, b.table_name, b.row_key, b.channel_id, 'already_stored'
  FROM batch b WHERE EXISTS (SELECT 1 FROM stored s WHERE s.t = b.table_name AND s.k = b.row_key)
), children AS (
  SELECT harvest_id, 'playlists' AS table_name, playlist_id AS row_key, channel_id, 'channels' AS parent_table, channel_id AS parent FROM pl
  UNION ALL SELECT harvest_id, 'videos', video_id, channel_id, 'playlists', playlist_id FROM vi
  UNION ALL SELECT harvest_id, 'comments', comment_id, channel_id, 'videos', video_id FROM lake_comments
), fk AS (
  SELECT DISTINCT ch.harvest_id, ch.table_name, ch.row_key, ch.channel_id, 'missing_parent' AS rule
  FROM children ch
  WHERE ch.parent IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM batch b WHERE b.harvest_id = ch.harvest_id AND b.table_name = ch.parent_table AND b.row_key = ch.parent)
    AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.t = ch.parent_table AND s.k = ch.parent)
), lim AS (
  SELECT harvest_id, 'channels' AS table_name, channel_id AS row_key, channel_id, 'channel_id_too_long' AS rule FROM lake_channels WHERE length(channel_id) > 255
  UNION
  SELECT harvest_id, 'channels' AS table_name, channel_id AS row_key, channel_id, 'channel_name_too_long' AS rule FROM lake_channels WHERE length(channel_name) > 255
  UNION
  SELECT harvest_id, 'channels' AS table_name, channel_id AS row_key, channel_id, 'channel_status_too_long' AS rule FROM lake_channels WHERE length(channel_status) > 255
  UNION
  SELECT harvest_id, 'channels', channel_id, channel_id, 'channel_description_too_long' FROM lake_channels WHERE strlen(channel_description) > 65535
  UNION
  SELECT harvest_id, 'playlists' AS table_name, playlist_id AS row_key, channel_id, 'playlist_id_too_long' AS rule FROM pl WHERE length(playlist_id) > 255
  UNION
  SELECT harvest_id, 'playlists' AS table_name, playlist_id AS row_key, channel_id, 'channel_id_too_long' AS rule FROM pl WHERE length(channel_id) > 255
  UNION
  SELECT harvest_id, 'playlists' AS table_name, playlist_id AS row_key, channel_id, 'playlist_name_too_long' AS rule FROM pl WHERE length(playlist_name) > 255
  UNION
  SELECT harvest_id, 'videos' AS table_name, video_id AS row_key, channel_id, 'video_id_too_long' AS rule FROM vi WHERE length(video_id) > 255
  UNION
  SELECT harvest_id, 'videos' AS table_name, video_id AS row_key, channel_id, 'playlist_id_too_long' AS rule FROM vi WHERE length(playlist_id) > 255
  UNION
  SELECT harvest_id, 'videos' AS table_name, video_id AS row_key, channel_id, 'video_name_too_long' AS rule FROM vi WHERE length(video_name) > 255
  UNION
  SELECT harvest_id, 'videos' AS table_name, video_id AS row_key, channel_id, 'thumbnail_too_long' AS rule FROM vi WHERE length(thumbnail) > 255
  UNION
  SELECT harvest_id, 'videos' AS table_name, video_id AS row_key, channel_id, 'caption_status_too_long' AS rule FROM vi WHERE length(caption_status) > 255
  UNION
  SELECT harvest_id, 'videos', video_id, channel_id, 'video_description_too_long' FROM vi WHERE strlen(video_description) > 65535
  UNION
  SELECT harvest_id, 'comments' AS table_name, comment_id AS row_key, channel_id, 'comment_id_too_long' AS rule FROM lake_comments WHERE length(comment_id) > 255
  UNION
  SELECT harvest_id, 'comments' AS table_name, comment_id AS row_key, channel_id, 'video_id_too_long' AS rule FROM lake_comments WHERE length(video_id) > 255
  UNION
  SELECT harvest_id, 'comments' AS table_name, comment_id AS row_key, channel_id, 'comment_author_too_long' AS rule FROM lake_comments WHERE length(comment_author) > 255
  UNION
  SELECT harvest_id, 'comments', comment_id, channel_id, 'comment_text_too_long' FROM lake_comments WHERE strlen(comment_text) > 65535
)
SELECT * FROM lim
