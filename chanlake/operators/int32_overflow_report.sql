-- Stored counters outside the 32-bit range.
WITH cells AS (
  SELECT 'channels' AS table_name, channel_id AS row_key, 'subscription_count' AS column_name, subscription_count AS value FROM wh_channels
  UNION ALL SELECT 'channels', channel_id, 'channel_views', channel_views FROM wh_channels
  UNION ALL SELECT 'videos', video_id, 'view_count', view_count FROM wh_videos
  UNION ALL SELECT 'videos', video_id, 'like_count', like_count FROM wh_videos
  UNION ALL SELECT 'videos', video_id, 'dislike_count', dislike_count FROM wh_videos
  UNION ALL SELECT 'videos', video_id, 'favorite_count', favorite_count FROM wh_videos
  UNION ALL SELECT 'videos', video_id, 'comment_count', comment_count FROM wh_videos
  UNION ALL SELECT 'videos', video_id, 'duration_secs', duration_secs FROM wh_videos
)
SELECT table_name, row_key, column_name, value
FROM cells
WHERE value < -2147483648 OR value > 2147483647
