-- NULL or repeated keys, missing parents and overlong values of the stored warehouse.
  SELECT 'channels' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule FROM wh_channels WHERE channel_id IS NULL
  UNION
  SELECT 'channels', channel_id, 'repeated_key' FROM wh_channels WHERE channel_id IS NOT NULL GROUP BY channel_id HAVING COUNT(*) >= 2
  UNION
  SELECT 'channels', channel_id, 'channel_id_too_long' FROM wh_channels WHERE length(channel_id) > 255
  UNION
  SELECT 'channels', channel_id, 'channel_name_too_long' FROM wh_channels WHERE length(channel_name) > 255
  UNION
  SELECT 'channels', channel_id, 'channel_status_too_long' FROM wh_channels WHERE length(channel_status) > 255
  UNION
  SELECT 'channels', channel_id, 'channel_description_too_long' FROM wh_channels WHERE strlen(channel_description) > 65535
  UNION
  SELECT 'playlists' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule FROM wh_playlists WHERE playlist_id IS NULL
  UNION
  SELECT 'playlists', playlist_id, 'repeated_key' FROM wh_playlists WHERE playlist_id IS NOT NULL GROUP BY playlist_id HAVING COUNT(*) >= 2
  UNION
  SELECT 'playlists', playlist_id, 'playlist_id_too_long' FROM wh_playlists WHERE length(playlist_id) > 255
  UNION
  SELECT 'playlists', playlist_id, 'channel_id_too_long' FROM wh_playlists WHERE length(channel_id) > 255
  UNION
  SELECT 'playlists', playlist_id, 'playlist_name_too_long' FROM wh_playlists WHERE length(playlist_name) > 255
  UNION
  SELECT 'videos' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule FROM wh_videos WHERE video_id IS NULL
  UNION
  SELECT 'videos', video_id, 'repeated_key' FROM wh_videos WHERE video_id IS NOT NULL GROUP BY video_id HAVING COUNT(*) >= 2
  UNION
  SELECT 'videos', video_id, 'video_id_too_long' FROM wh_videos WHERE length(video_id) > 255
  UNION
  SELECT 'videos', video_id, 'playlist_id_too_long' FROM wh_videos WHERE length(playlist_id) > 255
  UNION
  SELECT 'videos', video_id, 'video_name_too_long' FROM wh_videos WHERE length(video_name) > 255
  UNION
  SELECT 'videos', video_id, 'thumbnail_too_long' FROM wh_videos WHERE length(thumbnail) > 255
  UNION
  SELECT 'videos', video_id, 'caption_status_too_long' FROM wh_videos WHERE length(caption_status) > 255
  UNION
  SELECT 'videos', video_id, 'video_description_too_long' FROM wh_videos WHERE strlen(video_description) > 65535
  UNION
  SELECT 'comments' AS table_name, CAST(NULL AS VARCHAR) AS row_key, 'null_key' AS rule FROM wh_comments WHERE comment_id IS NULL
  UNION
  SELECT 'comments', comment_id, 'repeated_key' FROM wh_comments WHERE comment_id IS NOT NULL GROUP BY comment_id HAVING COUNT(*) >= 2
  UNION
  SELECT 'comments', comment_id, 'comment_id_too_long' FROM wh_comments WHERE length(comment_id) > 255
  UNION
  SELECT 'comments', comment_id, 'video_id_too_long' FROM wh_comments WHERE length(video_id) > 255
  UNION
  SELECT 'comments', comment_id, 'comment_author_too_long' FROM wh_comments WHERE length(comment_author) > 255
  UNION
  SELECT 'comments', comment_id, 'comment_text_too_long' FROM wh_comments WHERE strlen(comment_text) > 65535
  UNION
  SELECT 'playlists', playlist_id, 'missing_parent' FROM wh_playlists x WHERE x.channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_channels y WHERE y.channel_id = x.channel_id)
  UNION
  SELECT 'videos', video_id, 'missing_parent' FROM wh_videos x WHERE x.playlist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_playlists y WHERE y.playlist_id = x.playlist_id)
  UNION
  SELECT 'comments', comment_id, 'missing_parent' FROM wh_comments x WHERE x.video_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_videos y WHERE y.video_id = x.video_id)
