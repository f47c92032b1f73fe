-- Warehouse video rows, each with its channel's playlist of the same harvest.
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
)
SELECT * FROM vi
