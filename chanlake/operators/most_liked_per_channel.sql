-- Chain rows tied at their channel name's highest like counter.
WITH chain AS (
  SELECT c.channel_name, v.video_name, v.like_count
  FROM wh_videos v
JOIN wh_playlists p ON v.playlist_id = p.playlist_id
JOIN wh_channels c ON p.channel_id = c.channel_id
), maxima AS (
  SELECT channel_name, MAX(like_count) AS top FROM chain GROUP BY channel_name
)
SELECT chain.channel_name, chain.video_name, chain.like_count
FROM chain JOIN maxima ON chain.channel_name = maxima.channel_name AND chain.like_count = maxima.top
ORDER BY chain.like_count DESC
