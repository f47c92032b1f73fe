-- Chain videos per channel name.
SELECT c.channel_name, COUNT(v.video_id) AS video_count
FROM wh_videos v
JOIN wh_playlists p ON v.playlist_id = p.playlist_id
JOIN wh_channels c ON p.channel_id = c.channel_id
GROUP BY c.channel_name
