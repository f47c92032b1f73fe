-- Chain videos published in 2022.
SELECT c.channel_name, v.video_name
FROM wh_videos v
JOIN wh_playlists p ON v.playlist_id = p.playlist_id
JOIN wh_channels c ON p.channel_id = c.channel_id
WHERE EXTRACT(YEAR FROM v.published_date) = 2022
