-- Every chain video with its channel's name.
SELECT v.video_name, c.channel_name
FROM wh_videos v
JOIN wh_playlists p ON v.playlist_id = p.playlist_id
JOIN wh_channels c ON p.channel_id = c.channel_id
