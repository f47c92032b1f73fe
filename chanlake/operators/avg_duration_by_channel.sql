-- Mean duration per channel name, rounded half up to four places with exact integers.
SELECT c.channel_name,
       CAST(CAST((SUM(v.duration_secs)::HUGEINT * 20000 + COUNT(v.duration_secs))
                 // NULLIF(2 * COUNT(v.duration_secs), 0) AS DECIMAL(18, 0)) * 0.0001 AS DECIMAL(14, 4))
         AS avg_duration_secs
FROM wh_videos v
JOIN wh_playlists p ON v.playlist_id = p.playlist_id
JOIN wh_channels c ON p.channel_id = c.channel_id
GROUP BY c.channel_name
