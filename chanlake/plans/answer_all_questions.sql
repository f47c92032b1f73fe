-- Row counts of the ten questions' results.
SELECT 'video_channel_names' AS question, COUNT(*) AS row_count FROM (
  SELECT v.video_name, c.channel_name
  FROM wh_videos v
  JOIN wh_playlists p ON v.playlist_id = p.playlist_id
  JOIN wh_channels c ON p.channel_id = c.channel_id
) AS q
UNION ALL
SELECT 'video_count_by_channel' AS question, COUNT(*) AS row_count FROM (
  SELECT c.channel_name, COUNT(v.video_id) AS video_count
  FROM wh_videos v
  JOIN wh_playlists p ON v.playlist_id = p.playlist_id
  JOIN wh_channels c ON p.channel_id = c.channel_id
  GROUP BY c.channel_name
) AS q
UNION ALL
SELECT 'top_viewed_videos' AS question, COUNT(*) AS row_count FROM (
  SELECT video_name, view_count
  FROM wh_videos
  ORDER BY view_count DESC NULLS LAST, video_id ASC
  LIMIT 10
) AS q
UNION ALL
SELECT 'comment_count_by_video' AS question, COUNT(*) AS row_count FROM (
  SELECT video_name, comment_count
  FROM wh_videos
  ORDER BY comment_count DESC NULLS LAST
) AS q
UNION ALL
SELECT 'most_liked_per_channel' AS question, COUNT(*) AS row_count FROM (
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
) AS q
UNION ALL
SELECT 'likes_dislikes_by_video' AS question, COUNT(*) AS row_count FROM (
  SELECT video_name, like_count, dislike_count
  FROM wh_videos
  ORDER BY like_count DESC NULLS LAST
) AS q
UNION ALL
SELECT 'views_by_channel' AS question, COUNT(*) AS row_count FROM (
  SELECT channel_name, channel_views FROM wh_channels
) AS q
UNION ALL
SELECT 'videos_published_in_year' AS question, COUNT(*) AS row_count FROM (
  SELECT c.channel_name, v.video_name
  FROM wh_videos v
  JOIN wh_playlists p ON v.playlist_id = p.playlist_id
  JOIN wh_channels c ON p.channel_id = c.channel_id
  WHERE EXTRACT(YEAR FROM v.published_date) = 2022
) AS q
UNION ALL
SELECT 'avg_duration_by_channel' AS question, COUNT(*) AS row_count FROM (
  SELECT c.channel_name,
         CAST(CAST((SUM(v.duration_secs)::HUGEINT * 20000 + COUNT(v.duration_secs))
                   // NULLIF(2 * COUNT(v.duration_secs), 0) AS DECIMAL(18, 0)) * 0.0001 AS DECIMAL(14, 4))
           AS avg_duration_secs
  FROM wh_videos v
  JOIN wh_playlists p ON v.playlist_id = p.playlist_id
  JOIN wh_channels c ON p.channel_id = c.channel_id
  GROUP BY c.channel_name
) AS q
UNION ALL
SELECT 'most_commented_per_channel' AS question, COUNT(*) AS row_count FROM (
  WITH chain AS (
    SELECT c.channel_name, v.video_name, v.comment_count
    FROM wh_videos v
  JOIN wh_playlists p ON v.playlist_id = p.playlist_id
  JOIN wh_channels c ON p.channel_id = c.channel_id
  ), maxima AS (
    SELECT channel_name, MAX(comment_count) AS top FROM chain GROUP BY channel_name
  )
  SELECT chain.channel_name, chain.video_name, chain.comment_count
  FROM chain JOIN maxima ON chain.channel_name = maxima.channel_name AND chain.comment_count = maxima.top
) AS q
