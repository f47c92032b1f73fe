-- Every video with its like and dislike counters.
SELECT video_name, like_count, dislike_count
FROM wh_videos
ORDER BY like_count DESC NULLS LAST
