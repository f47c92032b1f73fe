-- Every video with its reported comment counter.
SELECT video_name, comment_count
FROM wh_videos
ORDER BY comment_count DESC NULLS LAST
