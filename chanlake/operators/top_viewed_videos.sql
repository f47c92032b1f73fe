-- The ten most viewed videos, ties by ascending video id.
SELECT video_name, view_count
FROM wh_videos
ORDER BY view_count DESC NULLS LAST, video_id ASC
LIMIT 10
