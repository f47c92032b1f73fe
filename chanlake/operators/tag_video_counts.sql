-- Distinct videos carrying each tag.
SELECT tag, COUNT(DISTINCT video_id) AS videos
FROM (SELECT video_id, UNNEST(tags) AS tag FROM lake_videos)
WHERE tag IS NOT NULL AND video_id IS NOT NULL
GROUP BY tag
