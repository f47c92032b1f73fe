-- Rows and distinct videos per lake dataset and harvest.
SELECT 'channels' AS dataset, harvest_id, COUNT(*) AS row_count, CAST(NULL AS BIGINT) AS videos FROM lake_channels GROUP BY harvest_id
UNION ALL
SELECT 'videos', harvest_id, COUNT(*), COUNT(DISTINCT video_id) FROM lake_videos GROUP BY harvest_id
UNION ALL
SELECT 'comments', harvest_id, COUNT(*), COUNT(DISTINCT video_id) FROM lake_comments GROUP BY harvest_id
