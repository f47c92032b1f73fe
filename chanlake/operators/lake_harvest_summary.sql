-- Per harvest: time, channels, rows per dataset, and exact copies of earlier rows.
WITH ids AS (
  SELECT harvest_id FROM lake_channels UNION SELECT harvest_id FROM lake_videos UNION SELECT harvest_id FROM lake_comments
), ch AS (
  SELECT harvest_id, MIN(harvested_at) AS harvested_at, COUNT(DISTINCT channel_id) AS channels, COUNT(*) AS channel_rows
  FROM lake_channels GROUP BY harvest_id
), vi AS (
  SELECT harvest_id, COUNT(*) AS video_rows FROM lake_videos GROUP BY harvest_id
), co AS (
  SELECT harvest_id, COUNT(*) AS comment_rows FROM lake_comments GROUP BY harvest_id
), copies AS (
  SELECT harvest_id, COUNT(*) - COUNT(DISTINCT lake_channels) AS extra FROM lake_channels GROUP BY harvest_id
  UNION ALL SELECT harvest_id, COUNT(*) - COUNT(DISTINCT lake_videos) FROM lake_videos GROUP BY harvest_id
  UNION ALL SELECT harvest_id, COUNT(*) - COUNT(DISTINCT lake_comments) FROM lake_comments GROUP BY harvest_id
)
SELECT ids.harvest_id, ch.harvested_at, COALESCE(ch.channels, 0) AS channels,
       COALESCE(ch.channel_rows, 0) AS channel_rows, COALESCE(vi.video_rows, 0) AS video_rows,
       COALESCE(co.comment_rows, 0) AS comment_rows,
       COALESCE((SELECT SUM(extra) FROM copies WHERE copies.harvest_id IS NOT DISTINCT FROM ids.harvest_id), 0)
         AS repeated_rows
FROM ids
LEFT JOIN ch ON ids.harvest_id IS NOT DISTINCT FROM ch.harvest_id
LEFT JOIN vi ON ids.harvest_id IS NOT DISTINCT FROM vi.harvest_id
LEFT JOIN co ON ids.harvest_id IS NOT DISTINCT FROM co.harvest_id
