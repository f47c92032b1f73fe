-- Each video's counters in the latest harvest that saw it.
WITH times AS (
  SELECT harvest_id, MIN(harvested_at) AS t FROM lake_channels GROUP BY harvest_id
), per_harvest AS (
  SELECT v.video_id, v.harvest_id, t.t, MAX(v.channel_id) AS channel_id, MAX(v.view_count) AS view_count,
         MAX(v.like_count) AS like_count, MAX(v.comment_count) AS comment_count
  FROM lake_videos v JOIN times t ON v.harvest_id = t.harvest_id
  WHERE v.video_id IS NOT NULL
  GROUP BY v.video_id, v.harvest_id, t.t
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY video_id ORDER BY t DESC, harvest_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY video_id) AS harvests
  FROM per_harvest
)
SELECT video_id, channel_id, harvest_id, t AS harvested_at, view_count, like_count, comment_count, harvests
FROM ranked WHERE rn = 1
