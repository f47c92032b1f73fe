-- Views and likes of each video in its first and latest harvest.
WITH times AS (
  SELECT harvest_id, MIN(harvested_at) AS t FROM lake_channels GROUP BY harvest_id
), per_harvest AS (
  SELECT v.video_id, v.harvest_id, t.t, MAX(v.view_count) AS views, MAX(v.like_count) AS likes
  FROM lake_videos v JOIN times t ON v.harvest_id = t.harvest_id
  WHERE v.video_id IS NOT NULL
  GROUP BY v.video_id, v.harvest_id, t.t
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY video_id ORDER BY t ASC, harvest_id ASC) AS first_rn,
            ROW_NUMBER() OVER (PARTITION BY video_id ORDER BY t DESC, harvest_id DESC) AS last_rn
  FROM per_harvest
)
SELECT f.video_id, f.harvest_id AS first_harvest_id, l.harvest_id AS last_harvest_id,
       f.views AS views_first, l.views AS views_last, l.views - f.views AS views_gained,
       f.likes AS likes_first, l.likes AS likes_last
FROM ranked f JOIN ranked l ON f.video_id = l.video_id
WHERE f.first_rn = 1 AND l.last_rn = 1
