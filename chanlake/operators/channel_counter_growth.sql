-- Subscribers and views of each channel at its first and latest harvest time.
WITH bounds AS (
  SELECT channel_id, MIN(harvested_at) AS f, MAX(harvested_at) AS l FROM lake_channels GROUP BY channel_id
), firsts AS (
  SELECT c.channel_id, MAX(c.subscription_count) AS subs, MAX(c.channel_views) AS views
  FROM lake_channels c JOIN bounds b ON c.channel_id = b.channel_id AND c.harvested_at = b.f
  GROUP BY c.channel_id
), lasts AS (
  SELECT c.channel_id, MAX(c.subscription_count) AS subs, MAX(c.channel_views) AS views
  FROM lake_channels c JOIN bounds b ON c.channel_id = b.channel_id AND c.harvested_at = b.l
  GROUP BY c.channel_id
)
SELECT b.channel_id, b.f AS first_harvested_at, b.l AS last_harvested_at,
       f.subs AS subs_first, l.subs AS subs_last, l.subs - f.subs AS subs_gained,
       f.views AS views_first, l.views AS views_last, l.views - f.views AS views_gained
FROM bounds b JOIN firsts f ON b.channel_id = f.channel_id JOIN lasts l ON b.channel_id = l.channel_id
