-- Each channel's record from its latest harvest, and how many harvests saw it.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY channel_id
           ORDER BY harvested_at DESC NULLS LAST, harvest_id DESC NULLS LAST, channel_views DESC NULLS LAST,
                    subscription_count DESC NULLS LAST, channel_name DESC NULLS LAST) AS rn
  FROM lake_channels
), seen AS (
  SELECT channel_id, COUNT(DISTINCT harvest_id) AS harvests FROM lake_channels GROUP BY channel_id
)
SELECT r.channel_id, r.harvest_id, r.harvested_at, r.channel_name, r.subscription_count, r.channel_views, s.harvests
FROM ranked r JOIN seen s ON r.channel_id = s.channel_id
WHERE r.rn = 1
