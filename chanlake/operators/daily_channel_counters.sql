WITH observed AS (
  SELECT channel_id, epoch_us(harvested_at) AS micros,
         max(channel_views)::HUGEINT AS views, max(subscription_count)::HUGEINT AS subscribers
  FROM lake_channels GROUP BY ALL
), days AS (
  SELECT channel_id, unnest(generate_series(
           (min(micros) + 86399999999) // 86400000000, max(micros) // 86400000000)) AS day_no
  FROM observed GROUP BY channel_id
), around AS (
  SELECT d.channel_id, d.day_no, d.day_no::HUGEINT * 86400000000 AS midnight,
         max_by(o, o.micros) FILTER (WHERE o.micros <= d.day_no * 86400000000) AS a,
         min_by(o, o.micros) FILTER (WHERE o.micros >= d.day_no * 86400000000) AS b
  FROM days d JOIN observed o USING (channel_id) GROUP BY d.channel_id, d.day_no
), exact AS (
  SELECT channel_id, day_no, a, b, greatest(b.micros - a.micros, 1)::HUGEINT AS span,
         (b.views - a.views) * (midnight - a.micros) AS v, (b.subscribers - a.subscribers) * (midnight - a.micros) AS s
  FROM around
), counters AS (
  SELECT channel_id, DATE '1970-01-01' + day_no::INT AS day,
         (a.views + (v - ((v % span) + span) % span) // span)::BIGINT AS views,
         (a.subscribers + (s - ((s % span) + span) % span) // span)::BIGINT AS subscribers
  FROM exact
)
SELECT channel_id, day, views, subscribers,
       views - lag(views) OVER (PARTITION BY channel_id ORDER BY day) AS views_gained
FROM counters
