WITH audiences AS (
    SELECT DISTINCT channel_id, comment_author FROM lake_comments WHERE comment_author IS NOT NULL
), sizes AS (
    SELECT channel_id, count(*) AS audience FROM audiences GROUP BY channel_id
), pairs AS (
    SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared
    FROM audiences a JOIN audiences b ON a.comment_author = b.comment_author AND a.channel_id < b.channel_id
    GROUP BY a.channel_id, b.channel_id
)
SELECT channel_a, channel_b, x.audience AS audience_a, y.audience AS audience_b, shared,
       shared / (x.audience + y.audience - shared) AS overlap
FROM pairs
JOIN sizes x ON x.channel_id = channel_a
JOIN sizes y ON y.channel_id = channel_b
WHERE 20 * shared >= x.audience + y.audience - shared
