-- Counters of each counted page-0 video response as 64-bit integers, or the first error.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn
    FROM api_responses WHERE resource = 'videos' AND page_no = 0
  ) WHERE rn = 1
), valid AS (
  SELECT harvest_id, request_id, CAST(body AS JSON) AS doc FROM latest WHERE json_valid(body)
), counted AS (
  SELECT * FROM valid WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY'
), raw AS (
  SELECT harvest_id, request_id AS video_id,
         json_extract_string(doc, '$.items[0].statistics.viewCount') AS v,
         json_extract_string(doc, '$.items[0].statistics.likeCount') AS l,
         json_extract_string(doc, '$.items[0].statistics.dislikeCount') AS d,
         json_extract_string(doc, '$.items[0].statistics.favoriteCount') AS f,
         json_extract_string(doc, '$.items[0].statistics.commentCount') AS c
  FROM counted WHERE json_array_length(doc, '$.items') > 0
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(v, '[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS vn,
         CASE WHEN regexp_full_match(l, '[0-9]+') THEN TRY_CAST(l AS BIGINT) END AS ln,
         CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS dn,
         CASE WHEN regexp_full_match(f, '[0-9]+') THEN TRY_CAST(f AS BIGINT) END AS fn,
         CASE WHEN regexp_full_match(c, '[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS cn
  FROM raw
), checked AS (
  SELECT *,
         COALESCE(
           CASE WHEN v IS NULL THEN 'viewCount missing' WHEN vn IS NULL THEN 'viewCount malformed' END,
           CASE WHEN l IS NOT NULL AND ln IS NULL THEN 'likeCount malformed' END,
           CASE WHEN d IS NOT NULL AND dn IS NULL THEN 'dislikeCount malformed' END,
           CASE WHEN f IS NULL THEN 'favoriteCount missing' WHEN fn IS NULL THEN 'favoriteCount malformed' END,
           CASE WHEN c IS NULL THEN 'commentCount missing' WHEN cn IS NULL THEN 'commentCount malformed' END
         ) AS error
  FROM typed
)
SELECT harvest_id, video_id,
       CASE WHEN error IS NULL THEN vn END AS view_count,
       CASE WHEN error IS NULL THEN COALESCE(ln, 0) END AS like_count,
       CASE WHEN error IS NULL THEN COALESCE(dn, 0) END AS dislike_count,
       CASE WHEN error IS NULL THEN fn END AS favorite_count,
       CASE WHEN error IS NULL THEN cn END AS comment_count,
       error
FROM checked
