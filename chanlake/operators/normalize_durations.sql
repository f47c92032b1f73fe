-- Each counted page-0 video response's duration in whole seconds, or an error.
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
  SELECT harvest_id, request_id AS video_id, json_extract_string(doc, '$.items[0].contentDetails.duration') AS raw
  FROM counted WHERE json_array_length(doc, '$.items') > 0
), parts AS (
  SELECT *, regexp_matches(raw, '^P([0-9]+W)?([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+(\.[0-9]+)?S)?)?$')
              AND raw NOT IN ('P', 'PT') AND NOT raw LIKE '%T' AS ok,
         CASE WHEN regexp_extract(raw, '([0-9]+)W', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(raw, '([0-9]+)W', 1) AS HUGEINT) END AS w,
         CASE WHEN regexp_extract(raw, '([0-9]+)D', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(raw, '([0-9]+)D', 1) AS HUGEINT) END AS d,
         CASE WHEN regexp_extract(raw, 'T.*?([0-9]+)H', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(raw, 'T.*?([0-9]+)H', 1) AS HUGEINT) END AS h,
         CASE WHEN regexp_extract(raw, 'T.*?([0-9]+)M', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(raw, 'T.*?([0-9]+)M', 1) AS HUGEINT) END AS m,
         CASE WHEN regexp_extract(raw, 'T.*?([0-9]+)(\.[0-9]+)?S', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(raw, 'T.*?([0-9]+)(\.[0-9]+)?S', 1) AS HUGEINT) END AS s
  FROM raw
), secs AS (
  SELECT *, CASE WHEN ok THEN TRY_CAST(w * 604800 + d * 86400 + h * 3600 + m * 60 + s AS BIGINT) END AS v FROM parts
)
SELECT harvest_id, video_id, raw, v AS duration_secs,
       CASE WHEN raw IS NULL THEN 'duration missing' WHEN v IS NULL THEN 'duration malformed' END AS error
FROM secs
