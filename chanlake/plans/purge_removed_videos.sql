-- Videos whose latest usable responses list no item, with the rows that lake and warehouse hold of them.
WITH latest AS (
  SELECT request_id AS video_id, fetched_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, request_id ORDER BY fetched_at DESC, body DESC) AS copy
    FROM api_responses WHERE resource = 'videos' AND page_no = 0
  ) WHERE copy = 1
), evidence AS (
  SELECT video_id, fetched_at, json_array_length(doc, '$.items') AS items FROM latest
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY'
), removed AS (
  SELECT e.video_id, e.fetched_at AS checked_at FROM evidence e
  WHERE e.fetched_at = (SELECT MAX(o.fetched_at) FROM evidence o WHERE o.video_id = e.video_id)
  GROUP BY ALL HAVING MAX(e.items) = 0
), held AS (
  SELECT r.*,
         (SELECT COUNT(*) FROM lake_videos t WHERE t.video_id = r.video_id) AS lake_video_rows,
         (SELECT COUNT(*) FROM lake_comments t WHERE t.video_id = r.video_id) AS lake_comment_rows,
         (SELECT COUNT(*) FROM wh_videos t WHERE t.video_id = r.video_id) AS wh_video_rows,
         (SELECT COUNT(*) FROM wh_comments t WHERE t.video_id = r.video_id) AS wh_comment_rows
  FROM removed r
)
SELECT * FROM held WHERE lake_video_rows + lake_comment_rows + wh_video_rows + wh_comment_rows > 0
