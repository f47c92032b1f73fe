-- Top-level comments of the first comment page of each listed video, at most ten per video.
WITH listed AS (
  WITH requests AS (
    SELECT DISTINCT harvest_id, channel_id FROM harvest_requests
  ), latest AS (
    SELECT * FROM (
      SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn
      FROM api_responses WHERE resource = 'search'
    ) WHERE rn = 1
  ), valid AS (
    SELECT harvest_id, request_id, page_no, CAST(body AS JSON) AS doc FROM latest WHERE json_valid(body)
  ), objects AS (
    SELECT * FROM valid WHERE json_type(doc) = 'OBJECT'
  ), shaped AS (
    SELECT l.harvest_id, l.request_id AS channel_id, l.page_no,
           o.doc IS NULL AS malformed,
           COALESCE(json_type(o.doc, '$.items') = 'ARRAY', false) AS has_items,
           CASE WHEN json_type(o.doc, '$.nextPageToken') NOT IN ('NULL') THEN json_extract_string(o.doc, '$.nextPageToken') END AS token,
           o.doc
    FROM latest l LEFT JOIN objects o ON o.harvest_id = l.harvest_id AND o.request_id = l.request_id AND o.page_no = l.page_no
  ), pages AS (
    SELECT s.*, CASE WHEN has_items THEN json_extract_string(doc, '$.items[*].id.videoId') END AS ids
    FROM shaped s JOIN requests r ON r.harvest_id = s.harvest_id AND r.channel_id = s.channel_id
  ), ordered AS (
    SELECT *, COALESCE(len(ids), 0) AS n,
           ROW_NUMBER() OVER w AS rnum,
           SUM(COALESCE(len(ids), 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM pages
    WINDOW w AS (PARTITION BY harvest_id, channel_id ORDER BY page_no)
  ), flagged AS (
    SELECT *,
           CASE WHEN token IS NULL OR token = '' OR cum >= 50 THEN rnum END AS stop_candidate,
           CASE WHEN page_no <> rnum - 1 THEN 'search page ' || CAST(rnum - 1 AS VARCHAR) || ' missing'
                WHEN malformed THEN 'search page malformed'
                WHEN NOT has_items THEN 'search page without items'
                WHEN len(list_filter(ids, lambda x: x IS NULL)) > 0 THEN 'search item without videoId' END AS page_error
    FROM ordered
  ), stopped AS (
    SELECT *, MIN(stop_candidate) OVER (PARTITION BY harvest_id, channel_id) AS stop_rn FROM flagged
  ), needed AS (
    SELECT * FROM stopped WHERE stop_rn IS NULL OR rnum <= stop_rn
  ), channel_errors AS (
    SELECT harvest_id, channel_id,
           COALESCE(arg_min(page_error, rnum) FILTER (WHERE page_error IS NOT NULL),
                    CASE WHEN MAX(stop_rn) IS NULL THEN 'search pages end before the last page' END) AS error
    FROM needed GROUP BY harvest_id, channel_id
  ), ids AS (
    SELECT n.harvest_id, n.channel_id, CAST(n.cum - n.n + u.i AS INTEGER) AS position, n.ids[u.i] AS video_id
    FROM needed n
    JOIN channel_errors e ON e.harvest_id = n.harvest_id AND e.channel_id = n.channel_id AND e.error IS NULL,
    LATERAL (SELECT UNNEST(range(1, CAST(n.n AS BIGINT) + 1)) AS i) u
  )
  SELECT harvest_id, channel_id, position, video_id, CAST(NULL AS VARCHAR) AS error FROM ids WHERE position <= 50
  UNION ALL
  SELECT harvest_id, channel_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), error FROM channel_errors WHERE error IS NOT NULL
  UNION ALL
  SELECT r.harvest_id, r.channel_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), 'search response missing'
  FROM requests r
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.harvest_id = r.harvest_id AND l.request_id = r.channel_id)
), latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY harvest_id, resource, request_id, page_no ORDER BY fetched_at DESC, body DESC) AS rn
    FROM api_responses WHERE resource = 'commentThreads' AND page_no = 0
  ) WHERE rn = 1
), valid AS (
  SELECT harvest_id, request_id, CAST(body AS JSON) AS doc FROM latest WHERE json_valid(body)
), objects AS (
  SELECT * FROM valid WHERE json_type(doc) = 'OBJECT'
), joined AS (
  SELECT l.harvest_id, l.channel_id, l.position, l.video_id, o.doc,
         EXISTS (SELECT 1 FROM latest x WHERE x.harvest_id = l.harvest_id AND x.request_id = l.video_id) AS landed,
         o.request_id IS NOT NULL AS readable
  FROM listed l LEFT JOIN objects o ON o.harvest_id = l.harvest_id AND o.request_id = l.video_id
  WHERE l.error IS NULL
)
, items AS (
  SELECT j.*, u.i
  FROM joined j,
       LATERAL (SELECT UNNEST(range(CAST(LEAST(COALESCE(CASE WHEN json_type(j.doc, '$.items') = 'ARRAY'
                                                            THEN json_array_length(j.doc, '$.items') END, 0), 10) AS BIGINT))) AS i) u
  WHERE j.landed AND j.readable
), fields AS (
  SELECT harvest_id, channel_id, position, video_id, i,
         json_extract_string(doc, '$.items[' || i || '].id') AS cid,
         json_extract_string(doc, '$.items[' || i || '].snippet.topLevelComment.snippet.textDisplay') AS txt,
         json_extract_string(doc, '$.items[' || i || '].snippet.topLevelComment.snippet.authorDisplayName') AS author,
         json_extract_string(doc, '$.items[' || i || '].snippet.topLevelComment.snippet.publishedAt') AS pub
  FROM items
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(pub, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN TRY_STRPTIME(pub, '%Y-%m-%dT%H:%M:%SZ') END AS pub_t
  FROM fields
), judged AS (
  SELECT *, COALESCE(
              CASE WHEN cid IS NULL THEN 'comment id missing' END,
              CASE WHEN txt IS NULL THEN 'textDisplay missing' END,
              CASE WHEN author IS NULL THEN 'authorDisplayName missing' END,
              CASE WHEN pub IS NULL THEN 'publishedAt missing' WHEN pub_t IS NULL THEN 'publishedAt malformed' END) AS error
  FROM typed
)
SELECT harvest_id, channel_id, position, CAST(i + 1 AS INTEGER) AS item_pos, cid AS comment_id, video_id,
       CASE WHEN error IS NULL THEN txt END AS comment_text,
       CASE WHEN error IS NULL THEN author END AS comment_author,
       CASE WHEN error IS NULL THEN pub_t END AS comment_published_date,
       error
FROM judged
UNION ALL
SELECT harvest_id, channel_id, position, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), video_id,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP),
       CASE WHEN NOT landed THEN 'commentThreads response missing' ELSE 'commentThreads response malformed' END
FROM joined WHERE NOT (landed AND readable)
