-- Each video's reported counter beside its stored comments.
SELECT v.video_id, v.video_name, v.comment_count, COALESCE(s.n, 0) AS stored_comments
FROM wh_videos v
LEFT JOIN (SELECT video_id, COUNT(*) AS n FROM wh_comments GROUP BY video_id) s ON v.video_id = s.video_id
