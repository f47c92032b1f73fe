-- Warehouse rows shaped from lake records.
SELECT harvest_id, channel_id, comment_id, video_id, comment_text, comment_author, comment_published_date FROM lake_comments
