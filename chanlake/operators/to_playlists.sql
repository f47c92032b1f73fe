-- Warehouse rows shaped from lake records.
SELECT harvest_id, CASE WHEN playlist_id = 'No Playlist Found' THEN 'No Playlist Found:' || channel_id ELSE playlist_id END AS playlist_id, channel_id, playlist_name FROM lake_channels
