-- Warehouse rows shaped from lake records.
SELECT harvest_id, channel_id, channel_name, subscription_count, channel_views, channel_description, channel_status FROM lake_channels
