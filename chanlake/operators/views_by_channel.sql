-- Every channel with its own view counter.
SELECT channel_name, channel_views FROM wh_channels
