"""A daily series of each channel's counters, estimated between irregular harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _at_midnight(before: str, after: str) -> str:
    """SQL for the point on the line between two counters, rounded down, in exact decimals."""
    risen = f"(cast({after} as decimal(20,0)) - {before}) * cast(day_no * {DAY_MICROS} - at as decimal(17,0))"
    passed = "cast(next_at - at as decimal(17,0))"
    return f"{before} + ({risen} - pmod({risen}, {passed})) div {passed}"


def daily_channel_counters(lake_channels: DataFrame) -> DataFrame:
    """One row per channel and UTC midnight from its first to its last observation.

    An observation is a channel at one ``harvested_at``, with the greatest
    counters of its rows there. Each gives the midnights up to the next one, so
    the series needs no calendar and no join, and the whole job one shuffle by
    channel after the rows of an observation were combined. Channels without a
    midnight between their observations give no row. ``views_gained`` is NULL on
    a channel's first day. The session's time zone plays no part.
    """
    in_time = Window.partitionBy("channel_id").orderBy("at")
    observed = (
        lake_channels.filter("channel_id is not null and harvested_at is not null")
        .groupBy("channel_id", F.unix_micros("harvested_at").alias("at"))
        .agg(F.max("channel_views").alias("views"), F.max("subscription_count").alias("subscribers"))
    )
    # The last observation has no next one: it counts only if it is itself at midnight.
    spans = observed.select(
        "*",
        F.lead("at", 1).over(in_time).alias("later"),
        F.lead("views").over(in_time).alias("later_views"),
        F.lead("subscribers").over(in_time).alias("later_subscribers"),
    ).selectExpr(
        "channel_id",
        "at",
        "views",
        "subscribers",
        "coalesce(later, at + 1) as next_at",
        "if(later is null, views, later_views) as next_views",
        "if(later is null, subscribers, later_subscribers) as next_subscribers",
    )
    first = f"(at + pmod(-at, {DAY_MICROS})) div {DAY_MICROS}"
    last = f"(next_at - 1 - pmod(next_at - 1, {DAY_MICROS})) div {DAY_MICROS}"
    days = spans.filter(f"{first} <= {last}").selectExpr("*", f"explode(sequence({first}, {last})) as day_no")
    counters = days.selectExpr(
        "channel_id",
        "date_from_unix_date(cast(day_no as int)) as day",
        f"{_at_midnight('views', 'next_views')} as views",
        f"{_at_midnight('subscribers', 'next_subscribers')} as subscribers",
    )
    gained = F.col("views") - F.lag("views").over(Window.partitionBy("channel_id").orderBy("day"))
    return counters.withColumn("views_gained", gained)
