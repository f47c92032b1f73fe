"""Daily counters and metadata versions on hand-made rows."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from math import floor

from chanlake.operators.daily_counters import daily_channel_counters
from chanlake.operators.lake_history import harvest_times
from chanlake.plans.metadata_history import versions

UTC = dt.timezone.utc


def at(day: int, hour: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, 0, 0, micros, UTC)


def test_daily_counters_lie_on_the_exact_line(spark):
    big = 2**63 - 1
    observed = {
        "rising": [(at(1, 5), 10, 1), (at(4, 6, 7), big, 8), (at(6), 3, 0)],
        "within a day": [(at(1, 1), 5, 5), (at(1, 23), 9, 9)],
        "midnight": [(at(2), 7, 7)],
    }
    rows = [(c, t, v, s) for c, seen in observed.items() for t, v, s in seen]
    rows += [("rising", at(1, 5), 4, 0), ("rising", at(6), 3, 0)]
    frame = spark.createDataFrame(rows, "channel_id string, harvested_at timestamp, channel_views long, subscription_count long")

    def value(seen: list, moment: dt.datetime, column: int) -> int:
        a, b = max(o for o in seen if o[0] <= moment), min(o for o in seen if o[0] >= moment)
        micro = dt.timedelta(microseconds=1)
        return a[column] if a == b else floor(a[column] + Fraction((b[column] - a[column]) * ((moment - a[0]) // micro), (b[0] - a[0]) // micro))

    expected = {("midnight", dt.date(2024, 3, 2)): (7, 7, None)}
    before = None
    for day in range(2, 7):
        views, subscribers = (value(observed["rising"], at(day), c) for c in (1, 2))
        expected["rising", dt.date(2024, 3, day)] = (views, subscribers, None if before is None else views - before)
        before = views
    got = daily_channel_counters(frame)
    assert {(r.channel_id, r.day): (r.views, r.subscribers, r.views_gained) for r in got.collect()} == expected
    assert daily_channel_counters(frame.limit(0)).count() == 0


def test_returning_values_start_a_version_and_copies_do_not(spark):
    times = spark.createDataFrame([(f"h{d}", at(d)) for d in range(1, 6)], "harvest_id string, harvested_at timestamp")
    seen = [("h1", "a", ["x"]), ("h2", "a", ["x"]), ("h2", "a", None), ("h3", None, ["x"]), ("h4", None, ["x", "y"]), ("h5", "a", ["x"]), ("no time", "z", [])]
    records = spark.createDataFrame([("v", *r) for r in seen] + [(None, "h1", "b", [])], "id string, harvest_id string, name string, tags array<string>")
    got = versions(records, harvest_times(times), "id", ["name", "tags"]).orderBy("version").collect()
    assert [(r.version, r.name, r.tags, r.changed) for r in got] == [
        (1, "a", ["x"], None), (2, None, ["x"], "name"), (3, None, ["x", "y"], "tags"), (4, "a", ["x"], "name,tags"),
    ]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]
