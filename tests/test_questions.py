"""The ten questions on a small hand-built warehouse with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chanlake import schemas
from chanlake.operators import questions as q


@pytest.fixture(scope="module")
def wh(spark):
    # A made-up warehouse: four channels (two namesakes) and five videos.
    channels = [
        ("A", "Alpha", 1, 3000000000, "", None),
        ("B", "Beta", 1, 500, "", None),
        ("C", "Alpha", 1, 40, "", None),
        ("D", "Delta", 1, 0, "", None),
    ]
    playlists = [("PA", "A", "pa"), ("No Playlist Found:B", "B", ""), ("PC", "C", "pc"), ("No Playlist Found:D", "D", "")]

    def video(vid, pl, published, views, likes, dislikes, comments, secs):
        return (vid, pl, vid, "", published, views, likes, dislikes, 0, comments, secs, "t", "false")

    videos = [
        video("a1", "PA", dt.datetime(2021, 12, 31, 23, 59, 59), 1000, 10, 1, 3, 15),
        video("a2", "PA", dt.datetime(2022, 1, 1, 0, 0, 0), 900, 10, 0, 12, 253),
        video("b1", "No Playlist Found:B", dt.datetime(2023, 1, 1), 300, 0, 0, 0, 0),
        video("b2", "No Playlist Found:B", dt.datetime(2022, 3, 13, 2, 30), 200, 0, 2, 1, 93600),
        video("c1", "PC", dt.datetime(2022, 12, 31, 23, 59, 59), 40, 7, 0, 20, 3723),
    ]
    return {
        "channels": spark.createDataFrame(channels, schemas.WH_CHANNELS),
        "playlists": spark.createDataFrame(playlists, schemas.WH_PLAYLISTS),
        "videos": spark.createDataFrame(videos, schemas.WH_VIDEOS),
        "comments": spark.createDataFrame([], schemas.WH_COMMENTS),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_video_channel_names(wh):
    assert sorted(rows(q.video_channel_names(wh))) == sorted(
        [("a1", "Alpha"), ("a2", "Alpha"), ("c1", "Alpha"), ("b1", "Beta"), ("b2", "Beta")]
    )


def test_video_count_by_channel(wh):
    assert sorted(rows(q.video_count_by_channel(wh))) == [("Alpha", 3), ("Beta", 2)]


def test_top_viewed_videos_in_order(wh):
    assert rows(q.top_viewed_videos(wh)) == [("a1", 1000), ("a2", 900), ("b1", 300), ("b2", 200), ("c1", 40)]


def test_top_viewed_tie_goes_to_lower_id(spark, wh):
    tied = dict(wh)
    twin = ("a0", "PA", "a0", "", dt.datetime(2022, 1, 2), 900, 0, 0, 0, 0, 1, "t", "false")
    tied["videos"] = wh["videos"].union(spark.createDataFrame([twin], schemas.WH_VIDEOS))
    assert rows(q.top_viewed_videos(tied, k=2)) == [("a1", 1000), ("a0", 900)]


def test_comment_count_by_video_order(wh):
    assert [r[1] for r in rows(q.comment_count_by_video(wh))] == [20, 12, 3, 1, 0]


def test_most_liked_per_channel(wh):
    got = rows(q.most_liked_per_channel(wh))
    assert sorted(got[:2]) == [("Alpha", "a1", 10), ("Alpha", "a2", 10)]
    assert sorted(got[2:]) == [("Beta", "b1", 0), ("Beta", "b2", 0)]


def test_likes_dislikes_by_video(wh):
    got = rows(q.likes_dislikes_by_video(wh))
    assert [r[1] for r in got] == [10, 10, 7, 0, 0]
    assert sorted(got) == sorted([("a1", 10, 1), ("a2", 10, 0), ("c1", 7, 0), ("b1", 0, 0), ("b2", 0, 2)])


def test_views_by_channel(wh):
    assert sorted(rows(q.views_by_channel(wh))) == sorted(
        [("Alpha", 3000000000), ("Alpha", 40), ("Beta", 500), ("Delta", 0)]
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_videos_published_in_year(spark, wh, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert sorted(rows(q.videos_published_in_year(wh))) == [("Alpha", "a2"), ("Alpha", "c1"), ("Beta", "b2")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_avg_duration_by_channel(wh):
    assert sorted(rows(q.avg_duration_by_channel(wh))) == [
        ("Alpha", Decimal("1330.3333")),
        ("Beta", Decimal("46800.0000")),
    ]


def test_most_commented_per_channel(wh):
    assert sorted(rows(q.most_commented_per_channel(wh))) == [("Alpha", "c1", 20), ("Beta", "b2", 1)]


def test_null_names_and_counters_give_no_row(spark, wh):
    odd = dict(wh)
    odd["channels"] = wh["channels"].union(spark.createDataFrame([("E", None, 1, 1, "", None)], schemas.WH_CHANNELS))
    odd["playlists"] = wh["playlists"].union(spark.createDataFrame([("PE", "E", "")], schemas.WH_PLAYLISTS))
    extra = [("e1", "PE", "e1", "", None, None, None, 0, 0, None, None, "t", "false")]
    odd["videos"] = wh["videos"].union(spark.createDataFrame(extra, schemas.WH_VIDEOS))
    assert all(r[0] is not None for r in rows(q.most_liked_per_channel(odd)))
    assert all(r[0] is not None for r in rows(q.most_commented_per_channel(odd)))
    counts = dict(rows(q.video_count_by_channel(odd)))
    assert counts[None] == 1


def test_ask_by_title(wh):
    assert sorted(rows(q.ask(wh, q.TITLES["video_count_by_channel"]))) == [("Alpha", 3), ("Beta", 2)]
    with pytest.raises(ValueError):
        q.ask(wh, "11. Unknown")


def test_plans_stay_on_the_jvm(wh, capsys):
    for name, question in q.QUESTIONS.items():
        question(wh).explain()
        plan = capsys.readouterr().out
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan, name
    q.top_viewed_videos(wh).explain()
    assert "TakeOrderedAndProject" in capsys.readouterr().out
