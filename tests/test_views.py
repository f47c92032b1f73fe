"""Approximate and folded views against exact brute-force answers."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest

from chanlake.operators import lake_history, questions
from chanlake.plans import answers
from chanlake.sources.tables import read_table, read_warehouse_tables


def chain_rows(wh):
    return questions.chain(wh, "video_id", "duration_secs").collect()


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_approx_distinct_commenters_within_tolerance(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    comments = read_table(spark, folder, "lake_comments")
    exact = defaultdict(set)
    for r in comments.select("channel_id", "comment_author").collect():
        if r.channel_id is not None and r.comment_author is not None:
            exact[r.channel_id].add(r.comment_author)
    got = {r.channel_id: r.commenters for r in lake_history.approx_distinct_commenters(comments).collect()}
    assert set(got) == {r.channel_id for r in comments.select("channel_id").distinct().collect() if r.channel_id}
    for channel, authors in exact.items():
        assert abs(got[channel] - len(authors)) <= max(1, 0.05 * len(authors)), channel


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_approx_median_within_rank_tolerance(spark, request, folder_fixture):
    wh = read_warehouse_tables(spark, request.getfixturevalue(folder_fixture))
    groups = defaultdict(list)
    for r in chain_rows(wh):
        groups[r.channel_name]
        if r.duration_secs is not None:
            groups[r.channel_name].append(r.duration_secs)
    got = {r.channel_name: r.median_secs for r in questions.approx_median_duration_by_channel(wh).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        if not values:
            assert got[name] is None
            continue
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        mid = math.ceil(n / 2)
        allowed = {values[p - 1] for p in range(1, n + 1) if abs(p - mid) <= tol}
        assert got[name] in allowed, name


def fold(name):
    text = unicodedata.normalize("NFD", name.casefold())
    text = "".join(c for c in text if not unicodedata.combining(c))
    return unicodedata.normalize("NFD", text.casefold())


def test_folded_names_brute_force(spark, odd):
    wh = read_warehouse_tables(spark, odd)
    groups = defaultdict(lambda: [None, 0])
    for r in questions.chain(wh, "video_id").collect():
        key = None if r.channel_name is None else fold(r.channel_name)
        g = groups[key]
        if r.channel_name is not None and (g[0] is None or r.channel_name.encode() < g[0].encode()):
            g[0] = r.channel_name
        g[1] += r.video_id is not None
    want = sorted(((g[0], g[1]) for g in groups.values()), key=repr)
    got = sorted((tuple(r) for r in questions.video_count_by_folded_name(wh).collect()), key=repr)
    assert got == want


def test_folding_merges_case_and_accents(spark):
    # Made-up channel names that differ only in case, accents or spacing.
    made_up = ["Café Olé", "CAFE OLE", "café olé", "Cafe  Ole", "Straße", "STRASSE"]
    folded = {fold(n) for n in made_up}
    assert fold("Café Olé") == fold("CAFE OLE") == fold("café olé")
    assert fold("Cafe  Ole") != fold("Cafe Ole")
    assert fold("Straße") == fold("STRASSE")
    assert len(folded) == 3


def test_answer_all_questions_counts_what_it_wrote(spark, sf0001, scratch):
    wh = read_warehouse_tables(spark, sf0001)
    got = {r.question: r.row_count for r in answers.answer_all_questions(spark, wh, scratch).collect()}
    assert got == {name: q(wh).count() for name, q in questions.QUESTIONS.items()}
    again = {r.question: r.row_count for r in answers.answer_all_questions(spark, wh, scratch).collect()}
    assert again == got
