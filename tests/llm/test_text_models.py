"""Language identification, toxicity and likelihood on small made-up texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chanlake.llm import lm_scoring
from chanlake.llm.language_id import fit_language_model, subwords
from chanlake.llm.toxicity import fit_toxicity_model

# Made up for the tests: words of three invented languages, and one made-up insult.
WORDS = {"aa": ["bala", "mala", "sala", "kala"], "oo": ["ströt", "plött", "gröm", "knöt"], "ii": ["fipi", "tirri", "vinni", "lizzi"]}
INSULT = "zorgface"


def texts(lang: str, n: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [". ".join(" ".join(rng.choice(WORDS[lang], 5)) for _ in range(4)) for _ in range(n)]


def test_language_of_unseen_texts_and_odd_rows(spark):
    rows = [(t, lang) for lang in WORDS for t in texts(lang, 60, 1)] + [(None, "aa"), ("", None)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(t, lang) for lang in WORDS for t in texts(lang, 10, 2)] + [(None, "und"), ("", "und"), ("12 34!", "und"), ("bala " * 300_000, "aa")]
    # The table also has columns named like the results.
    frame = spark.createDataFrame([(*a, 1.0) for a in asked], "text string, lang string, score double")
    for row in frame.select("lang", model.predict(F.col("text")).alias("p")).collect():
        assert row.p.lang == row.lang
        assert row.p.rejected == (row.lang == "und") and 0 <= row.p.score <= 1


def test_script_without_examples_is_rejected(spark):
    rows = [(t, lang) for lang in WORDS for t in texts(lang, 60, 1)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert spark.createDataFrame([("これは日本語の文章です",)], "text string").select(model.predict(F.col("text"))["rejected"]).first()[0]


def test_a_texts_subwords_do_not_depend_on_its_neighbours():
    alone, second = (sorted(s for slots, rows in subwords(block) for s in slots[rows == len(block) - 1].tolist()) for block in (["bala"], ["x", "bala"]))
    first = sorted(s for slots, rows in subwords(["bala", "x"]) for s in slots[rows == 0].tolist())
    assert alone == second == first


def test_no_labelled_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int")
    asked = spark.createDataFrame([("bala",)], "text string")
    assert asked.select(fit_language_model(empty).predict(F.col("text")).alias("p")).first().p.lang == "und"
    assert asked.select(fit_toxicity_model(empty, empty).score(F.col("text"))).first()[0] < 0.5


def test_toxic_sentences_are_found_from_document_labels(spark):
    clean = texts("aa", 150, 3)
    toxic = [t.replace(". ", f" {INSULT}. ", 1) for t in texts("aa", 60, 4)]
    rows = [(t, 0) for t in clean] + [(t, 1) for t in toxic] + [(None, 1), ("", 0)]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = fit_toxicity_model(documents.drop("toxic"), documents.drop("text"))
    asked = spark.createDataFrame([(0, f"Mala kala. Sala {INSULT} bala! Kala."), (1, "Mala kala. Sala."), (2, None), (3, "")], "id int, text string")
    got = {r.id: r for r in asked.select("id", model.score(F.col("text")).alias("s"), model.offending_sentences(F.col("text")).alias("o")).collect()}
    assert got[0].s >= 0.5 and [INSULT in o.sentence for o in got[0].o] == [True] and got[0].o[0].start == 10
    assert max(got[i].s for i in (1, 2, 3)) < 0.5 and not got[2].o


def test_shuffled_words_are_less_likely(spark):
    rng = np.random.default_rng(5)
    ordered = ["one two three four five six " * 8] * 300
    frame = spark.createDataFrame([(t,) for t in ordered] + [(None,), ("",)], "text string")
    model = lm_scoring.fit(frame)
    words = ordered[0].split()
    total, n = model.scores([ordered[0], " ".join(rng.permutation(words)), None, ""])
    assert total[0] > total[1] and n.tolist() == [48, 48, 0, 0] and total[2] == total[3] == 0


def test_words_of_one_ending_differ_in_likelihood(spark):
    # Made up for the test: common and less common invented words that all end alike, and garbled ones.
    rng = np.random.default_rng(6)
    invented = sorted({"".join(rng.choice(list("bdklmnrst"), 3)) + "aling" for _ in range(400)})
    common, other = invented[: lm_scoring.FREQUENT_WORDS], invented[lm_scoring.FREQUENT_WORDS :]
    frame = spark.createDataFrame([(" ".join([*common, *common, *common, *other[:80], *other[:40]]),)] * 5 + [(" ".join(other[80:]),)], "text string")
    model = lm_scoring.fit(frame)
    often, known, rare, garbled = model.scores([other[0], other[50], other[90], "xqvjxqvjing"])[0]
    assert 0 > often > known > rare > garbled
    assert model.scores(["É " + other[90]])[0] != model.scores(["É " + other[91]])[0]
    assert len(model.vocabulary.words) == 80


def test_every_word_is_learnt_however_the_table_is_partitioned(spark):
    # Made up for the test: texts that repeat one order of eight words.
    text = "one two three four five six seven eight " * 30
    rows = spark.createDataFrame([(text,)] * 600, "text string")
    for partitions in (1, 60):
        total, n = lm_scoring.fit(rows.repartition(partitions)).scores([text])
        assert total[0] / n[0] > -0.5
