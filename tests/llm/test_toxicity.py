"""Disguised spelling is undone, and scores find toxic texts that were held out. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from edrlens.llm import jobs, toxicity

PLAIN = "the weather is mild and the bells of the little tower ring over good green meadows all week".split()
RUDE = ["idiot", "moron", "worthless", "stupid"]


def corpus(count=400, seed=3):
    numbers = random.Random(seed)
    rows = []
    for i in range(count):
        words = numbers.choices(PLAIN, k=40)
        rude = i % 5 == 0
        if rude:
            for word in numbers.sample(RUDE, 3):
                words.insert(numbers.randrange(40), word)
        rows.append((i, " ".join(words), int(rude)))
    return rows


@pytest.fixture(scope="module")
def fitted(spark):
    table = spark.createDataFrame(corpus(), "doc_id long, text string, toxic int")
    letters = toxicity.fit_letters(table)
    return letters, toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"), letters)


def test_disguised_words_are_restored(spark, fitted):
    texts = {
        "an 1d10t, really": "an idiot, really", "i.d.i.o.t": "idiot", "m o r o n": "moron", "so stuuuupid!": "so stupid",
        "W0rthle5s": "worthless", "the bells ring": "the bells ring", "": "", "2024 - 12": "2024 - 12", "Übel m0ron é": "Übel moron é",
    }
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(99, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string")
    found = toxicity.restore_texts(table, fitted[0])
    assert found.columns == table.columns
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate(texts.values())) | {99: ""}


def test_disguise_does_not_lower_the_score(spark, fitted):
    clean = " ".join(PLAIN)
    texts = [clean, clean + " idiot moron stupid", clean + " 1d10t m0r0n stuuupid", clean * 500 + " i.d.i.o.t m o r o n, worthle5s", None, "", "!!", "a " * 5000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(table, fitted[1]).orderBy("doc_id").collect()]
    assert all(s > 0.8 for s in scores[1:4])
    assert all(0 <= s < 0.1 for s in [scores[0], *scores[4:]])


def test_the_likeliest_reading_wins_over_all_others(fitted):
    letters = fitted[0]

    def cost(options, done=(0, 0)):
        if not options:
            return letters.costs[done[0], done[1], 0], ""
        found = []
        for text, kinds, penalty in options[0]:
            state, total = done, penalty
            for kind in kinds:
                total += letters.costs[state[0], state[1], kind]
                state = (state[1], kind) if kind else (0, 0)
            rest, reading = cost(options[1:], state)
            found.append((total + rest, text + reading))
        return min(found)

    for piece in ("1d10t", "$tup1d!", "w0r7h1e55", "b.e.1.1", "oover"):
        runs = []
        for symbol in piece:
            if runs and runs[-1][0] == symbol:
                runs[-1][1] += 1
            else:
                runs.append([symbol, 1])
        lattice = [toxicity._options(s, n, 0 < i < len(runs) - 1) for i, (s, n) in enumerate(runs)]
        assert letters.read(piece) == cost(lattice)[1]


def test_missing_labels_and_tables(spark, fitted):
    table = spark.createDataFrame([(1, "some text"), (None, "x"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels, toxicity.fit_letters(table.limit(0)))
    assert all(r.score < 1e-6 for r in toxicity.score_toxicity(table, model).collect())
    assert toxicity.score_toxicity(table.limit(0), fitted[1]).count() == 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.document_toxicity(spark, folder)
    rude = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.lower("text").rlike("idiot|moron|worthless|stupid").alias("rude"))
    rows = found.where("held_out").join(rude, "doc_id").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic and r.rude]
    alarms = [r.predicted for r in rows if not r.toxic]
    assert len(caught) > 50 and sum(caught) >= 0.98 * len(caught)
    assert sum(alarms) <= 0.03 * len(alarms)
