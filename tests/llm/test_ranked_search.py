"""Ranked documents against scores worked out for every pair. All texts are made up for the test."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from edrlens.llm import jobs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(documents, items, k):
    """Every item's best documents, from the scores of all documents."""
    counted = [(i, Counter(t), len(t)) for i, text in documents if (t := terms(text))]
    total, length = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * d + 1))) for t, d in df.items()}
    out = []
    for item, text in items:
        asked, scores = Counter(terms(text)), []
        for doc, c, n in counted:
            m = 75 + 25 * n * total // length
            score = sum(r * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, r in asked.items() if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("part_rows, pass_rows", [(7, 4), (2048, 2000)])
def test_ranks_match_scores_of_all_pairs(spark, part_rows, pass_rows):
    numbers = random.Random(1)
    common = ["the", "of", "Straße", "a1"] + [f"w{i}" for i in range(60)]
    weights = [40, 20, 5, 5] + [1] * 60
    documents = [(i, " ".join(numbers.choices(common, weights, k=numbers.choice([1, 3, 20, 21, 90])))) for i in range(300)]
    documents += [(1000 + i, "the w1, the W1 of STRASSE straße") for i in range(30)] + [(5, "w1"), (5, "w1"), (None, "w1 w2"), (None, None), (7, ""), (8, "... !")]
    documents.append((9, "w3 w4 " * 40_000))
    items = [(i, " ".join(numbers.choices(common, k=12))) for i in range(9)] + [(1, "w1 w1"), (None, "w2"), (20, None), (21, "unheard"), (22, "")]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(4),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), 10, part_rows, 1, pass_rows,
    )
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(documents, items, 10)


def test_parts_that_cannot_reach_the_threshold_are_not_visited():
    queries = ranked_search._by_term(["x y", "y"])
    weights = np.array([3, 5])
    x = int(np.flatnonzero(np.diff(queries.starts) == 1)[0])
    most = ranked_search._bounds(np.array([x]), np.array([100]), queries, weights)
    assert most.tolist() == [100 * weights[x], 0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_scores_of_all_pairs(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    documents, items = (
        [(r[0], r.text) for r in spark.read.parquet(f"{path}/{t}.parquet").select(c, "text").collect()]
        for t, c in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert sorted((tuple(r) for r in jobs.documents_for_items(spark, path).collect()), key=str) == plain(documents, items, 20)


def test_no_documents_or_items(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(documents.limit(0), items).count() == 0
    assert ranked_search.rank_documents(documents, items.limit(0)).count() == 0
