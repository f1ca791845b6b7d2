"""Near duplicates, vector search and archives against brute force and round trips."""

from __future__ import annotations

import random
import re
from base64 import b32encode
from hashlib import sha1

import numpy as np

from edrlens.llm import key_filter, near_duplicates, vector_search, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    found = WORD.findall((text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_similar_texts_match_all_pairs(spark):
    random.seed(4)
    base = [" ".join(f"w{random.randrange(900)}" for _ in range(80)) for _ in range(12)]
    texts = [None, None, "", "", "!", "two words", "Two, words", "x"]
    for text in base:
        texts.append(text)
        for changes in (0, 1, 1, 2, 3, 5):
            own = text.split()
            for _ in range(changes):
                own[random.randrange(80)] = "changed"
            texts.append(" ".join(own))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    got = {r.doc_id: r for r in near_duplicates.join_similar_texts(documents, block=4).collect()}
    assert len(got) == len(texts)
    sets, label = [grams(t) for t in texts], list(range(len(texts)))
    links = [set() for _ in texts]
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            same = a is not None and a == b
            if i != j and (same or (sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))):
                if not same:
                    links[i].add(b)
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    for i, text in enumerate(texts):
        copies = texts.count(text) if text is not None else 0
        assert (got[i].class_id, got[i].n_links, got[i].n_copies) == (label[i], len(links[i]), copies), i
    kept = near_duplicates.keep_one_per_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert near_duplicates.join_similar_texts(documents.limit(0)).count() == 0


def test_rows_without_a_wanted_key_are_told_apart_before_a_join(spark):
    rows = spark.range(-3000, 3000).selectExpr("xxhash64(id) as key", "id as `a.b`").union(spark.sql("select null, 7L"))
    wanted = rows.where("`a.b` % 50 = 0").select("key")
    for bits in (1 << 28, 4096):
        possible, others = key_filter.split_by_key(rows, rows.key, wanted, bits)
        assert possible.columns == others.columns == rows.columns
        found = {r[1] for r in possible.where("key is not null").collect()}
        assert found >= set(range(-3000, 3000, 50))
        assert possible.count() + others.count() == 6001
        assert others.where("key is null").count() == 1
        if bits > 4096:
            assert len(found) < 150
    plan = others._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_prefixes_shorten_until_the_recall_is_reached():
    length = near_duplicates.prefix_length(0.8, 0.999, 14)
    assert 1 - (1 - 0.8**length) ** 14 >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** 14


def test_the_forest_shortens_prefixes_only_where_links_are_weak(spark):
    random.seed(8)
    base = [[f"w{random.randrange(5000)}" for _ in range(200)] for _ in range(60)]

    def with_copies(changes):
        """Each text beside one that differs in so many places, each of which breaks five runs of words."""
        texts = []
        for text in base:
            other = list(text)
            for at in range(changes):
                other[10 + 20 * at] = "changed"
            texts += [" ".join(text), " ".join(other)]
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    lengths = []
    for changes in (1, 4):  # similarity 0.95 and 0.81
        source, _, texts = near_duplicates.sign_texts(with_copies(changes), 5, 14, 6, "doc_id", "text")
        links, length = near_duplicates.find_links(source, texts, 5, 0.8, 0.999, 14, 6, 64)
        lengths.append(length)
        assert links.groupBy("node").sum("links").where("`sum(links)` = 1").count() == 120
    assert lengths == [6, 4]


def test_plans_of_the_join_stay_short(spark, monkeypatch):
    random.seed(3)
    base = [[f"w{random.randrange(5000)}" for _ in range(100)] for _ in range(5)]
    texts = [" ".join([*text[:at], "changed", *text[at + 1 :]]) for text in base for at in range(0, 100, 20)]
    joins = []
    save = near_duplicates._written

    def written(rows):
        joins.append(rows._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return save(rows)

    monkeypatch.setattr(near_duplicates, "_written", written)
    found = near_duplicates.join_similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block=4)
    joins.append(found._jdf.queryExecution().optimizedPlan().toString().count("Join "))
    assert found.select("class_id").distinct().count() == 5
    assert max(joins) <= 6


def test_only_blocks_with_a_common_prefix_meet(spark):
    # A chain: each node shares a prefix with the next one only. Beside it, a set that fits one block.
    chain = [(i, f"{i + step}") for i in range(40) for step in (0, 1)]
    shared = spark.createDataFrame([*chain, (100, "x"), (101, "x"), (102, "x")], "node long, prefix string")
    nodes = [(i, 0, 9, f"{i:02}") for i in range(40)] + [(i, 100, 9, "same") for i in (100, 101, 102)] + [(200, 200, 9, "alone")]
    candidates = spark.createDataFrame(nodes, "node long, component long, size int, label string")
    rows = {r.node: r for r in near_duplicates.place_in_blocks(candidates, shared, 4).collect()}
    assert len(rows) == 43
    assert {(rows[i].at, tuple(rows[i].others)) for i in (100, 101, 102)} == {(0, (0,))}
    for i in range(39):
        assert rows[i + 1].at in rows[i].others and rows[i].at in rows[i + 1].others
    blocks = {rows[i].at: rows[i].others for i in range(40)}
    assert len(blocks) == 10  # full ones, though the rows are sorted in more partitions than that would need
    assert max(len(others) for others in blocks.values()) == 3
    long_texts = near_duplicates.place_in_blocks(candidates, shared, 100, block_bytes=20)
    assert long_texts.groupBy("component", "at").count().agg({"count": "max"}).first()[0] == 3  # begin at 0, 9 and 18


def test_similar_texts_of_a_corpus_are_found(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    texts = {r.text for r in documents.collect() if r.text}
    sets = {t: grams(t) for t in texts}
    links = {t: sum(len(s & o) >= 0.8 * len(s | o) for u, o in sets.items() if u != t and s and o) for t, s in sets.items()}
    got = near_duplicates.join_similar_texts(documents).join(documents, "doc_id").collect()
    assert all(r.n_links == links.get(r.text, 0) for r in got)


def test_top_vectors_match_all_scores(spark):
    numbers = np.random.default_rng(5)
    rows = [(i, numbers.normal(size=8).round(3).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, [0.0] * 8), (2005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = vector_search.whole_vectors(table)
    found = vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=5, pivots=9, ring=16, shard_rings=3, query_block=7)
    whole = {i: np.pad(np.floor(256 * np.array(v)), (0, 8 - len(v))) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in sorted(i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == want


def test_equal_vectors_with_repeated_ids_all_count(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in (1, 1, 2, 2, 3, 4, 5)] + [(9, [0.0, 1.0])], "vec_id long, vector array<double>")
    found = vector_search.top_k(vectors, vectors.where("vec_id = 1"), k=5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 5), (2, 5), (3, 5), (4, 5), (5, 5)]


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    vectors = vector_search.whole_vectors(table)
    assert vector_search.top_k(vectors, vectors.where("vec_id = 0")).count() == 1
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


PAGES = [
    (1, "http://a.example/", "<p>same</p>"), (2, "http://b.example/ü x\r\ny", "<p>same</p>"), (3, None, ""), (4, "http://c.example/", None),
    (5, "http://d.example/", "é\r\n\r\nWARC/1.1\r\n" * 3), (6, "http://e.example/", "<p>same</p>"), (7, "http://f.example/", "x" * 300_000),
]


def test_archives_come_back(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "warc"), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    originals = {(h or ""): i for i, _, h in PAGES}
    assert len(got) == len(PAGES)
    for page, _, html in PAGES:
        row, payload, original = got[page], (html or "").encode(), originals[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == b32encode(sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if page == original else ("revisit", original))
        assert row.payload is None if page != original else bytes(row.payload) == payload
    chosen = warc.read_records(index.where("url like '%d.example%'"), gap=0).collect()
    assert [r.page_id for r in chosen] == [5]


def test_small_payloads_can_be_stored_each_time(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), str(tmp_path / "index"), same_from=5)
    got = {r.page_id: r.record_type for r in warc.read_records(spark.read.parquet(str(tmp_path / "index"))).collect()}
    assert got == {1: "revisit", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response", 7: "response"}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"), str(tmp_path / "index"))
    assert warc.read_records(spark.read.parquet(str(tmp_path / "index"))).count() == 0
