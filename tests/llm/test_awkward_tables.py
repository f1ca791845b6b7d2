"""Tables with NULLs in every column, repeated rows and ids, and column names that need care."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from edrlens.llm import near_duplicates, vector_search

TEXT = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi"
OTHER = "quite another text about the weather in spring and the rain that comes with it"
SCHEMA = "doc_id long, text string, lang string, node string, id string, `a.b` string, `class` int, stands int"
# The credential is made up for the test.
ROWS = [
    (None, TEXT), (None, TEXT), (None, None), (7, TEXT), (7, TEXT), (8, TEXT + " omega"), (8, OTHER), (9, None), (9, None),
    (10, ""), (11, "my password: hunter22 stays here"), (None, "a text that has no id"), (None, "a text that has no id"),
]


def documents(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "en", "x", None, "z", 1, None) for r in rows], SCHEMA)


def test_one_row_of_each_class_stays_though_ids_repeat(spark):
    kept = near_duplicates.keep_one_per_class(documents(spark))
    assert kept.columns == documents(spark).columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    want = [(None, None), (7, TEXT), (8, OTHER), (9, None), (9, None), *ROWS[9:12]]
    assert found == sorted(want, key=str)


def test_classes_of_rows_that_repeat_ids(spark):
    rows = near_duplicates.join_similar_texts(documents(spark)).collect()
    assert len(rows) == len(ROWS)
    found = sorted(((r.doc_id, r.class_id, r.n_links, r.n_copies) for r in rows if r.doc_id in (7, 8)), key=str)
    assert found == [(7, 7, 1, 4), (7, 7, 1, 4), (8, 7, 1, 1), (8, 8, 0, 1)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_awkward_and_empty_tables(spark, tmp_path, name, stage):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    items = spark.createDataFrame([(None, TEXT), (1, None), (1, "no such passage")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = stage(spark, documents(spark), str(tmp_path))
    assert found.where("doc_id = 11").count() == 1
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert found.schema.names == documents(spark).columns
    assert stage(spark, documents(spark, []), str(tmp_path)).count() == 0


def test_vectors_without_an_id_and_repeated_queries(spark):
    rows = [(None, [9.0, 9.0]), (None, None), (0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.top_k(vectors, vectors.where("vec_id = 0"), k=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 163840), (0, 2, 1, 163840)]
