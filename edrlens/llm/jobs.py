"""One job per corpus operator: ``(spark, data_dir)`` to a DataFrame.

``data_dir`` holds the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``embeddings``.
Jobs that need a tokenizer find its file in the folder that ``TOKENIZER_DIR`` names. Every job
covers its whole table and sums up what its operator found in a few columns that are easy to
compare: counts, checksums, and spans written as ``kind:start:end``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrlens.llm import decontamination, language_id, near_duplicates, personal_data, ranked_search, secrets, sentence_pieces
from edrlens.llm import token_codec, toxicity, vector_search, warc, whitening
from edrlens.workspace import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write the ids compressed, and read back each document's place and checksum."""
    path = new_run_dir(spark, "tokens")
    token_codec.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_codec.read_tokens(spark, path, with_ids=False)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    model = sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    return sentence_pieces.encode_and_check(_table(spark, data_dir, "documents"), model)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.fit_languages(documents.where(~_held_out()).select("doc_id", "text", "lang"))
    found = language_id.identify_languages(documents, model, keep=["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records as read back from them."""
    folder, index = new_run_dir(spark, "warc"), new_run_dir(spark, "warc-index")
    warc.write_archives(_table(spark, data_dir, "pages"), folder, index)
    return warc.read_records(spark.read.parquet(index), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are part of a benchmark passage, and of which items."""
    found = decontamination.scan_for_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind, a digest of the spans of these kinds, and all spans as text."""

    def written(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = written(F.filter("spans", lambda s: s["kind"].isin(*kinds)))
    return found.select("doc_id", *map(count, kinds), F.sha2(base, 256).alias("base_sha256"), written("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with terms that give away whose it is."""
    return _span_digest(personal_data.scan_personal_data(_table(spark, data_dir, "documents")), ("email", "ip", "card", "phone"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product, for every fiftieth one."""
    vectors = vector_search.whole_vectors(_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document and how many texts it is linked to."""
    return near_duplicates.join_similar_texts(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return _span_digest(secrets.scan_secrets(_table(spark, data_dir, "documents")), ("assign", "access", "hex"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of three quarters of them; the rest is held out."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    letters = toxicity.fit_letters(documents)
    model = toxicity.fit_toxicity(documents.where(~_held_out()).select("doc_id", "text"), labels, letters)
    found = toxicity.score_toxicity(documents, model, keep=["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight main components, scaled to equal variance: one row per vector and component."""
    found = whitening.whiten(whitening.fixed_point(_table(spark, data_dir, "embeddings")), components=8)
    explained = F.lit([float(v / found.total) if found.total else 0.0 for v in found.variances] or None).cast("array<double>")
    return found.vectors.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=20)
