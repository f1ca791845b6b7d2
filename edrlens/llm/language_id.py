"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its two- and three-letter groups, hashed into a fixed number of
slots, weighted by TF-IDF and scaled to length one. Each language has several centroids,
found by clustering, since one language can have several styles. The nearest centroid by
cosine names the language. A text that is farther from it than texts of its length were in
training is rejected: it is likely in none of the known languages.

Document frequencies cover all labelled texts. Clusters are fitted on a bounded sample,
``sample_per_language`` texts for each language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm import text_arrays
from edrlens.llm.columns import map_texts

SLOTS = 4096
#: Texts counted at once. Each takes a row of all slots, however short it is.
_ROWS = 256
_BANDS = 12
UNKNOWN = "und"

#: Letters in lower case; all else becomes a blank. Bytes outside ASCII count as letters.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)


def count_groups(texts: pa.Array) -> np.ndarray:
    """How often each slot's letter groups occur in each text."""
    data, offsets = text_arrays.utf8_column(texts)
    rows = len(offsets) - 1
    counts = np.zeros(rows * SLOTS, np.float32)
    letters = _LETTER[data].astype(np.uint32)
    base = np.repeat(np.arange(rows, dtype=np.int64) * SLOTS, np.diff(offsets))
    for size in (2, 3):
        if len(letters) < size:
            continue
        code = letters[: len(letters) - size + 1].copy()
        for k in range(1, size):
            code = code * np.uint32(256) + letters[k : len(letters) - size + 1 + k]
        blank = np.uint32(int.from_bytes(b" " * size, "big"))
        within = base[: len(code)] == base[size - 1 :]
        slot = ((code * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(20)).astype(np.int64)
        places = (slot + base[: len(code)])[within & (code != blank)]
        counts += np.bincount(places, minlength=len(counts)).astype(np.float32)
    return counts.reshape(rows, SLOTS)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    out = np.log1p(counts) * weights
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _band(counts: np.ndarray) -> np.ndarray:
    """Texts of similar length, by powers of two of their letter groups."""
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), _BANDS - 1)


def cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Centroids of length one by k-means on cosine, started from texts far from each other."""
    centroids = vectors.mean(axis=0, keepdims=True)
    near = vectors @ centroids[0]
    chosen = []
    for _ in range(min(clusters, len(vectors))):
        far = int(near.argmin())
        chosen.append(vectors[far])
        near = np.maximum(near, vectors @ vectors[far])
    centroids = np.array(chosen)
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


class LanguageModel(NamedTuple):
    """Fitted centroids: their language, direction and least similarity per length band."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and rejection of each text.

        Texts that are NULL or have no letter are unknown, with cosine 0, and rejected.
        """
        data, offsets = text_arrays.utf8_column(texts)
        plain = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        seen = np.r_[0, np.cumsum(plain)]
        lettered = seen[offsets[1:]] > seen[offsets[:-1]]
        for row in np.flatnonzero(~lettered & (np.diff(offsets) > 0)).tolist():
            lettered[row] = any(map(str.isalpha, texts[row].as_py()))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        counts = count_groups(texts)
        cosines = _vectors(counts, self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0.0)
        rejected = ~lettered | (score < self.floors[best, _band(counts)])
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
        return names, score.astype(float), rejected


def fit_languages(
    labelled: DataFrame,
    clusters: int = 4,
    sample_per_language: int = 500,
    slack: float = 0.4,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Learn a model from texts with a known language; rows without text or language are left out.

    A text is rejected later if its cosine is below ``slack`` times the lowest percentile of
    training texts of its length. The sample takes texts in the order of a hash of their id.
    Without labelled rows, the model calls every text unknown.
    """
    known = labelled.select(
        F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang")
    ).where(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def frequencies(batches):
        total, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            texts = batch.column(0)
            for first, last in text_arrays.slices(text_arrays.utf8_column(texts)[1], 1 << 20, _ROWS):
                total += (count_groups(texts.slice(first, last - first)) > 0).sum(axis=0)
                rows += last - first
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1)), pa.array(np.r_[total, rows])], ["slot", "n"])

    found = known.select("text").mapInArrow(frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(SLOTS + 1)
    frequency[[r.slot for r in found]] = [r.n for r in found]
    weights = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1).astype(np.float32)

    # First within 64 parts of a language, so that no task gets all rows of a common one.
    chosen = known.select("id", "lang", F.xxhash64("id").alias("order"), F.pmod(F.hash("id"), F.lit(64)).alias("part"))
    for keys in (["lang", "part"], ["lang"]):
        first = F.row_number().over(Window.partitionBy(*keys).orderBy("order", "id"))
        chosen = chosen.withColumn("at", first).where(F.col("at") <= sample_per_language).drop("at")
    sample = known.join(F.broadcast(chosen.select("id", "lang")), ["id", "lang"], "left_semi")

    def fit(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
        parts = text_arrays.slices(text_arrays.utf8_column(texts)[1], 1 << 20, _ROWS)
        counts = np.concatenate([count_groups(texts.slice(a, b - a)) for a, b in parts])
        vectors = _vectors(counts, weights)
        centroids = cluster(vectors, clusters).astype(np.float32)
        near, band = (vectors @ centroids.T).max(axis=1), _band(counts)
        floors = np.zeros(_BANDS, np.float32)
        for b in np.unique(band).tolist():
            floors[b] = slack * np.quantile(near[band == b], 0.01)
        name = table.column("lang")[0].as_py()
        return pa.table({"lang": [name] * len(centroids), "centroid": [c.tobytes() for c in centroids], "floors": [floors.tobytes()] * len(centroids)})

    fitted = sample.select("lang", "text").groupBy("lang").applyInArrow(fit, "lang string, centroid binary, floors binary").collect()
    fitted.sort(key=lambda r: (r.lang, r.centroid))
    matrix = [np.frombuffer(r.centroid, np.float32) for r in fitted]
    floors = [np.frombuffer(r.floors, np.float32) for r in fitted]
    return LanguageModel(
        [r.lang for r in fitted], weights, np.array(matrix).reshape(-1, SLOTS), np.array(floors).reshape(-1, _BANDS)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    keep: list[str] | None = None,
    text: str = "text",
    names: tuple[str, str, str] = ("lang_pred", "score", "rejected"),
) -> DataFrame:
    """The columns ``keep`` (default: all) with language, cosine and rejection under ``names``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: dict(zip(names, shared.value.predict(texts), strict=True))

    added = dict(zip(names, (T.StringType(), T.DoubleType(), T.BooleanType()), strict=True))
    return map_texts(documents, start, added, documents.columns if keep is None else keep, text, 1 << 20, _ROWS)


def keep_known_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` without the rejected ones; columns stay as they are."""
    names = ("__language", "__cosine", "__rejected")
    found = identify_languages(documents, model, None, text, names)
    return found.where(~F.col("__rejected")).select(*(F.col(f"`{c}`") for c in documents.columns))
