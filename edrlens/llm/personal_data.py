"""Find personal data, and terms that give away whose data it is.

E-mail and IP addresses, payment cards and phone numbers follow patterns. Beside them,
other words of a passage can reveal the same person: a word that hardly occurs except next
to one address identifies its owner even when the address itself is removed. For an
entity e and a term t the corpus gives, in documents, how often each occurs and how often
t stands near e. The disclosure of t is its pointwise mutual information with e as a share
of the information in e itself::

    log2(m * N / (n(e) * n(t))) / log2(N / n(e)),  m = n(e,t) * (1 - 2 ** -n(e,t))

It nears 1 where t occurs only near e. The factor allows for small counts: one meeting may as
well be chance and counts half, and each further one halves that doubt. Most personal data
occurs in one or two documents, so no number of meetings is too small to count. Terms at or above ``remove_at`` are to be removed, those
at or above ``generalise_at`` to be replaced by something more general.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrlens.llm import text_arrays
from edrlens.llm.columns import map_texts
from edrlens.workspace import new_run_dir

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: An address begins where a run of digits begins, so later digits of a run need no try.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

KINDS = ("email", "ip", "card", "phone", "generalise", "remove")


def _emails(text: str):
    """Matches of EMAIL, found from each @ so that long texts without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether the digits have a valid check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_personal_data(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the patterned data in a text by start, then kind. NULL has none."""
    if not text:
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(a, KINDS[k], b) for a, k, b in sorted(found)]


def _entity(text: str, start: int, end: int) -> int:
    return int.from_bytes(blake2b(text[start:end].lower().encode(), digest_size=8).digest(), "little", signed=True)


def _near_terms(text: str, spans, context: int) -> list[dict]:
    """Terms among the ``context`` words on either side of each span.

    Words that touch patterned data belong to it and are no terms, nor are words with digits
    or of fewer than three characters.
    """
    terms = []
    # The whole text is cut into words, since any number of other characters may stand between them.
    raw, offsets = text_arrays.utf8_column(pa.array([text], pa.string()))
    words = text_arrays.find_words(raw, offsets)
    lengths = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]  # characters before each byte
    begins, ends = lengths[words.start], lengths[words.end]
    for start, _, end in spans:
        before, after = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(begins, end))
        entity = _entity(text, start, end)
        for i in [*range(max(0, before - context), before), *range(after, min(after + context, len(begins)))]:
            a, b = int(begins[i]), int(ends[i])
            if b - a >= 3 and text[a:b].isalpha() and not any(a < e and b > s for s, _, e in spans):
                terms.append({"entity": entity, "term": int(words.hash[i].view(np.int64)), "start": a, "end": b})
    return terms


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())])
_TERM = T.StructType([T.StructField(c, T.LongType()) for c in ("entity", "term", "start", "end")])


def _term_counts(documents: DataFrame, text: str) -> DataFrame:
    """In how many documents each word occurs; counted per batch before any row moves."""

    def run(batches):
        for batch in batches:
            data, offsets = text_arrays.utf8_column(batch.column(0))
            for first, last in text_arrays.slices(offsets, 6 << 20):
                cut = offsets[first : last + 1]
                words = text_arrays.find_words(data[cut[0] : cut[-1]], cut - cut[0])
                order = np.argsort(words.hash, kind="stable")  # rows stay in order within a word
                term, row = words.hash[order], words.row[order]
                new = np.r_[True, (term[1:] != term[:-1]) | (row[1:] != row[:-1])][: len(term)]
                terms, counts = np.unique(term[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    counted = documents.select(F.col(f"`{text}`").cast("string")).mapInArrow(run, "term long, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("n_term"))


def scan_personal_data(
    documents: DataFrame,
    context: int = 5,
    generalise_at: float = 0.8,
    remove_at: float = 0.95,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Per document the ``spans`` of personal data: start, kind and end in characters.

    A term beside an entity of a single document can be revealing too, once the corpus is large
    enough to show that both are rare. NULL and empty texts have an empty list. Rows stay apart
    even if ids repeat.
    """
    spark = documents.sparkSession

    def start():
        def compute(texts):
            spans, terms = [], []
            for value in texts.to_pylist():
                found = find_personal_data(value)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                terms.append(_near_terms(value, found, context) if found else [])
            return {"spans": spans, "terms": terms}

        return compute

    found = map_texts(documents, start, {"spans": T.ArrayType(SPAN), "terms": T.ArrayType(_TERM)}, [doc_id], text)
    path = new_run_dir(spark, "personal-data")
    found.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    scanned = spark.read.parquet(path)

    near = scanned.select("row_key", F.explode("terms").alias("t")).select("row_key", "t.*")
    total = scanned.count()
    entities = near.groupBy("entity", "row_key").agg(F.lit(1).alias("one")).groupBy("entity").agg(F.count("one").alias("n_entity"))
    pairs = (
        near.groupBy("entity", "term", "row_key").agg(F.lit(1).alias("one"))
        .groupBy("entity", "term").agg(F.count("one").alias("n_pair"))
    )
    met = F.col("n_pair") * (1 - F.pow(F.lit(2.0), -F.col("n_pair")))
    shared = F.log2(met * F.lit(float(total)) / (F.col("n_entity") * F.col("n_term")))
    disclosure = shared / F.log2(F.lit(float(total)) / F.col("n_entity"))
    revealing = (
        pairs.join(entities, "entity").join(_term_counts(documents, text), "term")
        .where((F.col("n_entity") < total) & (disclosure >= generalise_at))
        .select("entity", "term", F.when(disclosure >= remove_at, "remove").otherwise("generalise").alias("kind"))
    )
    added = (
        near.join(revealing, ["entity", "term"])
        .groupBy("row_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    )
    spans = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(T.ArrayType(SPAN)))), _by_place)
    return scanned.join(added, "row_key", "left").select(doc_id, spans.alias("spans"))


def _by_place(a, b):
    """Order spans by start, then by the order of KINDS, then by end."""
    kinds = F.array(*map(F.lit, KINDS))

    def place(s):
        return F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"])

    return F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0)


def sanitise(documents: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the given spans replaced: terms to remove vanish, the rest becomes ``[KIND]``.

    ``spans`` comes from :func:`scan_personal_data`. Ids must be unique. A document without
    spans stays unchanged.
    """

    @F.udf(T.StringType(), useArrow=True)
    def replace(value, found):
        if not value or not found:
            return value
        parts, at = [], 0
        for s in found:
            if s["start"] >= at:
                parts += [value[at : s["start"]], "" if s["kind"] == "remove" else f"[{s['kind'].upper()}]"]
            at = max(at, s["end"])
        return "".join([*parts, value[at:]])

    found = spans.select(F.col(doc_id).alias("__id"), F.col("spans").alias("__spans")).where(F.size("spans") > 0)
    joined = documents.join(found, F.col(f"`{doc_id}`") == F.col("__id"), "left")
    return joined.withColumn(text, replace(F.col(f"`{text}`"), F.col("__spans"))).select(*(f"`{c}`" for c in documents.columns))
