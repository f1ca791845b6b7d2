"""Enrichments: classify content types through the MIME lookup, flatten gateway rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.operators.aggregate import distinct_records
from edrlens.operators.joins import join_mime_lookup, with_mime_type

# Deduplication modes of the content-category reports.
DEDUPE_RECORDS = "records"  # collapse equal classified records (the reports' default)
DEDUPE_LOOKUP = "lookup"  # collapse repeated lookup rows only; every record counts
DEDUPE_MODES = (DEDUPE_RECORDS, DEDUPE_LOOKUP)


def gateway_map(rules: DataFrame) -> DataFrame:
    """Flatten parsed gateway rules to one ``(ggsn_name, ggsn_ip)`` row per condition.

    A gateway whose ``rule`` is NULL or empty gives no row; a rule with two conditions
    gives two; a condition without a value gives ``ggsn_ip`` NULL. Nothing is
    deduplicated, so repeated listings stay repeated.
    """
    rule = rules.select(F.col("prefix_name"), F.explode("rule").alias("_rule"))
    cond = rule.select(
        F.col("prefix_name"), F.explode(F.col("_rule").getField("condition")).alias("_cond")
    )
    return cond.select(
        F.col("prefix_name").alias(S.GGSN_NAME),
        F.col("_cond").getField("prefix_value").alias(S.GGSN_IP),
    )


def classify_content(
    edr: DataFrame,
    lookup: DataFrame,
    keep: Sequence[str] = (S.HOUR, S.MINUTE, S.SUBSCRIBER),
    dedupe: str = DEDUPE_RECORDS,
) -> DataFrame:
    """Replace each record's raw content type with its lookup category.

    Rows without a content type or with a type the lookup lacks are dropped; a type
    with two categories gives two rows. The output holds ``keep``, both byte counts and
    ``http_content_type`` = the category (case kept).

    With ``dedupe="records"`` rows equal in ``keep``, both byte counts, the normalised
    type and the category count once, even when they are distinct transactions. With
    ``dedupe="lookup"`` only repeated lookup rows are collapsed and every record counts.
    """
    if dedupe not in DEDUPE_MODES:
        raise ValueError(f"dedupe must be one of {DEDUPE_MODES}, got {dedupe!r}")
    typed = with_mime_type(edr).select(*keep, S.DOWNLINK, S.UPLINK, "mime_type")
    dim = lookup.select("mime", "category")
    if dedupe == DEDUPE_LOOKUP:
        dim = dim.distinct()
    joined = join_mime_lookup(typed, dim)
    identity = [*keep, S.DOWNLINK, S.UPLINK, "mime_type", "category"]
    if dedupe == DEDUPE_RECORDS:
        joined = distinct_records(joined, identity)
    return joined.select(
        *keep, S.DOWNLINK, S.UPLINK, F.col("category").alias(S.CONTENT_TYPE)
    )
