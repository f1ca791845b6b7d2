"""Row selection and in-place column parsing over whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import schemas as S
from edrlens.functions import EDR_TEXT_TIME_FORMAT, parse_text_time


def keep_matching(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows whose ``column`` matches the Java regular expression ``pattern``.

    NULL values never match. The successful-hit rule is
    ``keep_matching(edr, "http_reply_code", r"\\A2[0-9][0-9]\\z")``.
    """
    return df.where(F.col(column).rlike(pattern))


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], fmt: str = EDR_TEXT_TIME_FORMAT
) -> DataFrame:
    """Parse each of ``columns`` from text of exactly ``fmt`` (UTC) into a timestamp.

    Columns keep their names and positions; text in any other form gives NULL. All
    columns are replaced in one projection.
    """
    return df.withColumns({c: parse_text_time(c, fmt) for c in columns})


def distinct_transactions(edr: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every transaction, once for rows equal in every column but the arrival time.

    Rows are compared by ``keep``, their id and a 64-bit digest of the other columns, so long URLs
    don't cross the network.
    """
    columns = [c for c in edr.columns if c != S.INGEST_TIME]
    # The hash skips NULLs, so it also takes in where they are.
    digest = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    compared = list(dict.fromkeys([S.EDR_ID, *keep]))
    return edr.select(*compared, digest.alias("_digest")).distinct().select(*keep)
