"""Column expressions used by the reports.

Every function takes and returns a ``Column`` built from Spark's own expressions, so
the work stays inside whole-stage code generation and no row ever crosses into
Python. All of them are null-safe and never raise under ANSI mode: malformed text
gives ``NULL`` (or ``False`` for the flags) instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from edrlens import schemas as S

# The text layout of transaction_start_time / transaction_end_time.
EDR_TEXT_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total_bytes(down: str | Column = S.DOWNLINK, up: str | Column = S.UPLINK) -> Column:
    """Downlink plus uplink as a 64-bit sum; NULL when either side is NULL.

    Both sides are widened to ``bigint`` first, so transfers above 2 GiB never wrap.
    """
    return _col(down).cast("long") + _col(up).cast("long")


def url_domain(url: str | Column = S.URL) -> Column:
    """The third ``/``-separated piece of a URL, or ``''`` when there is none.

    This is the reports' notion of "domain": nothing is normalised, so case, port,
    credentials and a query glued to the host stay (``http://a.com?q=1`` gives
    ``a.com?q=1``), and a URL without a scheme yields its second path segment.
    """
    return F.split_part(_col(url), F.lit("/"), F.lit(3))


def mime_base(content_type: str | Column = S.CONTENT_TYPE) -> Column:
    """The content type lower-cased and cut before the first ``;``, untrimmed."""
    return F.substring_index(F.lower(_col(content_type)), ";", 1)


def strip_quotes(c: str | Column) -> Column:
    """Remove one leading and one trailing double quote, each independently."""
    c = _col(c)
    head_cut = F.when(c.startswith('"'), F.substring(c, 2, 1 << 30)).otherwise(c)
    return F.when(
        head_cut.endswith('"'), head_cut.substr(F.lit(1), F.length(head_cut) - 1)
    ).otherwise(head_cut)


def normalize_mime(content_type: str | Column = S.CONTENT_TYPE) -> Column:
    """The lookup key of a raw Content-Type header: :func:`mime_base`, then :func:`strip_quotes`."""
    return strip_quotes(mime_base(content_type))


def is_successful_reply(code: str | Column = S.REPLY_CODE) -> Column:
    """True for exactly three characters, ``2`` then two ASCII digits.

    ``2000``, ``+200``, ``0200``, `` 200`` and NULL are not successful; NULL yields NULL,
    which a filter treats as false.
    """
    return _col(code).rlike(r"\A2[0-9][0-9]\z")


def is_valid_int(code: str | Column = S.REPLY_CODE) -> Column:
    """True when the text is an optional sign and ASCII digits that fit 32 bits; never NULL.

    ``try_cast`` alone would accept blank-padded text, hence the pattern guard.
    """
    c = _col(code)
    return F.coalesce(c.rlike(r"\A[+-]?[0-9]+\z") & c.try_cast("int").isNotNull(), F.lit(False))


def is_success_code(code: str | Column = S.REPLY_CODE) -> Column:
    """True when :func:`is_valid_int` holds and the value lies in [200, 300); never NULL."""
    c = _col(code)
    return is_valid_int(c) & F.coalesce(c.try_cast("int").between(200, 299), F.lit(False))


def parse_text_time(c: str | Column, fmt: str = EDR_TEXT_TIME_FORMAT) -> Column:
    """Parse text of exactly ``fmt`` as a UTC wall-clock time; anything else gives NULL.

    The zone is fixed in the pattern, so the result does not depend on the session time
    zone, and invalid dates (30 February, hour 25) or unpadded fields give NULL. Each letter
    of ``fmt`` stands for one digit, so signs and longer years give NULL too.
    """
    digits = "".join("[0-9]" if letter.isalpha() else re.escape(letter) for letter in fmt)
    text = F.when(_col(c).rlike(rf"\A{digits}\z"), _col(c))
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_date(ts: str | Column = S.EVENT_TIME) -> Column:
    """The calendar date of an instant in UTC, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column = S.EVENT_TIME) -> Column:
    """The hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def year_of(ts: str | Column = S.EVENT_TIME) -> Column:
    """The calendar year of an instant in UTC, as an int partition value."""
    return F.year(utc_date(ts)).cast("int")
