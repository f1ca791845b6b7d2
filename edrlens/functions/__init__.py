"""Column expressions: byte totals, URL domains, MIME normalisation, reply codes and times."""

from edrlens.functions.columns import (
    EDR_TEXT_TIME_FORMAT,
    is_success_code,
    is_successful_reply,
    is_valid_int,
    mime_base,
    normalize_mime,
    parse_text_time,
    strip_quotes,
    total_bytes,
    url_domain,
    utc_date,
    utc_hour,
    year_of,
)

__all__ = [
    "EDR_TEXT_TIME_FORMAT",
    "is_success_code",
    "is_successful_reply",
    "is_valid_int",
    "mime_base",
    "normalize_mime",
    "parse_text_time",
    "strip_quotes",
    "total_bytes",
    "url_domain",
    "utc_date",
    "utc_hour",
    "year_of",
]
