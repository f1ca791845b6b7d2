"""Readers with declared schemas for EDRs, the MIME lookup and the gateway rules."""

from edrlens.sources.readers import (
    LOOKUP_CSV_OPTIONS,
    parse_gateway_elements,
    parse_lookup_lines,
    read_edr,
    read_gateway_xml,
    read_lookup_csv,
    scan_table,
    select_report_columns,
)

__all__ = [
    "LOOKUP_CSV_OPTIONS",
    "parse_gateway_elements",
    "parse_lookup_lines",
    "read_edr",
    "read_gateway_xml",
    "read_lookup_csv",
    "scan_table",
    "select_report_columns",
]
