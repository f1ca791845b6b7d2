"""Readers for the three inputs, always with a declared schema.

File readers (``read_*``) take a path; parsers (``parse_*``) take a DataFrame of raw
text, such as file lines landed in a table, and parse it with Spark's built-in
``from_csv`` / ``from_xml`` so the work is spread over the cluster like any column
expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrlens import schemas as S

# CSV options of the MIME lookup: no header, fields in double quotes may hold commas,
# a doubled quote inside them stands for one quote, and a backslash is plain text.
LOOKUP_CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_edr(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read EDR files with the declared EDR schema (no inference pass)."""
    return spark.read.schema(S.EDR_SCHEMA).format(fmt).load(path)


def scan_table(
    spark: SparkSession, table: str, columns: Sequence[str] = tuple(S.REPORT_COLUMNS)
) -> DataFrame:
    """Read a catalog table keeping only ``columns``, in that order.

    Only the listed columns reach the scan, and filters applied later are pushed into
    it by the optimizer.
    """
    return spark.table(table).select(*columns)


def select_report_columns(edr: DataFrame) -> DataFrame:
    """Keep the nine columns the reports use, in their fixed order."""
    return edr.select(*S.REPORT_COLUMNS)


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless MIME lookup CSV as ``(mime, category)`` strings.

    Spark's CSV reader drops the byte-order mark and the carriage returns of CRLF
    line ends; an empty field reads as NULL.
    """
    return spark.read.schema(S.LOOKUP_SCHEMA).options(**LOOKUP_CSV_OPTIONS).csv(path)


def parse_lookup_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse raw lookup lines (one CSV record each) into ``(mime, category)``.

    A leading byte-order mark and a trailing carriage return belong to no value and
    are cut before parsing. Repeated lines give repeated rows.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(line_col), "^﻿", ""), "\r$", "")
    parsed = F.from_csv(text, S.LOOKUP_DDL, {"escape": '"', "quote": '"'})
    return lines.select(parsed.alias("_r")).select(
        F.col("_r.mime").alias("mime"), F.col("_r.category").alias("category")
    )


def read_gateway_xml(spark: SparkSession, path: str) -> DataFrame:
    """Read the gateway rule XML: one row per ``<ggsn>`` element.

    ``rule`` and ``condition`` are declared as lists, so a file whose gateways have a
    single rule, or whose rules have a single condition, loads with the same shape.
    """
    return spark.read.schema(S.GATEWAY_SCHEMA).options(**S.GATEWAY_XML_OPTIONS).xml(path)


def parse_gateway_elements(elements: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse one ``<ggsn>`` element per row into ``(prefix_name, prefix_region, rule)``."""
    options = {k: v for k, v in S.GATEWAY_XML_OPTIONS.items() if k != "rowTag"}
    parsed = F.from_xml(F.col(xml_col), S.GATEWAY_SCHEMA, options)
    return elements.select(parsed.alias("_g")).select(
        *[F.col(f"_g.{f.name}").alias(f.name) for f in S.GATEWAY_SCHEMA.fields]
    )
