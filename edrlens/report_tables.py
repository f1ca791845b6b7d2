"""Write the five report tables from EDRs, the lookup CSV and the gateway XML file.

This is the batch job a team schedules (``spark-submit edrlens/__main__.py`` with the
package on ``--py-files``, or ``python -m edrlens`` locally)::

    --edr-table raw.edr --lookup /ref/http_content_types.csv \\
        --gateways /ref/ggsn.xml --database reports --mode replace

All five reports are written unless ``--reports`` names some of them.
``--mode append`` adds every run's rows to the tables; ``--mode replace`` replaces only
the partitions a run yields, so a rerun or a restart after a failure leaves one copy.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edrlens import schemas as S
from edrlens import sinks
from edrlens.operators import DEDUPE_RECORDS, gateway_map
from edrlens.plans import reports
from edrlens.sources import read_edr, read_gateway_xml, read_lookup_csv, scan_table

# Report tables and their partition columns.
REPORT_TABLES = {
    "edr_tonnage_per_domain_table": [S.HOUR, S.MINUTE],
    "edr_tonnage_per_ggsn_table": [S.HOUR, S.MINUTE],
    "edr_tonnage_per_content_table": [S.HOUR, S.MINUTE],
    "edr_top_subs_table": [S.HOUR],
    "edr_top_content_type_table": [S.HOUR, S.MINUTE],
}


def build_reports(
    edr: DataFrame, lookup: DataFrame, gateways: DataFrame, dedupe: str = DEDUPE_RECORDS
) -> dict[str, DataFrame]:
    """The five reports, keyed by their table names (nothing is evaluated yet).

    ``edr`` needs the nine columns of :data:`edrlens.schemas.REPORT_COLUMNS` and no others.
    """
    return {
        "edr_tonnage_per_domain_table": reports.tonnage_per_domain(edr),
        "edr_tonnage_per_ggsn_table": reports.tonnage_per_gateway(edr, gateways),
        "edr_tonnage_per_content_table": reports.content_type_share(edr, lookup, dedupe),
        "edr_top_subs_table": reports.top_subscribers(edr),
        "edr_top_content_type_table": reports.top_content_types(edr, lookup, dedupe=dedupe),
    }


def write_reports(
    built: dict[str, DataFrame], database: str, mode: str = "append", fmt: str = "parquet"
) -> dict[str, int]:
    """Write each report to ``database.<table>``; returns how many rows each table was given."""
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', got {mode!r}")
    write = sinks.append_partitioned if mode == "append" else sinks.overwrite_partitions
    return {
        table: write(report, f"{database}.{table}", REPORT_TABLES[table], fmt) for table, report in built.items()
    }


def run(spark: SparkSession, argv: Sequence[str] | None = None) -> dict[str, int]:
    """Parse command-line arguments and write the chosen reports; returns the rows of each table."""
    parser = argparse.ArgumentParser(prog="edrlens", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--edr-table", help="catalog table holding the EDRs")
    source.add_argument("--edr-path", help="folder of EDR files")
    parser.add_argument("--edr-format", default="parquet", help="format of --edr-path files")
    parser.add_argument("--lookup", required=True, help="headerless MIME lookup CSV")
    parser.add_argument("--gateways", required=True, help="gateway rule XML file")
    parser.add_argument("--database", required=True, help="database of the report tables")
    parser.add_argument("--reports", nargs="+", choices=list(REPORT_TABLES), default=list(REPORT_TABLES),
                        help="tables to write; all by default")
    parser.add_argument("--mode", choices=["append", "replace"], default="append")
    parser.add_argument("--format", default="parquet", help="table format, e.g. parquet or orc")
    parser.add_argument("--dedupe", choices=["records", "lookup"], default=DEDUPE_RECORDS)
    args = parser.parse_args(argv)

    if args.edr_table:
        edr = scan_table(spark, args.edr_table)
    else:
        edr = read_edr(spark, args.edr_path, args.edr_format)
    lookup = read_lookup_csv(spark, args.lookup)
    gateways = gateway_map(read_gateway_xml(spark, args.gateways))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {args.database}")
    built = build_reports(edr, lookup, gateways, args.dedupe)
    built = {table: built[table] for table in args.reports}
    return write_reports(built, args.database, args.mode, args.format)
