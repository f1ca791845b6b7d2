"""The report-table job, run from files as a scheduled job would run it."""

from __future__ import annotations

import os
import tempfile

from edrlens import jobs, sinks, workspace
from edrlens.plans import reports
from edrlens.report_tables import REPORT_TABLES, build_reports, run, write_reports
from edrlens.sources import select_report_columns


def dimension_files(spark, sf0001) -> tuple[str, str]:
    folder = tempfile.mkdtemp(prefix="edrlens-files-")
    lookup_csv = os.path.join(folder, "lookup.csv")
    gateways_xml = os.path.join(folder, "ggsn.xml")
    # The lookup and gateway files are written from the given tables.
    lines = [r.line for r in spark.read.parquet(f"{sf0001}/mime_csv_lines.parquet").orderBy("line_no").collect()]
    with open(lookup_csv, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    elements = [r.xml for r in spark.read.parquet(f"{sf0001}/ggsn_xml.parquet").orderBy("seq").collect()]
    with open(gateways_xml, "w", encoding="utf-8") as f:
        f.write("<ggsns>\n" + "\n".join(elements) + "\n</ggsns>\n")
    return lookup_csv, gateways_xml


def test_reports_from_files_replace_twice_keeps_one_copy(spark, sf0001):
    lookup_csv, gateways_xml = dimension_files(spark, sf0001)
    args = ["--edr-path", f"{sf0001}/edr.parquet", "--lookup", lookup_csv,
            "--gateways", gateways_xml, "--database", "edrlens_report_tables_test"]
    written = run(spark, [*args, "--mode", "replace"])
    assert sorted(written) == sorted(REPORT_TABLES)
    run(spark, [*args, "--mode", "replace"])

    edr = jobs.load_edr(spark, sf0001)
    expected = reports.tonnage_per_domain(edr)
    table = spark.table("edrlens_report_tables_test.edr_tonnage_per_domain_table")
    assert table.count() == expected.count()
    assert table.select(*expected.columns).exceptAll(expected).count() == 0
    share = spark.table("edrlens_report_tables_test.edr_tonnage_per_content_table")
    assert share.count() == reports.content_type_share(edr, jobs.load_lookup(spark, sf0001)).count()
    assert written["edr_tonnage_per_domain_table"] == expected.count()


def test_one_report_from_a_table_of_nine_columns(spark, sf0001):
    lookup_csv, gateways_xml = dimension_files(spark, sf0001)
    db = workspace.run_database(spark, "one_report")
    edr = jobs.load_edr(spark, sf0001)
    sinks.write_table(select_report_columns(edr), f"{db}.edr")
    args = ["--edr-table", f"{db}.edr", "--lookup", lookup_csv, "--gateways", gateways_xml, "--database", db]
    written = run(spark, [*args, "--reports", "edr_top_subs_table"])
    assert written == {"edr_top_subs_table": reports.top_subscribers(edr).count()}
    assert {t.name for t in spark.catalog.listTables(db)} == {"edr", "edr_top_subs_table"}


def test_reports_without_groups_write_no_rows(spark, sf0001):
    db = workspace.run_database(spark, "empty_reports")
    edr = select_report_columns(jobs.load_edr(spark, sf0001)).where("false")
    built = build_reports(edr, jobs.load_lookup(spark, sf0001), jobs.load_gateway_map(spark, sf0001))
    assert write_reports(built, db) == dict.fromkeys(REPORT_TABLES, 0)
