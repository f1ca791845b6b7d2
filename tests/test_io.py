"""Round trips of the readers and table writers, each in a fresh folder."""

from __future__ import annotations

import os
import tempfile

from edrlens import jobs, sinks, workspace
from edrlens.operators import gateway_map
from edrlens.sources import read_gateway_xml, read_lookup_csv


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="edrlens-io-")


def test_lookup_csv_file_with_mark_crlf_quotes_and_backslash(spark):
    path = os.path.join(fresh_dir(), "lookup.csv")
    text = (
        '﻿text/html,text\r\n'
        'text/html,text\r\n'
        '"image/x-a, image/png",image\r\n'
        '"text/plain; format=""flowed""",text\r\n'
        'app/back\\slash,application\r\n'
        ',none\r\n'
        'null,binary\r\n'
    )
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    got = sorted((tuple(r) for r in read_lookup_csv(spark, path).collect()), key=repr)
    assert got == sorted([
        ("text/html", "text"), ("text/html", "text"), ("image/x-a, image/png", "image"),
        ('text/plain; format="flowed"', "text"), ("app/back\\slash", "application"),
        (None, "none"), ("null", "binary"),
    ], key=repr)


def test_parsed_lookup_lines_equal_the_lookup(spark, sf001):
    parsed = jobs.scan_csv_lookup(spark, sf001)
    assert parsed.exceptAll(jobs.load_lookup(spark, sf001)).count() == 0
    assert jobs.load_lookup(spark, sf001).exceptAll(parsed).count() == 0


def test_gateway_xml_shapes_all_load_as_lists(spark):
    path = os.path.join(fresh_dir(), "ggsn.xml")
    with open(path, "w") as f:
        f.write(
            '<ggsns>\n'
            '  <ggsn name="GW_A" region="r1"><rule><condition value="10.0.0.1"/></rule>'
            '<rule><condition value="10.0.0.2"/></rule></ggsn>\n'
            '  <ggsn name="GW_B"><rule><condition value="10.0.0.2"/>'
            '<condition value="10.0.0.3"/></rule></ggsn>\n'
            '  <ggsn name="GW_C"></ggsn>\n'
            '  <ggsn name="GW_D"><rule><condition/></rule></ggsn>\n'
            '</ggsns>\n'
        )
    rules = read_gateway_xml(spark, path)
    flat = sorted((tuple(r) for r in gateway_map(rules).collect()), key=repr)
    assert flat == sorted([("GW_A", "10.0.0.1"), ("GW_A", "10.0.0.2"), ("GW_B", "10.0.0.2"),
                           ("GW_B", "10.0.0.3"), ("GW_D", None)], key=repr)
    assert rules.where("prefix_name = 'GW_C'").first().rule is None


def test_parsed_xml_elements_equal_the_rules(spark, sf001):
    parsed = jobs.scan_xml_gateways(spark, sf001)
    rules = jobs.load_gateway_rules(spark, sf001)
    assert parsed.exceptAll(rules).count() == 0 and rules.exceptAll(parsed).count() == 0


def test_append_twice_doubles_and_partition_overwrite_keeps_one_copy(spark, sf0001):
    from edrlens.plans import reports

    report = reports.tonnage_per_domain(jobs.load_edr(spark, sf0001))
    n = report.count()
    db = workspace.run_database(spark, "io_test")
    for _ in range(2):
        sinks.append_partitioned(report, f"{db}.appended", ["hour", "minute"])
    assert spark.table(f"{db}.appended").count() == 2 * n
    for _ in range(2):
        sinks.overwrite_partitions(report, f"{db}.replaced", ["hour", "minute"])
    assert spark.table(f"{db}.replaced").count() == n
    one_minute = report.where("hour = 0 AND minute = 3")
    sinks.overwrite_partitions(one_minute, f"{db}.replaced", ["hour", "minute"])
    assert spark.table(f"{db}.replaced").count() == n
    cols = spark.table(f"{db}.appended").columns
    assert cols[-2:] == ["hour", "minute"]


def test_year_partitioned_insert_appends(spark, sf0001):
    edr = jobs.load_edr(spark, sf0001)
    table = f"{workspace.run_database(spark, 'year_test')}.by_year"
    sinks.insert_year_partitioned(edr, table)
    sinks.insert_year_partitioned(edr, table)
    stored = spark.table(table)
    assert stored.count() == 2 * edr.count()
    assert stored.columns[-1] == "year"
    assert stored.where("year IS NULL").count() == 0


def test_edr_partitioned_append_keeps_null_time_keys(spark, odd_dir):
    back = jobs.edr_partitioned_append(spark, odd_dir)
    edr = jobs.load_edr(spark, odd_dir)
    assert back.count() == edr.count()
    assert back.where("hour IS NULL").count() == edr.where("hour IS NULL").count()


def test_validation_splits_into_clean_and_quarantine(spark, odd_dir):
    checked = jobs.edr_validation_quarantine(spark, odd_dir)
    assert checked.count() == jobs.load_edr(spark, odd_dir).count()
    assert checked.where("valid AND size(reasons) > 0").count() == 0
    assert checked.where("NOT valid AND size(reasons) = 0").count() == 0


def test_redelivery_dedup_keeps_the_earliest_copy(spark, odd_dir):
    edr = jobs.load_edr(spark, odd_dir)
    kept = jobs.edr_redelivery_dedup(spark, odd_dir)
    assert kept.count() == edr.select("edr_id").distinct().count()
    earliest = edr.groupBy("edr_id").agg({"ingest_time": "min"}).withColumnRenamed(
        "min(ingest_time)", "first"
    )
    joined = kept.join(earliest, "edr_id")
    assert joined.where("ingest_time != first").count() == 0


def test_orc_partitioned_append_round_trip(spark, sf0001):
    from edrlens.plans import reports

    report = reports.top_subscribers(jobs.load_edr(spark, sf0001))
    table = f"{workspace.run_database(spark, 'orc_test')}.edr_top_subs_table"
    sinks.append_partitioned(report, table, ["hour"], fmt="orc")
    back = spark.table(table)
    assert back.columns[-1] == "hour"
    got = sorted(tuple(r) for r in back.select(*report.columns).collect())
    assert got == sorted(tuple(r) for r in report.collect())
