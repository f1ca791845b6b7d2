"""Jobs that write into a database which earlier runs have used."""

from __future__ import annotations

import datetime
import uuid

import pytest

from edrlens import jobs, sinks
from edrlens import schemas as S
from edrlens.plans import records


@pytest.fixture
def database():
    return f"named_{uuid.uuid4().hex}"


@pytest.mark.parametrize("job", [jobs.edr_partitioned_append, jobs.edr_year_partitioned_store, jobs.top_subscribers])
def test_a_second_run_doubles_the_rows(spark, sf0001, database, job):
    once = job(spark, sf0001, database=database).count()
    assert job(spark, sf0001, database=database).count() == 2 * once > 0


def test_a_rerun_leaves_one_copy_and_other_partitions_alone(spark, sf0001, database):
    once = jobs.tonnage_per_domain_rerun(spark, sf0001, database=database)
    rows = once.count()
    other = spark.createDataFrame([(99, 0, "made.up", 1, 1)], once.schema)
    sinks.append_partitioned(other, f"{database}.edr_tonnage_per_domain_table", [S.HOUR, S.MINUTE])
    again = jobs.tonnage_per_domain_rerun(spark, sf0001, database=database)
    assert again.count() == rows + 1
    assert again.where("hour = 99").count() == 1


def test_the_enriched_store_keeps_one_copy_after_a_rerun(spark, odd_dir, database):
    once = sorted(map(repr, jobs.edr_enriched_store(spark, odd_dir, database=database).collect()))
    assert sorted(map(repr, jobs.edr_enriched_store(spark, odd_dir, database=database).collect())) == once


def test_contradictory_deliveries_are_set_aside(spark):
    # Made-up deliveries: (id, minutes until arrival, URL).
    start = datetime.datetime(2026, 11, 2, 10, 0, tzinfo=datetime.timezone.utc)
    deliveries = [
        (1, 0, "http://a/"), (1, 0, "http://a/"), (1, 5, "http://later/"),
        (2, 0, "http://b/"), (2, 0, None), (2, 9, "http://b/"),
        (3, 1, None),
    ]
    rows = [
        (i, start, start + datetime.timedelta(minutes=m), 10, 0, None, None, "s1", "10.0.0.1", url, '"Text/X";q', "200", 1, None)
        for i, m, url in deliveries
    ]
    edr = spark.createDataFrame(rows, S.EDR_SCHEMA)
    lookup = spark.createDataFrame([('text/x', "b"), ('text/x', "a"), ('text/x', None), (None, "c")], S.LOOKUP_SCHEMA)
    gateways = spark.createDataFrame([("G", "10.0.0.2"), (None, "10.0.0.1")], "ggsn_name string, ggsn_ip string")
    clean, contradictory = records.enriched_transactions(edr, lookup, gateways)
    got = {r.edr_id: (r.domain_name, r.successful, r.categories, r.ggsn_names) for r in clean.collect()}
    assert got == {1: ("a", True, ["a", "b"], []), 3: (None, True, ["a", "b"], [])}
    assert [r.edr_id for r in contradictory.collect()] == [2, 2, 2]
