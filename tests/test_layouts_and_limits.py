"""Inputs of unusual layout or size: folders of files, long chains, many categories, half-made tables."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from edrlens import sinks
from edrlens.functions import parse_text_time
from edrlens.operators import components
from edrlens.plans import learn
from edrlens.streaming import queries


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_streams_read_a_file_and_a_folder_of_files(spark, sf0001, tmp_path, layout):
    source = sf0001
    rows = spark.read.parquet(f"{sf0001}/edr.parquet")
    if layout == "folder":
        source = str(tmp_path / "in")
        rows.repartition(3).write.parquet(f"{source}/edr.parquet")
    out = str(tmp_path / "out")
    stream = queries.edr_stream(spark, source).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c"))
    stream.trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == rows.count() > 0


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    names = list(range(200))
    random.Random(1).shuffle(names)
    rows = [(names[i], f"link{j}") for i in range(200) for j in (i, i + 1)] + [(900, "alone"), (None, "link3"), (901, None)]
    rounds = []
    frame = type(spark.range(0))
    seen = frame.isEmpty
    monkeypatch.setattr(frame, "isEmpty", lambda self: rounds.append(1) or seen(self))
    got = components.connected_components(spark.createDataFrame(rows, "node int, link string"), "node", "link")
    assert {r.node: r.component for r in got.collect()} == {i: 0 for i in range(200)} | {900: 900}
    assert len(rounds) <= 15


@pytest.mark.parametrize("kind", ["long", "string"])
def test_plans_of_a_component_search_stay_short(spark, monkeypatch, kind):
    joins = []
    frame = type(spark.range(0))
    save = frame.checkpoint

    def checkpoint(self, *args):
        joins.append(self._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return save(self, *args)

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    chain = spark.range(100).selectExpr(f"cast(id as {kind}) as node", "explode(array(id, id + 1)) as link")
    got = components.connected_components(chain, "node", "link")
    assert [r.component for r in got.select("component").distinct().collect()] == [0 if kind == "long" else "0"]
    assert max(joins) <= 3


@pytest.mark.parametrize("categories", [1, 1200])
def test_clusters_with_any_number_of_categories(spark, sf0001, categories):
    edr = spark.read.parquet(f"{sf0001}/edr.parquet")
    lookup = spark.read.parquet(f"{sf0001}/mime_lookup.parquet").where("mime is not null").select("mime").distinct()
    more = spark.range(categories).select(F.concat(F.lit("made/up"), "id").alias("mime"), F.concat(F.lit("c"), "id").alias("category"))
    table = lookup.withColumn("category", F.lit("c0")).union(more)
    found = learn.subscriber_usage_clusters(edr, table)
    assert found.count() == edr.where("radius_user_name is not null").select("radius_user_name").distinct().count()
    assert {r.top_category for r in found.select("top_category").distinct().collect()} <= {"c0", None}


def test_a_signed_longer_year_is_no_date(spark):
    texts = ["01/02/+12019 03:04:05", "01/02/2019 03:04:05", "01/02/2019 03:04:05\n", "1/2/2019 03:04:05"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_text_time("t").isNotNull()).collect()
    assert [r[0] for r in got] == [False, True, False, False]


def test_a_table_whose_first_write_stopped_can_be_used(spark, sf0001):
    edr = spark.read.parquet(f"{sf0001}/edr.parquet").select("edr_id", "event_time", "hour")
    table = f"default.stopped_{uuid.uuid4().hex}"
    failing = edr.withColumn("hour", F.when(F.col("edr_id") >= 0, F.raise_error(F.lit("stopped"))).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        sinks.append_partitioned(failing, table, ["hour"])
    sinks.append_partitioned(edr, table, ["hour"])
    assert spark.table(table).count() == edr.count()


def test_year_partitions_are_written_by_the_tasks_that_read(spark, sf0001):
    edr = spark.read.parquet(f"{sf0001}/edr.parquet")
    table = f"default.years_{uuid.uuid4().hex}"
    for copies in (1, 2):
        written = sinks.insert_year_partitioned(edr, table)
        assert "Exchange" not in written._jdf.queryExecution().executedPlan().toString()
        assert spark.table(table).count() == copies * edr.count()
