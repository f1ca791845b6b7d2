"""Streaming jobs: stopped and restarted from their checkpoints, they end like the batch reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from edrlens import jobs, sinks, workspace
from edrlens.plans import reports
from edrlens.streaming import changes
from edrlens.streaming import queries as streaming


def land_in_arrival_order(spark, data_dir: str, pieces: int) -> tuple[str, list[str]]:
    """Split the EDR table into ``pieces`` files by ingest time, in a staging folder."""
    staging = tempfile.mkdtemp(prefix="edrlens-landing-")
    edr = jobs.load_edr(spark, data_dir)
    bucket = F.ntile(pieces).over(
        __import__("pyspark.sql").sql.Window.orderBy("ingest_time", "edr_id")
    )
    staged = edr.withColumn("_piece", bucket)
    files = []
    for i in range(1, pieces + 1):
        out = os.path.join(staging, f"piece-{i}")
        staged.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(out)
        files.append(out)
    return staging, files


def move_piece(piece_dir: str, landing: str, name: str) -> None:
    part = [f for f in os.listdir(piece_dir) if f.endswith(".parquet")][0]
    os.link(os.path.join(piece_dir, part), os.path.join(landing, name))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restarted_domain_stream_equals_batch_report(spark, sf0001):
    _, pieces = land_in_arrival_order(spark, sf0001, 3)
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    db = workspace.run_database(spark, "stream_restart")
    table, ck = f"{db}.per_domain", workspace.new_run_dir(spark, "ck")
    for i, piece in enumerate(pieces):
        move_piece(piece, landing, f"edr-{i}.parquet")
        q = streaming.tonnage_per_domain(streaming.edr_stream(spark, landing), table, ck)
        q.awaitTermination()
    got = streaming.current_tonnage_per_domain(spark.table(table))
    assert sorted_rows(got) == sorted_rows(reports.tonnage_per_domain(jobs.load_edr(spark, sf0001)))


def test_restarted_dedup_stream_writes_each_id_once(spark, odd_dir):
    _, pieces = land_in_arrival_order(spark, odd_dir, 3)
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    db = workspace.run_database(spark, "dedup_restart")
    table, ck = f"{db}.clean", workspace.new_run_dir(spark, "ck")
    for i, piece in enumerate(pieces):
        move_piece(piece, landing, f"edr-{i}.parquet")
        streaming.dedup_edr(streaming.edr_stream(spark, landing), table, ck).awaitTermination()
        # A second start with nothing new changes nothing.
        streaming.dedup_edr(streaming.edr_stream(spark, landing), table, ck).awaitTermination()
    clean = spark.table(table)
    edr = jobs.load_edr(spark, odd_dir)
    assert clean.count() == edr.select("edr_id").distinct().count()
    earliest = edr.groupBy("edr_id").agg(F.min("ingest_time").alias("first"))
    assert clean.join(earliest, "edr_id").where("ingest_time != first").count() == 0


def test_restarted_top_subscribers_stream_equals_batch_report(spark, sf0001):
    _, pieces = land_in_arrival_order(spark, sf0001, 2)
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    db = workspace.run_database(spark, "top_restart")
    ck = workspace.new_run_dir(spark, "ck")
    for i, piece in enumerate(pieces):
        move_piece(piece, landing, f"edr-{i}.parquet")
        streaming.top_subscribers(
            streaming.edr_stream(spark, landing), f"{db}.top", ck
        ).awaitTermination()
    got = streaming.current_top_subscribers(spark.table(f"{db}.top")).select("hour", *reports.SET_COLUMNS)
    assert sorted_rows(got) == sorted_rows(reports.top_subscribers(jobs.load_edr(spark, sf0001)))


def test_ingest_stream_keeps_every_row(spark, odd_dir):
    got = jobs.streaming_edr_ingest(spark, odd_dir)
    assert got.count() == jobs.load_edr(spark, odd_dir).count()
    assert got.columns[-1] == "event_date"


def test_windowed_gateway_stream_drops_only_late_rows(spark, sf0001):
    got = jobs.streaming_windowed_gateway_tonnage(spark, sf0001)
    assert set(got.columns) == {"window_start", "window_end", "ggsn_name", "tonnage"}
    per_window = got.groupBy("window_start", "ggsn_name").count()
    assert per_window.where("count > 1").count() == 0


def test_restarted_top_content_types_stream_equals_batch_report(spark, sf0001):
    from edrlens.operators import DEDUPE_LOOKUP

    _, pieces = land_in_arrival_order(spark, sf0001, 3)
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    db = workspace.run_database(spark, "top_types_restart")
    ck = workspace.new_run_dir(spark, "ck")
    lookup = jobs.load_lookup(spark, sf0001)
    for i, piece in enumerate(pieces):
        move_piece(piece, landing, f"edr-{i}.parquet")
        streaming.top_content_types(
            streaming.edr_stream(spark, landing), lookup, f"{db}.top", ck
        ).awaitTermination()
    got = streaming.current_top_content_types(spark.table(f"{db}.top")).select("hour", "minute", "radius_user_name", *reports.SET_COLUMNS)
    want = reports.top_content_types(jobs.load_edr(spark, sf0001), lookup, dedupe=DEDUPE_LOOKUP)
    assert sorted_rows(got) == sorted_rows(want)


def test_restarted_content_share_stream_equals_batch_report(spark, sf0001):
    from edrlens.operators import DEDUPE_LOOKUP

    _, pieces = land_in_arrival_order(spark, sf0001, 3)
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    db = workspace.run_database(spark, "share_restart")
    ck = workspace.new_run_dir(spark, "ck")
    lookup = jobs.load_lookup(spark, sf0001)
    for i, piece in enumerate(pieces):
        move_piece(piece, landing, f"edr-{i}.parquet")
        streaming.content_type_share(
            streaming.edr_stream(spark, landing), lookup, f"{db}.share", ck
        ).awaitTermination()
    cols = ["hour", "minute", "domain_name", "http_content_type", "tonnage", "percent_tonnage"]
    got = streaming.current_content_type_share(spark.table(f"{db}.share")).select(*cols)
    want = reports.content_type_share(jobs.load_edr(spark, sf0001), lookup, DEDUPE_LOOKUP)
    rounded = [(*r[:5], None if r[5] is None else round(r[5], 9)) for r in sorted_rows(got)]
    expected = [(*r[:5], None if r[5] is None else round(r[5], 9)) for r in sorted_rows(want)]
    assert rounded == expected


def test_windowed_gateway_stream_drops_rows_behind_the_watermark(spark):
    import datetime

    from edrlens import schemas as S
    from edrlens.operators import gateway_map

    # Made-up records on one listed gateway IP, landed as three files in arrival order.
    def rec(i, minute, down):
        t = datetime.datetime(2026, 11, 2, 10, 0, tzinfo=datetime.timezone.utc) + datetime.timedelta(minutes=minute)
        return (i, t, t, 10, minute % 60, None, None, "s1", "10.0.0.1", None, None, "200", down, 0)

    batches = [
        [rec(1, 5, 100), rec(2, 30, 10)],   # watermark moves to 10:20
        [rec(3, 5, 7), rec(4, 25, 1)],      # 10:05 is behind the watermark: dropped
        [rec(5, 60, 1)],                    # moves the watermark past 10:26
    ]
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    rules = spark.createDataFrame([("GW_A", None, [([("10.0.0.1",)],)])], S.GATEWAY_SCHEMA)
    db = workspace.run_database(spark, "watermark")
    table, ck = f"{db}.windows", workspace.new_run_dir(spark, "ck")
    for i, rows in enumerate(batches):
        out = os.path.join(tempfile.mkdtemp(prefix="edrlens-piece-"), "p")
        spark.createDataFrame(rows, S.EDR_SCHEMA).coalesce(1).write.parquet(out)
        move_piece(out, landing, f"edr-{i}.parquet")
        streaming.windowed_gateway_tonnage(
            streaming.edr_stream(spark, landing), gateway_map(rules), table, ck
        ).awaitTermination()
    got = {r.window_start.strftime("%H:%M"): r.tonnage for r in spark.table(table).collect()}
    assert got["10:05"] == 100
    assert got["10:25"] == 1
    assert got["10:30"] == 10


def made_up_records(spark, rows, path):
    """Write made-up records (id, domain, bytes) of one minute as one EDR file."""
    import datetime

    from edrlens import schemas as S

    t = datetime.datetime(2026, 11, 2, 10, 0, tzinfo=datetime.timezone.utc)
    full = [(i, t, t, 10, 0, None, None, "s1", None, f"http://{d}/", None, "200", b, 0) for i, d, b in rows]
    spark.createDataFrame(full, S.EDR_SCHEMA).coalesce(1).write.parquet(path)


@pytest.mark.parametrize("moment", ["before the write", "while partitions are swapped", "after the write"])
def test_a_stopped_batch_is_replayed_without_loss(spark, tmp_path, monkeypatch, moment):
    landing, table = str(tmp_path), f"{workspace.run_database(spark, 'stopped')}.changes"
    ck = workspace.new_run_dir(spark, "ck")

    def run():
        streaming.tonnage_per_domain(streaming.edr_stream(spark, landing), table, ck).awaitTermination()

    made_up_records(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 4)], f"{landing}/edr-0.parquet")
    if moment != "before the write":
        run()
        made_up_records(spark, [(4, "a", 8)], f"{landing}/edr-1.parquet")
    insert = sinks.overwrite_partitions

    def stopping(rows, name, *args, **kwargs):
        if moment != "before the write":
            insert(rows, name, *args, **kwargs)
        if moment == "while partitions are swapped":
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (part = 'batch-1')")
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "overwrite_partitions", stopping)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    got = {r.domain_name: (r.tonnage, r.url_hits_count) for r in streaming.current_tonnage_per_domain(spark.table(table)).collect()}
    assert got == {"a": (1, 1) if moment == "before the write" else (9, 2), "b": (2, 1), "c": (4, 1)}


def test_folded_batches_keep_the_newest_rows(spark):
    table = f"{workspace.run_database(spark, 'folded')}.changes"
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [(None, 3)], [("b", 4)], [("a", None)]]
    frames = [spark.createDataFrame(rows, "k string, v long") for rows in batches]
    write = changes.write_changes(frames[0], table, ["k"], fold_after=2)
    for i, frame in enumerate(frames):
        write(frame, i)
    rows = spark.table(table)
    assert {(r.k, r.v, r.batch) for r in changes.latest_rows(rows, ["k"]).collect()} == {("a", None, 4), ("b", 4, 3), (None, 3, 2)}
    assert rows.select("part").distinct().count() == 2


def test_an_old_redelivery_adds_one_range_to_what_is_read(spark, tmp_path, monkeypatch):
    landing, table = str(tmp_path), f"{workspace.run_database(spark, 'ranges')}.clean"
    ck = workspace.new_run_dir(spark, "ck")
    read = []
    insert = sinks.append_partitioned

    def watched(rows, *args):
        read.append({f.split("id_range=")[1].split("/")[0] for f in rows.inputFiles() if "id_range=" in f})
        return insert(rows, *args)

    monkeypatch.setattr(sinks, "append_partitioned", watched)
    for n, ids in enumerate([range(0, 10), range(10, 20), range(20, 30), [3, 29, 30], [3, 38]]):
        made_up_records(spark, [(i, "a", 1) for i in ids], f"{landing}/edr-{n}.parquet")
        streaming.dedup_edr(streaming.edr_stream(spark, landing), table, ck, ids_per_range=10).awaitTermination()
    assert sorted(r.edr_id for r in spark.table(table).collect()) == [*range(31), 38]
    plans = [r for r in read if r]
    assert plans[-1] == {"0", "3"}
