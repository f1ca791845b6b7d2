"""Streamed sessions and retries against the batch results, over several files and restarts. Records are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from compare import assert_same_rows, cell, duck
from test_streaming import land_in_arrival_order, move_piece

from edrlens import jobs, workspace
from edrlens import schemas as S
from edrlens.plans import usage
from edrlens.streaming import queries as streaming
from edrlens.streaming import timelines

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def record(number, minutes, subscriber, url="http://a/b/c", code="200"):
    time = START + dt.timedelta(minutes=minutes)
    return (number, time, time, time.hour, time.minute, None, None, subscriber, None, url, None, code, 5, number)


def run(spark, start, batches, **options):
    """Land each batch as a file and run the stream until it has read it, from one checkpoint."""
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    table, ck = f"{workspace.run_database(spark, 'timelines')}.found", workspace.new_run_dir(spark, "ck")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, S.EDR_SCHEMA).coalesce(1).write.parquet(f"{landing}/edr-{i}.parquet")
        query = start(streaming.edr_stream(spark, landing), table, ck, **options)
        query.awaitTermination()
    return spark.table(table), query


def test_sessions_close_like_the_batch_report(spark):
    numbers = random.Random(3)
    rows = [record(i, t, numbers.choice(["a", "b", "c", None])) for i, t in enumerate(sorted(numbers.choices(range(2_000), k=150)))]
    # Records exactly 30 minutes apart are in one session.
    rows += [record(900, 2_100, "d"), record(901, 2_130, "d"), record(902, 2_161, "d")]
    last = [record(999, 9_000, "z")]
    found, _ = run(spark, timelines.subscriber_sessions, [rows[:60], rows[60:110], rows[110:], last], lateness="10 minutes")
    want = usage.subscriber_sessions(spark.createDataFrame(rows, S.EDR_SCHEMA))
    got = found.select(*want.columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))


def test_failures_are_mended_once_and_state_is_dropped(spark):
    rows = [
        record(1, 0, "a", code="503"), record(2, 3, "a"), record(3, 4, "a"),  # mended, though twice followed
        record(4, 10, "a", code="404"), record(5, 16, "a"),  # too late
        record(6, 20, "a", code="500"), record(7, 21, "b"), record(8, 21, "a", url="http://other"),  # another subscriber, another URL
        record(9, 30, "a", code="500"), record(10, 35, "a"),  # just in time
        record(11, 40, None, code="500"), record(12, 41, None), record(13, 50, "a", url=None, code="500"), record(14, 51, "a", url=None),
        record(15, 60, "a", code="500"), record(16, 60, "a"),  # not after it
    ]
    found, query = run(spark, timelines.mended_failures, [rows[:4], rows[4:9], rows[9:], [record(99, 5_000, "z")]], lateness="10 minutes")
    assert sorted(r.edr_id for r in found.collect()) == [1, 9]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retries_match_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(jobs.streaming_retries(spark, path), duck(path).sql(jobs.STREAMING_RETRIES_SQL))


def test_closed_sessions_of_real_traffic_equal_the_batch_report(spark, sf0001):
    """Files land in arrival order, and no record is later than the watermark allows."""
    _, pieces = land_in_arrival_order(spark, sf0001, 3)
    landing = tempfile.mkdtemp(prefix="edrlens-landing-")
    table, ck = f"{workspace.run_database(spark, 'sessions')}.found", workspace.new_run_dir(spark, "ck")
    for i, piece in enumerate(pieces):
        move_piece(piece, landing, f"edr-{i}.parquet")
        timelines.subscriber_sessions(streaming.edr_stream(spark, landing), table, ck, "2 days").awaitTermination()
    edr = jobs.load_edr(spark, sf0001)
    closed = edr.selectExpr("max(event_time) - interval 2 days 30 minutes").first()[0]
    batch = usage.subscriber_sessions(edr)
    want = batch.where(batch.session_end < closed)
    got = spark.table(table).select(*batch.columns)
    assert got.count() > 0
    assert sorted(repr(tuple(map(cell, r))) for r in got.collect()) == sorted(repr(tuple(map(cell, r))) for r in want.collect())
