"""Structured Streaming versions of the ingest, deduplication and traffic reports.

EDR files land in a folder; :func:`edr_stream` reads them as a stream with the declared
schema, a bounded number of files per micro-batch. Every writer takes a checkpoint
location: a query stopped at any point and started again with the same checkpoint neither
loses nor repeats rows.

* :func:`ingest_edr` appends raw records to a table partitioned by UTC event date
  (file sink, exactly once through its commit log).
* :func:`dedup_edr` appends each ``edr_id`` once, from its earliest delivery.
* The report streams keep a streaming aggregation's state and, per micro-batch, write the
  changed groups to a table (:mod:`edrlens.streaming.changes`). The ``current_*`` functions
  turn that table into the report; percents and rankings are computed there. No watermark is
  set, so late rows still update their (hour, minute) group.
* :func:`windowed_gateway_tonnage` aggregates one-minute event-time windows behind a
  ten-minute watermark and drops records later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edrlens import schemas as S
from edrlens import sinks
from edrlens.functions import is_successful_reply, total_bytes, url_domain, utc_date
from edrlens.operators import (
    join_gateway,
    row_count_at_most,
    join_mime_lookup,
    sum_by,
    top_n_members_fused,
    top_n_members_stacked,
    with_mime_type,
    with_percent_of_group,
)
from edrlens.plans import reports
from edrlens.plans.audits import earliest_delivery
from edrlens.streaming.changes import BATCH, latest_rows, write_changes

TIME_KEYS = [S.HOUR, S.MINUTE]
DOMAIN_KEYS = [*TIME_KEYS, S.DOMAIN]
CATEGORY_KEYS = [*DOMAIN_KEYS, S.CONTENT_TYPE]
GATEWAY_KEYS = [*TIME_KEYS, S.GGSN_NAME]
SUBSCRIBER_KEYS = [*TIME_KEYS, S.SUBSCRIBER]
# Partition column of the clean table that the dedup stream writes.
ID_RANGE = "id_range"


def edr_stream(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = "edr*.parquet",
    max_files_per_trigger: int = 16,
) -> DataFrame:
    """Stream the EDR files of ``landing_dir``, oldest first.

    What matches ``pattern`` may be a file or a folder of files, as Spark writes a table.

    ``max_files_per_trigger`` bounds each micro-batch, which keeps a backlog from
    arriving as one huge batch and bounds what the dedup stream broadcasts.
    """
    return (
        spark.readStream.schema(S.EDR_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{landing_dir.rstrip('/')}/{pattern}")
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


# ------------------------------------------------------------- ingest and dedup

def ingest_edr(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every streamed record plus ``event_date`` (UTC) to ``table``, partitioned by date."""
    rows = stream.withColumn("event_date", utc_date(S.EVENT_TIME))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("event_date")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.toTable(table)


def dedup_edr(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    ids_per_range: int = 100_000_000,
    max_batch_ids: int = 5_000_000,
    max_batch_ranges: int = 1_000,
) -> StreamingQuery:
    """Append each ``edr_id`` once to ``table``, taken from its earliest delivery.

    The table is partitioned by ranges of ``ids_per_range`` ids. Each micro-batch reads the stored
    ids of the ranges in which it has ids itself, so one very old redelivery adds a single range.
    Ids in no order touch every range. The batch's ids are broadcast if there are at most
    ``max_batch_ids``, and the stored ones are not shuffled then. A batch with more than
    ``max_batch_ranges`` ranges reads them all, with the same result.

    A stopped batch may have written some of its files. Partitions are looked up again at the
    start, so the replayed batch finds those ids and adds the rest.
    """
    id_range = F.floor(F.col(S.EDR_ID) / F.lit(ids_per_range)).cast("long")
    sinks.create_table(stream.withColumn(ID_RANGE, id_range), table, [ID_RANGE])
    stream.sparkSession.catalog.recoverPartitions(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = earliest_delivery(batch).withColumn(ID_RANGE, id_range).persist()
        stored = batch.sparkSession.table(table)
        ranges = [r[0] for r in first.select(ID_RANGE).distinct().limit(max_batch_ranges + 1).collect()]
        if len(ranges) <= max_batch_ranges:
            stored = stored.where(F.col(ID_RANGE).isin(ranges))
        ids = first.select(F.col(S.EDR_ID).alias("_id"))
        if row_count_at_most(ids, max_batch_ids):
            ids = F.broadcast(ids)
        seen = stored.select(F.col(S.EDR_ID).alias("_seen")).join(ids, F.col("_seen") == F.col("_id"), "left_semi")
        new = first.join(seen, F.col(S.EDR_ID) == F.col("_seen"), "left_anti")
        sinks.append_partitioned(new, table, [ID_RANGE])
        first.unpersist()

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


# ------------------------------------------------------------------ report streams

def _start_report(groups: DataFrame, keys: list[str], table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = groups.writeStream.outputMode("update").foreachBatch(write_changes(groups, table, keys))
    return _start(writer, checkpoint, available_now)


def tonnage_per_domain(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write the changes of the per-domain bytes and hits report to ``table``."""
    kept = stream.where(is_successful_reply(S.REPLY_CODE) & F.col(S.URL).isNotNull())
    groups = kept.groupBy(*TIME_KEYS, url_domain(S.URL).alias(S.DOMAIN)).agg(
        F.sum(total_bytes()).alias(S.TONNAGE), F.count(F.lit(1)).alias(S.HITS)
    )
    return _start_report(groups, DOMAIN_KEYS, table, checkpoint, available_now)


def current_tonnage_per_domain(changes: DataFrame) -> DataFrame:
    """The per-domain report as of the last finished batch."""
    return latest_rows(changes, DOMAIN_KEYS).drop(BATCH)


def tonnage_per_gateway(
    stream: DataFrame,
    gateways: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the changes of the per-gateway bytes report to ``table``."""
    rows = join_gateway(stream.select(*TIME_KEYS, S.GGSN_IP, total_bytes().alias(S.TOTAL)), gateways)
    groups = rows.groupBy(*GATEWAY_KEYS).agg(F.sum(S.TOTAL).alias(S.TONNAGE))
    return _start_report(groups, GATEWAY_KEYS, table, checkpoint, available_now)


def current_tonnage_per_gateway(changes: DataFrame) -> DataFrame:
    """The per-gateway report as of the last finished batch."""
    return latest_rows(changes, GATEWAY_KEYS).drop(BATCH)


def content_type_share(
    stream: DataFrame,
    lookup: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the changed bytes per domain-minute and content category to ``table``.

    Every record counts and only repeated lookup rows collapse (the batch report's
    ``dedupe="lookup"``): collapsing equal records across an unbounded stream would keep
    every record ever seen in the state store.
    """
    typed = with_mime_type(stream.where(F.col(S.URL).isNotNull())).select(
        *TIME_KEYS, url_domain(S.URL).alias(S.DOMAIN), "mime_type", total_bytes().alias(S.TOTAL)
    )
    joined = join_mime_lookup(typed, lookup.select("mime", "category").distinct())
    groups = joined.groupBy(*DOMAIN_KEYS, F.col("category").alias(S.CONTENT_TYPE)).agg(
        F.sum(S.TOTAL).alias(S.TONNAGE)
    )
    return _start_report(groups, CATEGORY_KEYS, table, checkpoint, available_now)


def current_content_type_share(changes: DataFrame) -> DataFrame:
    """The content-category share report as of the last finished batch."""
    rows = latest_rows(changes, CATEGORY_KEYS).drop(BATCH)
    return with_percent_of_group(rows, S.TONNAGE, DOMAIN_KEYS, S.PERCENT)


def top_subscribers(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write the changed byte sums per hour and subscriber to ``table``."""
    rows = stream.select(S.HOUR, S.SUBSCRIBER, S.DOWNLINK, S.UPLINK, total_bytes().alias(S.TOTAL))
    groups = sum_by(rows, [S.HOUR, S.SUBSCRIBER], reports.MEASURES)
    return _start_report(groups, [S.HOUR, S.SUBSCRIBER], table, checkpoint, available_now)


def current_top_subscribers(changes: DataFrame, n: int = 10) -> DataFrame:
    """The per-hour top-``n`` subscriber sets as of the last finished batch."""
    usage = latest_rows(changes.where(F.col(S.HOUR).isNotNull()), [S.HOUR, S.SUBSCRIBER])
    return top_n_members_stacked(usage, [S.HOUR], S.SUBSCRIBER, reports.SUM_MEASURES, n)


def top_content_types(
    stream: DataFrame,
    lookup: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the changed byte sums per subscriber-minute and content category to ``table``.

    As in :func:`content_type_share`, every record counts and only the lookup is deduplicated.
    """
    kept = stream.dropna(subset=SUBSCRIBER_KEYS)
    typed = with_mime_type(kept).select(*SUBSCRIBER_KEYS, S.DOWNLINK, S.UPLINK, "mime_type")
    joined = join_mime_lookup(typed, lookup.select("mime", "category").distinct())
    rows = joined.select(
        *SUBSCRIBER_KEYS, F.col("category").alias(S.CONTENT_TYPE), S.DOWNLINK, S.UPLINK,
        total_bytes().alias(S.TOTAL),
    )
    keys = [*SUBSCRIBER_KEYS, S.CONTENT_TYPE]
    return _start_report(sum_by(rows, keys, reports.MEASURES), keys, table, checkpoint, available_now)


def current_top_content_types(changes: DataFrame, n: int = 5) -> DataFrame:
    """The top-``n`` content categories per hour, minute and subscriber as of the last finished batch."""
    usage = latest_rows(changes, [*SUBSCRIBER_KEYS, S.CONTENT_TYPE])
    return top_n_members_fused(usage, SUBSCRIBER_KEYS, S.CONTENT_TYPE, reports.SUM_MEASURES, n)


def windowed_gateway_tonnage(
    stream: DataFrame,
    gateways: DataFrame,
    table: str,
    checkpoint: str,
    watermark: str = "10 minutes",
    window: str = "1 minute",
    available_now: bool = True,
) -> StreamingQuery:
    """Bytes per event-time window and gateway; records later than the watermark are dropped.

    Windows are written once, when the watermark passes their end (append mode), so
    the state holds only the windows still open.
    """
    rows = stream.select(S.EVENT_TIME, S.GGSN_IP, total_bytes().alias(S.TOTAL)).withWatermark(
        S.EVENT_TIME, watermark
    )
    joined = join_gateway(rows, gateways)
    agg = joined.groupBy(F.window(S.EVENT_TIME, window).alias("w"), S.GGSN_NAME).agg(
        F.sum(S.TOTAL).alias(S.TONNAGE)
    )
    out = agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        S.GGSN_NAME,
        S.TONNAGE,
    )
    writer = out.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.toTable(table)
