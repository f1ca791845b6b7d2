"""Writers for partitioned report tables in the session catalog.

* :func:`append_partitioned` creates the table or appends to it; a rerun over the
  same input doubles its rows, as a plain append does.
* :func:`overwrite_partitions` replaces exactly the partitions the DataFrame yields and
  leaves the others alone, so a rerun (or a restart after a failed run) leaves one
  copy. Spark stages the files and swaps partitions at job commit. A run stopped before
  that changes nothing; one stopped during the swap must be run again.
* :func:`insert_year_partitioned` appends records to a table partitioned by the UTC
  calendar year of a timestamp column.

Before other writes, rows are rebalanced on the partition columns so each table partition
gets a few well-sized files instead of one file per task; adaptive execution splits a
partition that is too large. Both return the number of rows they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edrlens.functions import year_of


def _insert(df: DataFrame, table: str, rebalance_on: Sequence[str], overwrite: bool) -> int:
    """Insert ``df`` and count its rows on the way, in the tasks that write them."""
    rows = df.hint("rebalance", *rebalance_on) if rebalance_on else df
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=overwrite)
    return written.get.get("rows") or 0


def create_table(df: DataFrame, table: str, partition_cols: Sequence[str], fmt: str = "parquet") -> list[str]:
    """Create the empty table unless it exists; returns its columns in order.

    Creating it before any row is written means that a stopped first write leaves a table that
    later runs can use, not files without one.
    """
    fields = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema}
    ordered = [c for c in df.columns if c not in partition_cols] + list(partition_cols)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    df.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(fields[c] for c in ordered)}) USING {fmt}{parts}")
    return df.sparkSession.table(table).columns


def append_partitioned(
    df: DataFrame,
    table: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    rebalance: bool = True,
) -> int:
    """Create ``table`` partitioned by ``partition_cols`` in format ``fmt``, or append to it.

    Partition columns move to the end of the table's columns. With ``rebalance=False`` rows are
    written by the tasks that hold them.
    """
    columns = create_table(df, table, partition_cols, fmt)
    return _insert(df.select(*columns), table, partition_cols if rebalance else (), overwrite=False)


def overwrite_partitions(
    df: DataFrame,
    table: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    rebalance: bool = True,
) -> int:
    """Replace only the partitions of ``table`` that ``df`` yields (creating the table if needed).

    The insert runs with dynamic partition overwrite; the session's own setting is
    restored afterwards, so other writes on the same session should not run at the same
    moment.
    """
    spark = df.sparkSession
    columns = create_table(df, table, partition_cols, fmt)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        return _insert(df.select(*columns), table, partition_cols if rebalance else (), overwrite=True)
    finally:
        spark.conf.set(key, before)


def insert_year_partitioned(
    df: DataFrame,
    table: str,
    ts_col: str = "event_time",
    year_col: str = "year",
    fmt: str = "parquet",
) -> DataFrame:
    """Append ``df`` plus ``year`` (UTC year of ``ts_col``, last) to a year-partitioned table.

    Nearly all rows of a run share a year, so rows stay in the tasks that read them. Returns the
    DataFrame that was written.
    """
    out = df.withColumn(year_col, year_of(ts_col))
    columns = create_table(out, table, [year_col], fmt)
    if columns != out.columns:
        raise ValueError(f"{table} has columns {columns}, not {out.columns}")
    out.write.insertInto(table)
    return out


def write_table(df: DataFrame, table: str, fmt: str = "parquet", mode: str = "append") -> None:
    """Write ``df`` to an unpartitioned catalog table."""
    df.write.mode(mode).format(fmt).saveAsTable(table)
