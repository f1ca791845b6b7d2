"""Count the tokens of each document in flat token files.

A flat file is nothing but ids of a fixed width; an end-of-document id closes each document.
There is no index, so the files are cut into blocks of equal size and each block is searched
for end ids with numpy. A document may span blocks: a prefix scan over one small row per block
tells each block how many documents ended before it and where the last one did.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edrlens.llm.shared_files import locate

_BLOCK = "path string, file_tokens long, first long, size long"


def _ends(row: dict, dtype: np.dtype, end_id: int) -> np.ndarray:
    """Positions just behind each end id of a block, counted from the file's start."""
    system, local = locate(row["path"])
    with system.open_input_file(local) as file:
        data = file.read_at(row["size"] * dtype.itemsize, row["first"] * dtype.itemsize)
    return np.flatnonzero(np.frombuffer(data, dtype) == end_id) + row["first"] + 1


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` in bytes of all ``.bin`` files in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")


def count_document_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block_tokens: int = 8 << 20) -> DataFrame:
    """Per document of flat token files: ``path``, ``document``, ``start``, ``n_tokens``, ``ended``.

    ``files`` has the ``path`` and ``length`` of each file that counts. A folder may hold more:
    a task that ran twice leaves a second file, so its writer should list the valid ones.
    ``document`` numbers a file's documents from 0, ``start`` is its first token's place in the
    file, and ``n_tokens`` includes the end id. Tokens behind the last end id are a document
    that has not ended. Two end ids in a row enclose a document of one token. Empty files have
    no documents. A size that is no multiple of the id width is an error.
    """
    kind = np.dtype(dtype)
    whole = F.when(F.col("length") % kind.itemsize == 0, (F.col("length") / kind.itemsize).cast("long"))
    tokens = F.coalesce(whole, F.raise_error(F.concat("path", F.lit(" ends within a token"))).cast("long"))
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens).cast("long")))
    blocks = (
        files.where("length > 0").select("path", tokens.alias("file_tokens")).select("path", "file_tokens", first.alias("first"))
        .withColumn("size", F.least(F.lit(block_tokens).cast("long"), F.col("file_tokens") - F.col("first")))
        .repartition("path", "first")
    )

    def summarise(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = _ends(row, kind, end_id)
                yield pa.RecordBatch.from_pylist([row | {"n": len(ends), "last": int(ends[-1]) if len(ends) else None}], _SUMMARY)

    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        blocks.mapInArrow(summarise, _BLOCK + ", n long, last long")
        .withColumn("document", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("start", F.coalesce(F.max("last").over(before), F.lit(0)))
        .drop("n", "last").repartition("path", "first")
    )

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = _ends(row, kind, end_id)
                n_ended = len(ends)
                if row["first"] + row["size"] == row["file_tokens"] and (ends[-1] if n_ended else row["start"]) < row["file_tokens"]:
                    ends = np.r_[ends, row["file_tokens"]]
                starts = np.r_[row["start"], ends[:-1]][: len(ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["path"]] * len(ends), pa.string()), pa.array(np.arange(len(ends)) + row["document"]),
                        pa.array(starts.astype(np.int64)), pa.array((ends - starts).astype(np.int64)), pa.array(np.arange(len(ends)) < n_ended),
                    ],
                    names=["path", "document", "start", "n_tokens", "ended"],
                )

    return carried.mapInArrow(count, "path string, document long, start long, n_tokens long, ended boolean")


_SUMMARY = pa.schema([
    ("path", pa.string()), ("file_tokens", pa.int64()), ("first", pa.int64()), ("size", pa.int64()), ("n", pa.int64()), ("last", pa.int64())
])
