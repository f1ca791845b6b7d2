"""Compute columns from a text column, many rows at a time, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from edrlens.llm import text_arrays


def map_texts(
    documents: DataFrame,
    start: Callable[[], Callable[[pa.Array], Mapping[str, Sequence]]],
    added: Mapping[str, T.DataType],
    keep: Sequence[str],
    text: str = "text",
    slice_bytes: int = 1 << 20,
    slice_rows: int | None = None,
) -> DataFrame:
    """``documents`` with the columns ``keep`` and those that a function makes of the text.

    ``start`` runs once per task and returns that function; it gets a string array of whole
    texts, about ``slice_bytes`` and at most ``slice_rows`` at a time, and returns one value per row for
    each name in ``added``. A name that is also in ``keep`` replaces that column. Rows keep their place.
    """
    kept = [c for c in keep if c not in added]
    fields = [documents.schema[c] for c in kept]
    schema = T.StructType([*fields, *(T.StructField(c, t) for c, t in added.items())])
    arrow = {c: to_arrow_type(t) for c, t in added.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            texts = batch.column(len(kept))
            _, offsets = text_arrays.utf8_column(texts)
            for first, last in text_arrays.slices(offsets, slice_bytes, slice_rows):
                made = compute(texts.slice(first, last - first))
                columns = [batch.column(i).slice(first, last - first) for i in range(len(kept))]
                columns += [
                    made[c] if isinstance(made[c], pa.Array) else pa.array(made[c], arrow[c]) for c in added
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *added])
            # The process outlives this task, beside others on its machine, so it hands unused memory back.
            del texts
            pa.default_memory_pool().release_unused()

    # Columns go by their place, so that their names may be anything.
    columns = [*(documents[f"`{c}`"] for c in kept), documents[f"`{text}`"].cast("string")]
    return documents.select(*(c.alias(f"c{i}") for i, c in enumerate(columns))).mapInArrow(run, schema)
