"""Running a function over the texts of a table in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Bytes of text handed to the function at once (a longer text comes alone).
BLOCK_BYTES = 4_000_000


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` bytes of ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    block = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], dict]], fields: str,
              text: str = "text", keep_text: bool = False) -> DataFrame:
    """``df`` with new columns computed from ``text`` in Python, block by block.

    ``make()`` runs once per task and returns a function from a list of texts
    (None for null) to a dict of lists or Arrow arrays, one per column named in
    ``fields`` (a DDL string). The text column itself goes unless ``keep_text``.
    """
    kept = [f for f in df.schema.fields if keep_text or f.name != text]
    new = _parse_datatype_string(fields).fields
    schema = StructType([*kept, *new])
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for block in blocks(batch, text):
                made = function(block.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [block.column(f.name).cast(target.field(f.name).type) for f in kept]
                    + [made[f.name] if isinstance(made[f.name], pa.Array)
                       else pa.array(made[f.name], target.field(f.name).type) for f in new], schema=target)
        pa.default_memory_pool().release_unused()  # an idle worker would keep it while other stages run

    return df.mapInArrow(run, schema)
