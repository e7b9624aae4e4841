"""Adding columns computed by vectorised Python, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PIECE_BYTES = 1 << 20

Compute = Callable[[pa.Array], list]


def sizes_of(values: pa.Array) -> np.ndarray:
    """Bytes of each text, 16 for each element of a list; 0 for NULL. A struct counts as its first field."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 16)
    else:
        sizes = pc.binary_length(values)
    return pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its column would pass ``limit``; one longer value is a piece of its own."""
    start = total = 0
    for i, size in enumerate(sizes_of(batch.column(column)).tolist()):
        if i > start and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def in_small_batches(df: DataFrame) -> DataFrame:
    """Let rows cross to Python in batches of about a megabyte, however long their texts are.

    The limit is a setting of the session, and stays set.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PIECE_BYTES))
    return df


def append_columns(df: DataFrame, column: str, added: str, begin: Callable[[], Compute]) -> DataFrame:
    """Append the columns declared in ``added`` (a DDL schema), computed from one column.

    ``begin`` runs once per task and returns the function that turns a piece of
    the column into one list or Arrow array per added column. All other columns
    are kept; an input column with the name of an added one is replaced.
    """
    fields = T.StructType.fromDDL(added).fields
    kept = in_small_batches(df).drop(*[f.name for f in fields])
    names = [*kept.columns, *[f.name for f in fields]]
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = begin()
        for batch in batches:
            for piece in pieces(batch, column):
                made = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                        for x, kind in zip(compute(piece.column(column)), kinds)]
                yield pa.RecordBatch.from_arrays([*piece.columns, *made], names=names)

    return kept.mapInArrow(run, T.StructType(kept.schema.fields + fields))
