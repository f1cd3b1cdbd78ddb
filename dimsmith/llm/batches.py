"""Functions over Arrow batches that add columns to a table and leave its other columns alone."""

from __future__ import annotations

from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_columns(df: DataFrame, added: str, function: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns that ``added`` declares, as ``function`` makes them from each batch.

    A column of ``df`` with the same name as an added one is replaced.
    """
    new = T._parse_datatype_string(added) if isinstance(added, str) else added
    names = {f.name for f in new}
    old = [f for f in df.schema if f.name not in names]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in old] + made, [f.name for f in old] + [f.name for f in new])

    return df.mapInArrow(apply, T.StructType(old + list(new)))
