"""Columns computed from whole texts, batch by batch, beside all columns of a table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from paddock.llm.words import CHUNK_BYTES, chunks


def with_text_columns(docs: DataFrame, fields: dict[str, pa.DataType],
                      compute: Callable[[pa.Array], dict[str, object]],
                      keep_text: bool = True,
                      chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add columns that `compute` derives from `text`, some rows at a time.

    Columns of `docs` that bear one of the new names are replaced.  Without
    `keep_text` the texts do not travel back from the computation.
    """
    docs = docs.drop(*fields)
    kept = docs if keep_text else docs.drop("text")

    kept_names = kept.columns

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            rest = batch.select(kept_names)
            lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
            for first, last in chunks(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), chunk_bytes):
                values = compute(texts[first:last])
                rows = rest.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *[pa.array(values[name], kind) for name, kind in fields.items()]],
                    names=[*rows.schema.names, *fields])

    added = [StructField(name, from_arrow_type(kind)) for name, kind in fields.items()]
    return docs.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def in_fold(folds: int, fold: int):
    """Whether a document's id puts it in this fold; a row without an id is in every one."""
    own = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    return F.coalesce(own, F.lit(True))
