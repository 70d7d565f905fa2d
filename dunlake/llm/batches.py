"""Helpers for processing whole texts in Spark tasks, in batches of about 1 MB to keep memory usage bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dunlake.functions.names import quoted
from dunlake.llm.arrays import slice_by_budget

SLICE_BYTES = 2**20

# A per-partition function that consumes record batches and yields the columns of each output batch.
BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def column(name: str) -> Column:
    """Reference a top-level column by name, escaping any special characters."""
    return F.col(quoted(name))


def to_utf8_text(name: str) -> Column:
    """Cast a column to string, mapping null to the empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from lists, numpy arrays or Arrow arrays."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def transform(df: DataFrame, task: BatchTask, ddl: str) -> DataFrame:
    """Apply ``task`` to each partition. It may produce any number of output rows."""
    schema = ddl_to_arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in task(batches)),
        ddl,
    )


def with_computed_columns(
    df: DataFrame, task: BatchTask, ddl: str, **inputs: Column
) -> DataFrame:
    """Add or replace the columns that ``task`` computes from ``inputs``, with one output row per input row."""
    schema = ddl_to_arrow_schema(ddl)

    @F.arrow_udf(ddl)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in task(map(pa.RecordBatch.from_struct_array, structs)):
            yield to_record_batch(columns, schema).to_struct_array()

    computed = compute_columns(
        F.struct(*[value.alias(name) for name, value in inputs.items()])
    )
    # `inline` blocks pushdown of filters on the new columns, which would otherwise evaluate the UDF twice.
    return df.select(*columns_except(df, *schema.names), F.inline(F.array(computed)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``budget`` bytes of ``text``. Individual texts are never split."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_budget(
                pc.binary_length(batch["text"]).to_numpy(), budget
            )
        )


def compress_texts(df: DataFrame) -> DataFrame:
    """Compress ``text`` with zstd before a shuffle join; the shuffle codec alone leaves prose about 50% larger."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slice_batches(batches):
            yield [list(map(compress, batch["text"].to_pylist()))]

    # Force a sort-merge join: without a shuffle, the same task would run one worker to compress and one to decompress.
    return with_computed_columns(
        df, compress_batches, "text binary", text=F.col("text").cast("binary")
    ).hint("merge")


def decompress_and_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the output of ``compress_texts``, slicing it by uncompressed size as ``slice_batches`` does."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        frames = batch["text"].to_pylist()
        for row_slice in slice_by_budget(
            np.array(list(map(zstandard.frame_content_size, frames))), SLICE_BYTES
        ):
            texts = pa.array(map(decompress, frames[row_slice]), pa.binary()).view(
                pa.string()
            )
            yield batch[row_slice].drop_columns("text").append_column("text", texts)
