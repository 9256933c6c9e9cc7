"""Helpers for running NumPy code over Arrow text batches, with memory usage bounded by bytes rather than rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StructType

from shoptrail.functions.runs import balanced_ranges
from shoptrail.llm.columns import null_to_empty
from shoptrail.session import add_library_to_worker_path

BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, which caps the row count in batches of very short texts.
_ROW_BYTES = 1 << 10

# Sending a batch to Python holds several copies off-heap, so use a lower limit than Spark's 64 MB default.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 768 << 10


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for Arrow by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column in batches, producing one value per row."""

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_text_size(
            (pa.record_batch({"text": texts}) for texts in arrays), batch_bytes
        ):
            yield kernel(batch["text"])

    return make_arrow_udf(apply_kernel, return_type)(sanitize_text(text))


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF. The type hints on ``func`` determine whether it maps arrays or iterators of arrays."""
    _configure_arrow_transfer(SparkSession.active())
    return arrow_udf(func, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call `DataFrame.mapInArrow` after configuring the worker import path and Arrow batch size."""
    _configure_arrow_transfer(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Combine or split a task's record batches so that each holds about ``batch_bytes`` of ``text``."""
    pending = []
    for batch in filter(len, batches):
        pending.append(batch)
        if (
            sum(chunk["text"].nbytes + len(chunk) * _ROW_BYTES for chunk in pending)
            > batch_bytes
        ):
            combined = pa.concat_batches(pending)
            *full_slices, last_slice = text_batch_slices(combined["text"], batch_bytes)
            pending = [combined[last_slice]]
            yield from (combined[row_slice] for row_slice in full_slices)
    if pending:
        yield pa.concat_batches(pending)


def text_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split texts into contiguous slices of about ``batch_bytes``. An oversized text gets its own slice."""
    return balanced_ranges(np.diff(utf8_buffer(texts)[1]) + _ROW_BYTES, batch_bytes)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets delimiting each text. The array must have no nulls."""
    _, offset_buffer, data_buffer = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _configure_arrow_transfer(spark: SparkSession) -> None:
    add_library_to_worker_path(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
