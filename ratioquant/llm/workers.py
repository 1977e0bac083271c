"""Helpers for running this package's Python code in Spark tasks on bounded-size batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratioquant.llm.arrays import split_by_cost
from ratioquant.session import ship_library

# Sized so that a batch's working arrays fit in the CPU cache. A single longer text produces an oversized batch.
_MAX_BATCH_BYTES = 1 << 19
_MAX_BATCH_TEXTS = 1024


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = _MAX_BATCH_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row slice, texts)`` batches of a string column. Nulls become empty strings, and invalid UTF-8 U+FFFD."""
    encoded = texts.cast(pa.large_binary())
    sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
    for row_slice in split_by_cost(
        np.maximum(sizes, _MAX_BATCH_BYTES // _MAX_BATCH_TEXTS), batch_bytes
    ):
        yield row_slice, [
            (text or b"").decode(errors="replace")
            for text in encoded[row_slice].to_pylist()
        ]


def apply_text_udf(
    spark: SparkSession, compute: Callable[[list[str]], pa.Array], result_type: str
) -> Column:
    """Apply ``compute`` to the ``text`` column as an Arrow UDF. No other column leaves the JVM, and nothing is shuffled."""
    ship_library(spark)

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(batch) for _, batch in iter_text_batches(texts)]
        )

    # Mark as nondeterministic, or a filter on the result would duplicate the UDF call and process every text twice.
    return text_udf.asNondeterministic()("text")


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``compute`` with ``mapInArrow``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(compute, schema)
