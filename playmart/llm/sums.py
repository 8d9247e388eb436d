"""Element-wise summation of fixed-size arrays over all rows of a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.llm.arrays import matrix_to_list_array

_CHUNK_SIZE = 512


def sum_over_rows(
    df: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `df` into an array of the given shape, using `accumulate` to add each batch in place.

    Each task sums its own partition. The partial sums are split into chunks and reduced in
    parallel, so only the final sum is collected to the driver.
    """
    size = math.prod(shape)
    num_chunks = -(-size // _CHUNK_SIZE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.zeros((num_chunks, _CHUNK_SIZE))
        for batch in batches:
            accumulate(batch, chunks.ravel()[:size].reshape(shape))
        nonzero_indices = np.flatnonzero(chunks.any(axis=1))
        yield pa.record_batch(
            {
                "piece": nonzero_indices,
                "values": matrix_to_list_array(chunks[nonzero_indices]),
            }
        )

    sum_expr = vector_to_array(Summarizer.sum(array_to_vector(col("values")))).alias(
        "values"
    )
    partial_sums = df.mapInArrow(sum_partition, "piece bigint, values array<double>")
    sums = partial_sums.groupBy("piece").agg(sum_expr).toArrow()
    chunks = np.zeros((num_chunks, _CHUNK_SIZE))
    values = sums["values"].combine_chunks().flatten().to_numpy()
    chunks[sums["piece"].to_numpy()] = values.reshape(-1, _CHUNK_SIZE)
    return chunks.ravel()[:size].reshape(shape)
