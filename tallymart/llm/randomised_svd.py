"""Randomised SVD for the top right singular vectors of a tall, sparse, row-partitioned matrix.

Uses subspace iteration from Halko, Martinsson and Tropp, "Finding Structure with Randomness"
(2011). Memory use on any one node is O(width * rank), regardless of the number of rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymart.llm import arrays

SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"
OVERSAMPLING = 10
ROWS_PER_PRODUCT = 128


def right_singular_vectors(
    rows: DataFrame, width: int, rank: int, iterations: int = 1
) -> np.ndarray:
    """Return up to `rank` right singular vectors as columns, by descending singular value.

    `rows` is scanned `iterations` + 1 times. Each row holds its indexes in `columns` and its
    entries in `values`. Entries with a duplicate index are summed.
    """
    basis = np.random.default_rng(0).standard_normal(
        (width, min(rank + OVERSAMPLING, width))
    )
    for _ in range(iterations):
        basis = np.linalg.qr(_gram_product(rows, basis))[0]
    eigenvectors = np.linalg.eigh(basis.T @ _gram_product(rows, basis))[1]
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute `A.T @ A @ basis` by summing the partial products from each partition."""
    multiply = partial(_partial_gram_product, basis=basis.astype(np.float32))
    vector_sum = Summarizer.sum(array_to_vector(col("part")))
    sums = (
        rows.mapInArrow(multiply, "column bigint, part array<float>")
        .groupBy("column")
        .agg(vector_to_array(vector_sum, "float32").alias("sum"))
        .toArrow()
    )
    product = np.zeros(basis.shape)
    values = sums["sum"].combine_chunks().flatten().to_numpy()
    product[sums["column"].to_numpy()] = values.reshape(-1, basis.shape[1])
    return product


def _partial_gram_product(
    batches: Iterable[pa.RecordBatch], basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    product = np.zeros_like(basis)
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_PRODUCT):
            rows = batch.slice(start, ROWS_PER_PRODUCT)
            active_cols, col_indexes = np.unique(
                rows["columns"].flatten().to_numpy(), return_inverse=True
            )
            row_indexes = np.repeat(
                np.arange(len(rows)), rows["columns"].value_lengths().to_numpy()
            )
            dense = np.zeros((len(rows), len(active_cols)), np.float32)
            np.add.at(
                dense, (row_indexes, col_indexes), rows["values"].flatten().to_numpy()
            )
            product[active_cols] += dense.T @ (dense @ basis[active_cols])
    active_cols = np.flatnonzero(product.any(axis=1))
    partial_sums = arrays.list_array(
        product[active_cols].ravel(), np.arange(len(active_cols) + 1) * basis.shape[1]
    )
    yield pa.record_batch({"column": active_cols, "part": partial_sums})
