"""Whitening of embedding vectors with distributed block matrices.

Vectors of whole numbers are centred exactly, cut into blocks of rows and held as a
:class:`BlockMatrix`.  Its transpose times itself is the scatter matrix; the eigenvectors of
that small matrix, scaled, are the whitening matrix, and one more product projects all rows.

A row block is one (task, place in the task) pair, so blocks form a grid about as wide as it
is high.  MLlib deals a product over its grid; a single tall column of blocks would reach
only the square root of the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.scratch import stored

BLOCK_CELLS = 1 << 18
BLOCKS_PER_SPLIT = 8
NO_VARIANCE = 1e-12

_MATRIX = pa.struct([("type", pa.int8()), ("numRows", pa.int32()), ("numCols", pa.int32()), ("colPtrs", pa.list_(pa.int32())),
                     ("rowIndices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64())), ("isTransposed", pa.bool_())])
_BLOCK = T.StructType([T.StructField("i", T.LongType()), T.StructField("j", T.LongType()), T.StructField("matrix", MatrixUDT())])
_DIGITS = pa.decimal128(38, 0)


def stepped(vector: Column, steps: int, offset: int) -> Column:
    """Each component as the whole number ``floor(steps * x) + offset``.

    Null if the vector is null, or a component is null, not finite or beyond 2**40 steps.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * steps) < float(1 << 40)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long") + offset))


def _dense(matrix: np.ndarray) -> dict:
    """One block as MLlib's matrix type stores it, row by row."""
    return {"type": 1, "numRows": matrix.shape[0], "numCols": matrix.shape[1], "colPtrs": None, "rowIndices": None,
            "values": np.ascontiguousarray(matrix).ravel(), "isTransposed": True}


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _sums(vectors: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum per dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, total = n + len(batch), total + _numbers(batch["v"], width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width)), pa.array(np.append(n, total))], ["dim", "total"])

    rows = vectors.select("v").mapInArrow(add, "dim long, total long").groupBy("dim").agg(F.sum("total").alias("total")).collect()
    totals = {r.dim: r.total for r in rows}
    return totals.get(-1, 0), [totals.get(d, 0) for d in range(width)]


def _centred_blocks(vectors: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """Blocks (i, j, matrix) of centred rows, with the rows' ids and exact deviations.

    With ``m = S // n`` and ``r = S - n * m``, a row less the mean is ``(x - m) - r / n``: the
    large common part goes in whole numbers, before any rounding.
    """
    width = len(sums)
    middle = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    rows = max(1, BLOCK_CELLS // width)
    schema = T.StructType([*_BLOCK.fields, T.StructField("ids", T.ArrayType(T.LongType())),
                           T.StructField("deviations", T.ArrayType(T.DecimalType(38, 0)))])
    arrow = pa.schema([("i", pa.int64()), ("j", pa.int64()), ("matrix", _MATRIX), ("ids", pa.list_(pa.int64())),
                       ("deviations", pa.list_(_DIGITS))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, size = 0, [], 0

        def block(part: pa.Table) -> pa.RecordBatch:
            own = _numbers(part["v"].combine_chunks(), width) - middle
            largest = n * (int(np.abs(own).max()) + 1)
            exact = own if width * largest * largest < 1 << 63 else own.astype(object)
            deviations = pa.array(((exact * n - rest) ** 2).sum(axis=1))
            return pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId()]), pa.array([place]), pa.array([_dense(own - rest / n)], _MATRIX),
                pa.array([part["id"].to_pylist()], pa.list_(pa.int64())),
                pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), deviations.cast(_DIGITS))], schema=arrow)

        for batch in batches:
            held, size = [*held, batch], size + len(batch)
            while size >= rows:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, rows))
                place, held, size = place + 1, table.slice(rows).to_batches(), size - rows
        if size:
            yield block(pa.Table.from_batches(held))

    return vectors.select("id", "v").mapInArrow(cut, schema)


def _gram(blocks: DataFrame, rows: int, width: int) -> np.ndarray:
    """Transpose times itself of the matrix whose row blocks are ``blocks`` (i, j, matrix)."""
    shape = blocks.agg(F.count("*").alias("n"), F.max("i").alias("i"), F.max("j").alias("j")).first()
    across = shape.j + 1
    column = blocks.select(F.struct((F.col("i") * across + F.col("j")).alias("i"), F.lit(0).cast("long").alias("j")).alias("at"), "matrix")
    size = (rows, width, (shape.i + 1) * across * rows, width)
    matrix = BlockMatrix(callMLlibFunc("createBlockMatrix", column, *size), *size)
    splits = -(-shape.n // BLOCKS_PER_SPLIT)  # without splits, one task would multiply all blocks
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _times(blocks: DataFrame, rows: int, weights: np.ndarray) -> DataFrame:
    """Blocks (i, j, matrix) of every row times ``weights``.

    Columns of the grid are multiplied by copies of ``weights`` on a block diagonal.
    """
    width, kept = weights.shape
    shape = blocks.agg(F.max("i").alias("i"), F.max("j").alias("j")).first()
    across = shape.j + 1
    arrow = pa.schema([("i", pa.int64()), ("j", pa.int64()), ("matrix", _MATRIX)])

    def diagonal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch["id"].to_pylist():
                yield pa.RecordBatch.from_pylist([{"i": place, "j": place, "matrix": _dense(weights)}], schema=arrow)

    at = F.struct("i", "j").alias("at")
    left_size = (rows, width, (shape.i + 1) * rows, across * width)
    right_size = (width, kept, across * width, across * kept)
    copies = blocks.sparkSession.range(across).mapInArrow(diagonal, _BLOCK)
    left = BlockMatrix(callMLlibFunc("createBlockMatrix", blocks.select(at, "matrix"), *left_size), *left_size)
    right = BlockMatrix(callMLlibFunc("createBlockMatrix", copies.select(at, "matrix"), *right_size), *right_size)
    product = left.multiply(right)._java_matrix_wrapper._java_model
    return callMLlibFunc("getMatrixBlocks", product).select(
        F.col("_1._1").cast("long").alias("i"), F.col("_1._2").cast("long").alias("j"), F.col("_2").alias("matrix"))


def _rows_of(n: int, explained: np.ndarray, error: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns projected blocks with their ids into one row per vector and component."""
    kept = len(explained)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                ids, deviations, matrix = (batch[c][at] for c in ("ids", "deviations", "matrix"))
                size = len(ids.values)
                values = matrix["values"].values.to_numpy(zero_copy_only=False)
                values = values if matrix["isTransposed"].as_py() else values.reshape(kept, size).T.ravel()
                each = pa.array(np.repeat(np.arange(size), kept))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                     pa.array(np.full(size * kept, n)), deviations.values.take(each), pa.array(values),
                     pa.array(np.tile(explained, size)), pa.array(np.full(size * kept, error))],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return unpack


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project vectors of whole numbers on the unit-variance principal components of the distinct ones.

    One row per vector and component: the id, component (from 1, by falling eigenvalue),
    n (number of distinct vectors, on which mean and covariance rest), deviation (sum over
    dimensions of ``(n * x - S)**2`` with the exact sums S), whitened, explained (the
    eigenvalue's share of the variance) and identity_error (the largest entry of the distinct
    rows' measured covariance after whitening, less the identity).

    Null vectors take no part, nor do vectors shorter than the longest.  Repeated rows are
    projected each.  Directions without variance have no component, so a table whose vectors
    are all equal gives no rows, as does an empty one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v")).filter("v IS NOT NULL")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    rows = rows.filter(F.size("v") == width)
    result = f"{id_col} long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    with stored(rows.select(F.lit(0).cast("long").alias("id"), "v").distinct(), "distinct-vectors") as fit:
        n, sums = _sums(fit, width) if width else (0, [])
        if n < 2:
            return spark.createDataFrame([], result)
        return _whiten(rows, fit, n, sums, components).toDF(*[part.split()[0] for part in result.split(", ")]).checkpoint()


def _whiten(rows: DataFrame, fit: DataFrame, n: int, sums: list[int], components: int) -> DataFrame:
    width = len(sums)
    block_rows = max(1, BLOCK_CELLS // width)
    fit_blocks = _centred_blocks(fit, n, sums).select("i", "j", "matrix").checkpoint()
    covariance = _gram(fit_blocks, block_rows, width) / n
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > NO_VARIANCE * values.max()]
    weights = directions[:, order] / np.sqrt(values[order])
    weights *= np.sign(weights[np.abs(weights).argmax(axis=0), np.arange(len(order))])
    measured = _gram(_times(fit_blocks, block_rows, weights).checkpoint(), block_rows, len(order)) / n
    error = float(np.abs(measured - np.eye(len(order))).max())
    blocks = _centred_blocks(rows, n, sums).checkpoint()
    projected = _times(blocks.select("i", "j", "matrix"), block_rows, weights)
    return blocks.drop("matrix").join(projected, ["i", "j"]).mapInArrow(
        _rows_of(n, values[order] / np.trace(covariance), error),
        "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
