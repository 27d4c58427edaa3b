"""NumPy inside tasks, for the few steps that are matrix arithmetic rather than column expressions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tabwright.runtime import cached, ensure_min_partitions

Arrays = dict[str, np.ndarray]

BYTES_PER_BATCH = 2**19
ROWS_PER_MATRIX = 2048
MAX_COLLECTED_PARTIALS = 256
MAX_COLLECTED_BYTES = 256 * 2**20
_PACKED_SCHEMA = StructType([StructField("values", BinaryType())])


def map_arrays(
    df: DataFrame, kernel: Callable[[Iterator[Arrays]], Iterator[Arrays]], schema: str
) -> DataFrame:
    """Stream each partition through ``kernel`` as batches of arrays by column name.

    Columns hold no nulls. An array column has equally long rows and is seen as a matrix. The kernel may yield
    pieces of any size; small ones are gathered before they go back to the JVM.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = kernel(to_arrays(batch) for batch in batches if batch.num_rows)
        return _coalesce_batches(
            to_batch(arrays, arrow_schema) for arrays in results if length(arrays)
        )

    return df.mapInArrow(run, struct)


def to_arrays(batch: pa.RecordBatch) -> Arrays:
    """A non-empty Arrow batch as arrays by column name."""
    return {
        name: (
            column.flatten().to_numpy().reshape(batch.num_rows, -1)
            if pa.types.is_list(column.type)
            else column.to_numpy(zero_copy_only=False)
        )
        for name, column in zip(batch.schema.names, batch.columns)
    }


def to_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    """The arrays that ``schema`` names, as an Arrow batch."""

    def column(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
        if values.ndim == 1:
            return pa.array(values, arrow_type)
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
            arrow_type
        )

    return pa.record_batch(
        [column(arrays[field.name], field.type) for field in schema], schema=schema
    )


def length(arrays: Arrays) -> int:
    """The number of rows."""
    return len(next(iter(arrays.values())))


def take(arrays: Arrays, rows: np.ndarray | slice) -> Arrays:
    """The chosen rows of every column."""
    return {name: values[rows] for name, values in arrays.items()}


def concatenate(pieces: Sequence[Arrays]) -> Arrays:
    """The rows of several batches, in order."""
    return {
        name: np.concatenate([piece[name] for piece in pieces]) for name in pieces[0]
    }


def group_sorted_batches(
    batches: Iterable[Arrays], column: str
) -> Iterator[tuple[int, Iterator[Arrays]]]:
    """Regroup batches that are sorted by ``column`` into one stream of pieces per value."""

    def pieces() -> Iterator[Arrays]:
        for batch in batches:
            edges = [0, *(np.flatnonzero(np.diff(batch[column])) + 1), length(batch)]
            yield from (
                take(batch, slice(start, stop))
                for start, stop in pairwise(edges)
                if start < stop
            )

    return groupby(pieces(), key=lambda piece: int(piece[column][0]))


def slice_batches(batches: Iterable[Arrays], rows: int = 256) -> Iterator[Arrays]:
    """The same rows in pieces small enough for their distance matrix to stay in the processor's cache."""
    for batch in batches:
        yield from (
            take(batch, slice(start, start + rows))
            for start in range(0, length(batch), rows)
        )


@dataclass(frozen=True)
class PackedRows:
    """Numeric rows packed into small matrices, which iterative fits scan without converting rows each time."""

    frame: DataFrame
    width: int
    partitions: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[Column | str]) -> "PackedRows":
        """Pack the given non-null columns of a stored table."""
        rows = df.select(array(*columns).cast("array<double>").alias("row"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_PER_MATRIX):
                    yield _pack_values(
                        to_arrays(batch.slice(start, ROWS_PER_MATRIX))["row"]
                    )

        partitions = max(
            rows.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            ensure_min_partitions(rows).mapInArrow(pack, _PACKED_SCHEMA),
            len(columns),
            partitions,
        )

    @contextmanager
    def cached(self) -> Iterator["PackedRows"]:
        """Keep the matrices on the executors while several passes are made."""
        with cached(self.frame):
            yield self

    def sum(self, kernel: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Add up ``kernel(matrix)`` over all matrices: per task, then in fewer tasks if need be, then here."""
        nothing = kernel(np.empty((0, self.width)))
        partials = self.frame.mapInArrow(
            _make_partition_reducer(kernel, self.width), _PACKED_SCHEMA
        )
        collectable = max(
            1, min(MAX_COLLECTED_PARTIALS, MAX_COLLECTED_BYTES // nothing.nbytes)
        )
        if self.partitions > collectable:
            partials = partials.repartition(collectable).mapInArrow(
                _make_partition_reducer(np.ravel, 1), _PACKED_SCHEMA
            )
        return sum(
            (
                np.frombuffer(row[0]).reshape(nothing.shape)
                for row in partials.collect()
            ),
            nothing,
        )

    def sample(self, chosen: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The rows that the mask ``chosen(matrix)`` marks. The caller's sampling rate bounds their number."""
        width = self.width

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            picked = [
                matrix[chosen(matrix)] for matrix in _unpack_matrices(batches, width)
            ]
            yield _pack_values(np.concatenate([np.empty((0, width)), *picked]))

        pieces = self.frame.mapInArrow(pick, _PACKED_SCHEMA).collect()
        return np.frombuffer(b"".join(row[0] for row in pieces)).reshape(-1, width)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= BYTES_PER_BATCH:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _pack_values(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"values": [np.asarray(values, np.float64).tobytes()]})


def _unpack_matrices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for value in batch.column(0):
            yield np.frombuffer(value.as_py()).reshape(-1, width)


def _make_partition_reducer(
    kernel: Callable[[np.ndarray], np.ndarray], width: int
) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(kernel, _unpack_matrices(batches, width))
        if (first := next(results, None)) is not None:
            yield _pack_values(sum(results, first))

    return run
