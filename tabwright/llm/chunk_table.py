"""Deduplicate text chunks so that expensive work runs once per distinct word instead of once per occurrence.

One row per word occurrence would make the shuffle several times larger than the corpus. Instead, rows are compressed
messages exchanged between blocks and buckets:

1. Each *block* of documents is dictionary-encoded into its distinct chunks and an index per position. The indices
   are addressed to the block itself. Each chunk is hash-partitioned to a *bucket*.
2. Each bucket merges the blocks' requests, processes each distinct chunk once, and responds to every block.
3. Each block joins the responses back onto its positions.

A frequent word is requested only once per block, so it cannot skew its bucket. One table serves
``partitions_per_table`` input partitions, which bounds both the bucket size and the number of messages per block.

The messages are still about as large as the stored corpus. If processing a chunk is cheaper than shuffling it, set
``shared=False``: every block then processes its own distinct chunks in the task that reads it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, shiftright, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.llm.batches import (
    from_bytes,
    rebatch_by_bytes,
    lengths_to_offsets,
    compress_arrays,
    get_bytes_and_offsets,
    release_memory,
    decompress_arrays,
)

BLOCK_BYTES = 12 * 2**20
PARTITIONS_PER_TABLE = 128
BUCKETS_PER_PARTITION = 2
_MESSAGE_SCHEMA = pa.schema(
    {"address": pa.int64(), "sender": pa.int64(), "body": pa.binary()}
)
_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**32, 256, dtype=np.uint32)

FinalizeFn = Callable[[pa.ListArray], list[pa.Array]]


@dataclass(frozen=True)
class ChunkTable:
    """Defines how texts are split into chunks and what is computed for each distinct chunk.

    ``split`` follows the contract of :func:`batches.split_texts`. ``solve`` returns a ``dtype`` list per chunk.
    """

    split: Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]
    solve: Callable[[pa.Array], pa.ListArray]
    dtype: DTypeLike
    block_bytes: int = BLOCK_BYTES
    partitions_per_table: int = PARTITIONS_PER_TABLE
    shared: bool = True

    def apply(
        self,
        texts: DataFrame,
        finalize: FinalizeFn,
        columns_ddl: str,
        turn_column: str | None = None,
    ) -> DataFrame:
        """Map each (doc_id, text) row to doc_id plus the columns that ``finalize`` builds from its chunk values.

        Prefer a materialized input: getting a plan's partition count executes any shuffles in it. Row order by
        partition, then ``turn_column``, then stored position is the same whether or not the table is shared.
        """
        # Sort so that a retried task produces the same blocks.
        sorted_df = texts.sortWithinPartitions("doc_id", "text")
        if self.shared:
            result_df = self._through_buckets(
                sorted_df, finalize, columns_ddl
            ).withColumn("_turn", lit(0))
        else:
            result_df = self._in_place(sorted_df, finalize, columns_ddl)
        return (
            result_df.withColumnRenamed("_turn", turn_column)
            if turn_column
            else result_df.drop("_turn")
        )

    def _in_place(
        self, texts: DataFrame, finalize: FinalizeFn, columns_ddl: str
    ) -> DataFrame:
        schema = StructType.fromDDL(f"doc_id long, {columns_ddl}, _turn int")
        arrow_schema = to_arrow_schema(schema)

        def process_block(block: pa.RecordBatch, subpartition: int) -> pa.RecordBatch:
            chunks, chunks_per_text = self.split(block["text"])
            empty_values = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))
            chunk_values = (
                self.solve(chunks.dictionary) if len(chunks) else empty_values
            )
            values = _group_by_text(chunk_values.take(chunks.indices), chunks_per_text)
            return pa.record_batch(
                [
                    block["doc_id"],
                    *finalize(values),
                    np.full(len(values), subpartition),
                ],
                schema=arrow_schema,
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, block in enumerate(
                rebatch_by_bytes(batches, self.block_bytes)
            ):
                yield process_block(block, block_index % BUCKETS_PER_PARTITION)
                release_memory()

        return texts.mapInArrow(process_partition, schema)

    def _through_buckets(
        self, texts: DataFrame, finalize: FinalizeFn, columns_ddl: str
    ) -> DataFrame:
        schema = StructType.fromDDL(f"doc_id long, {columns_ddl}")
        arrow_schema = to_arrow_schema(schema)
        n_partitions = max(1, texts.rdd.getNumPartitions())
        n_buckets = BUCKETS_PER_PARTITION * min(n_partitions, self.partitions_per_table)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            first_bucket = -(partition_id // self.partitions_per_table + 1) * n_buckets
            for block_index, block in enumerate(
                rebatch_by_bytes(batches, self.block_bytes)
            ):
                yield self._requests(
                    block,
                    (partition_id << 32) + block_index,
                    range(first_bucket, first_bucket + n_buckets),
                )

        def build_responses(group: pa.Table) -> pa.Table:
            responses = (
                self._answers(group)
                if _is_bucket_group(group)
                else _MESSAGE_SCHEMA.empty_table()
            )
            release_memory()
            return responses

        def join_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
            if _is_bucket_group(group):
                return arrow_schema.empty_table()
            doc_ids, values = self._values_by_position(
                group["body"][0].as_py(), responses
            )
            release_memory()
            return pa.table([doc_ids, *finalize(values)], schema=arrow_schema)

        # Both steps below reuse this shuffle and skip each other's addresses. A filter would be pushed down past the
        # shuffle, causing the corpus to be read and split twice.
        messages = texts.mapInArrow(build_requests, from_arrow_schema(_MESSAGE_SCHEMA))
        grouped_messages = _group_by_address(messages, n_partitions)
        grouped_responses = _group_by_address(
            grouped_messages.applyInArrow(build_responses, messages.schema),
            n_partitions,
        )
        return grouped_messages.cogroup(grouped_responses).applyInArrow(
            join_responses, schema
        )

    def _requests(
        self, block: pa.RecordBatch, address: int, buckets: range
    ) -> pa.RecordBatch:
        chunks, chunks_per_text = self.split(block["text"])
        data, offsets = get_bytes_and_offsets(chunks.dictionary)
        hashes = np.add.reduceat(_BYTE_HASHES[data], offsets[:-1], dtype=np.uint32)
        bucket_ids = ((hashes >> 8) % len(buckets)).astype(np.int32)
        bodies = {
            address: compress_arrays(
                block["doc_id"].to_numpy(),
                chunks_per_text,
                chunks.indices.to_numpy(),
                bucket_ids,
            )
        }

        data, offsets = get_bytes_and_offsets(
            chunks.dictionary.take(np.argsort(bucket_ids, kind="stable"))
        )
        for bucket, (start, stop) in zip(
            buckets, pairwise(lengths_to_offsets(np.bincount(bucket_ids)))
        ):
            if start < stop:
                lengths = np.diff(offsets[start : stop + 1]).astype(np.int32)
                bodies[bucket] = compress_arrays(
                    lengths, data[offsets[start] : offsets[stop]]
                )
        return pa.record_batch(
            [list(bodies), [address] * len(bodies), list(bodies.values())],
            schema=_MESSAGE_SCHEMA,
        )

    def _answers(self, requests: pa.Table) -> pa.Table:
        lengths, data, chunk_counts = _decode_lists(requests, np.uint8)
        chunks = from_bytes(
            data, lengths_to_offsets(lengths), pa.large_string()
        ).dictionary_encode()
        chunk_values = self.solve(chunks.dictionary)
        responses = (
            chunk_values.take(chunks.indices[start:stop])
            for start, stop in pairwise(lengths_to_offsets(chunk_counts))
        )
        bodies = [
            compress_arrays(
                lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            )
            for lists in responses
        ]
        return pa.table(
            [requests["sender"], requests["address"], bodies], schema=_MESSAGE_SCHEMA
        )

    def _values_by_position(
        self, block: bytes, responses: pa.Table
    ) -> tuple[np.ndarray, pa.ListArray]:
        doc_ids, chunks_per_text, chunk_indices, bucket_ids = decompress_arrays(
            block, np.int64, np.int64, np.int32, np.int32
        )
        lengths, values, _ = _decode_lists(responses.sort_by("sender"), self.dtype)
        response_indices = np.empty(len(bucket_ids), np.int32)
        response_indices[np.argsort(bucket_ids, kind="stable")] = np.arange(
            len(lengths)
        )
        by_position = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), values
        ).take(response_indices[chunk_indices])
        return doc_ids, _group_by_text(by_position, chunks_per_text)


def _group_by_text(
    by_position: pa.ListArray, chunks_per_text: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        by_position.offsets.take(lengths_to_offsets(chunks_per_text)),
        by_position.values,
    )


def _group_by_address(messages: DataFrame, n_partitions: int) -> GroupedData:
    """Group by address, assigning addresses to tasks round-robin. Each is expensive, so hashing would cause skew."""
    address = col("address")
    n_tasks = BUCKETS_PER_PARTITION * n_partitions
    block_task_id = (
        shiftright(address, 32) * BUCKETS_PER_PARTITION
        + address % BUCKETS_PER_PARTITION
    )
    task_id = pmod(
        when(address < 0, address).otherwise(block_task_id), lit(n_tasks)
    ).cast("int")
    return (
        messages.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", "address")
    )


def _is_bucket_group(group: pa.Table) -> bool:
    return group["address"][0].as_py() < 0


def _decode_lists(
    messages: pa.Table, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated list lengths and values of all messages, and the number of lists per message."""
    bodies = [
        decompress_arrays(body.as_py(), np.int32, dtype) for body in messages["body"]
    ]
    lengths = np.concatenate([np.empty(0, np.int32), *(body[0] for body in bodies)])
    values = np.concatenate([np.empty(0, dtype), *(body[1] for body in bodies)])
    return lengths, values, np.array([len(body[0]) for body in bodies], np.int64)
