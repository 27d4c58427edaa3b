"""Sequence packing: concatenate all documents and split them into fixed-length sequences without shuffling tokens."""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    spark_partition_id,
    struct,
    when,
)

from tabwright.llm.batches import from_bytes, rebatch_by_bytes, get_bytes_and_offsets
from tabwright.llm.corpus import column, identified
from tabwright.runtime import materialize

TOKEN_BYTES = 4
_BLOCK_BYTES = 4 * 2**20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    tokens: DataFrame,
    sequence_length: int = 2048,
    id_bytes: int = TOKEN_BYTES,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    turn_column: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one boundary record per document piece in each sequence.

    ``ids_column`` holds a document's token ids as little-endian integers of ``id_bytes`` each. A record has doc_id,
    start (within the document), length, doc_tokens, sequence_id, offset (within the sequence) and the piece's ids as
    32-bit integers. Sequences are numbered from 0, and all but the last are full. Documents are packed in their stored
    order; ``turn_column`` may split each partition into a few numbered groups (turns), which are packed in order.
    Documents with empty or null ids produce no records. Duplicate rows are not removed.

    The first pass counts tokens per partition and turn; the prefix sums are the start offsets for the second pass.
    Both passes read the same checkpoint, so they see the same rows in the same order even after executor loss.
    """
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token.")
    rows = identified(tokens, id_column).select(
        column(id_column).cast("long").alias("doc_id"),
        coalesce(column(ids_column), lit(b"")).alias("ids"),
        spark_partition_id().alias("part"),
        (column(turn_column) if turn_column else lit(0)).alias("turn"),
    )
    materialized = materialize(rows)
    sizes = (
        materialized.groupBy("part", "turn").agg(F.sum(octet_length("ids"))).collect()
    )
    bytes_per_group = {
        (partition_id, turn): size for partition_id, turn, size in sorted(sizes)
    }
    starts = accumulate(
        (size // id_bytes for size in bytes_per_group.values()), initial=0
    )
    group_offsets = tokens.sparkSession.sparkContext.broadcast(
        dict(zip(bytes_per_group, starts))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_packed = Counter()
        for batch in rebatch_by_bytes(
            _split_batches_by_turn(batches), _BLOCK_BYTES, "ids"
        ):
            key = batch["part"][0].as_py(), batch["turn"][0].as_py()
            pieces = _pieces(
                batch,
                group_offsets.value[key] + tokens_packed[key],
                sequence_length,
                id_bytes,
            )
            tokens_packed[key] += int(pieces["length"].to_numpy().sum())
            yield pieces

    return materialized.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble :func:`pack_documents` records into training rows of (sequence_id, n_tokens, boundaries, ids).

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    record = struct(
        "offset", struct("doc_id", "start", "length", "offset").alias("boundary"), "ids"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(record)).alias("records"),
    )
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length).cast("int")
    )
    ids = aggregate(
        "records.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids, padded_length * TOKEN_BYTES, lit(pad_id.to_bytes(TOKEN_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        col("records.boundary").alias("boundaries"),
        padded.alias("ids"),
    )


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the ``turn`` column changes value."""
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["turn"].to_numpy())) + 1
        yield from (
            batch[start:stop]
            for start, stop in pairwise([0, *boundaries, batch.num_rows])
        )


def _pieces(
    batch: pa.RecordBatch, global_offset: int, sequence_length: int, id_bytes: int
) -> pa.RecordBatch:
    """Split a batch that starts at token ``global_offset`` into pieces at document and sequence boundaries."""
    data, byte_offsets = get_bytes_and_offsets(batch["ids"])
    if (byte_offsets % id_bytes).any():
        raise ValueError(f"Ids must take {id_bytes} bytes each.")
    doc_offsets = byte_offsets // id_bytes
    boundaries = np.union1d(
        doc_offsets,
        np.arange(-global_offset % sequence_length, doc_offsets[-1], sequence_length),
    )
    row_indices = np.searchsorted(doc_offsets, boundaries[:-1], side="right") - 1
    sequence_id, offset = np.divmod(global_offset + boundaries[:-1], sequence_length)
    ids = data.view(f"<u{id_bytes}").astype(f"<u{TOKEN_BYTES}")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": boundaries[:-1] - doc_offsets[row_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[row_indices],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": from_bytes(ids, boundaries * TOKEN_BYTES, pa.large_binary()).cast(
                pa.binary()
            ),
        }
    )
