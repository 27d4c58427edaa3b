"""SentencePiece encoding and decoding. A chunk table is used to tokenize each distinct word only once."""

import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tabwright.llm.batches import split_texts, lengths_to_offsets, shift_mask
from tabwright.llm.chunk_table import ChunkTable
from tabwright.llm.corpus import select_id_and_text

SPACE_MARKER = "▁"
_WORDS_PER_CALL = 8192
# A serialized normalizer_spec with no character map, no dummy prefix and no whitespace removal. Appending it to a
# model file overrides those three settings.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A broadcast SentencePiece model. ``verbatim`` tokenizes text that ``processor`` has already normalized."""

    processor: Broadcast
    verbatim: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a model file. Raises ``ValueError`` if a piece spans two words, which rules out per-word encoding."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        for piece in processor.id_to_piece(list(range(processor.vocab_size()))):
            if re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece):
                raise ValueError(f"The piece {piece!r} crosses a white-space marker.")
        verbatim = SentencePieceProcessor(model_proto=serialized + _NO_NORMALIZATION)
        return cls(
            spark.sparkContext.broadcast(processor),
            spark.sparkContext.broadcast(verbatim),
        )

    def encode(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return (doc_id, ids) per row, matching SentencePiece without BOS or EOS. Empty or null text has no ids."""
        table = ChunkTable(self.marked_words, self._segment, np.int32)
        return table.apply(
            select_id_and_text(docs, id_column, text_column),
            lambda ids: [ids],
            "ids array<int>",
        )

    def round_trip(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return (doc_id, ids, decoded). Runs :meth:`encode` and :meth:`decode` in one task to save a Python worker."""
        table = ChunkTable(self.marked_words, self._segment, np.int32)
        schema = "ids array<int>, decoded string"
        return table.apply(
            select_id_and_text(docs, id_column, text_column),
            lambda ids: [ids, self._texts(ids)],
            schema,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array is treated as empty, and null ids are skipped."""

        @arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return self._texts(id_lists)

        return decoded(ids)

    def marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalize texts and split them into words, keeping each word's leading whitespace markers."""
        processor = self.processor.value
        normalized = pa.array(
            (processor.normalize(text.as_py()) for text in texts),
            pa.large_string(),
            size=len(texts),
        )
        return split_texts(normalized, _find_marker_run_starts)

    def _texts(self, id_lists: pa.ListArray) -> pa.Array:
        values, offsets = id_lists.flatten(), lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if values.null_count:
            offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        processor = self.processor.value
        ids = values.drop_null().to_numpy()
        texts = (
            processor.decode(ids[start:stop].tolist())
            for start, stop in pairwise(offsets)
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    def _segment(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self.verbatim.value.encode(batch, num_threads=1) for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
        )


def _find_marker_run_starts(data: np.ndarray) -> np.ndarray:
    first_byte, second_byte, third_byte = SPACE_MARKER.encode()
    is_marker = (
        (data == first_byte)
        & shift_mask(data == second_byte, -1)
        & shift_mask(data == third_byte, -2)
    )
    return is_marker & ~shift_mask(is_marker, 3)
