"""Byte-level BPE tokenization of whole corpora, using a chunk table so that only distinct words are encoded."""

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabwright.llm.batches import (
    split_texts,
    from_bytes,
    lengths_to_offsets,
    shift_mask,
)
from tabwright.llm.byte_ranks import ByteRanks
from tabwright.llm.chunk_table import ChunkTable
from tabwright.llm.corpus import select_id_and_text
from tabwright.runtime import broadcast_object

_WORDS_PER_CALL = 8192


@dataclass(frozen=True)
class ByteTokenizer:
    """A broadcast tokenizer, its token id width (2 or 4 bytes) and its optional tiktoken merge ranks."""

    tokenizer: Broadcast
    id_bytes: int
    ranks: Broadcast | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteTokenizer":
        """Load and broadcast a tokenizer file. Raise ``ValueError`` if words cannot be tokenized independently."""
        tokenizer = Tokenizer.from_file(os.fspath(path))
        splitter = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        splits_words = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        spans_words = any(
            token.lstrip or token.rstrip or re.search(r"\S\s", token.content)
            for token in added_tokens
        )
        if tokenizer.normalizer is not None or spans_words or not splits_words:
            raise ValueError(
                f"{path} is not a plain byte-level tokenizer, so its words cannot be encoded one by one."
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_bytes = 2 if max(tokenizer.get_vocab().values()) < 2**16 else 4
        ranks = ByteRanks.of(tokenizer)
        return cls(
            spark.sparkContext.broadcast(tokenizer),
            id_bytes,
            ranks and broadcast_object(spark, ranks),
        )

    def encode(
        self,
        docs: DataFrame,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        turn_column: str | None = None,
    ) -> DataFrame:
        """Tokenize each row and append ``end_id``, returning (doc_id, ids).

        Token ids are packed as little-endian integers of ``id_bytes`` bytes each. Empty or null text produces only
        ``end_id``. A special token string in the text is encoded as that token.
        For ``turn_column``, see :meth:`ChunkTable.apply`.
        """
        eos = np.array(end_id, f"<u{self.id_bytes}")

        def append_eos(ids: pa.ListArray) -> list[pa.Array]:
            lengths = ids.value_lengths().to_numpy()
            flat_ids = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos)
            return [
                from_bytes(
                    flat_ids,
                    lengths_to_offsets(lengths + 1) * eos.itemsize,
                    pa.large_binary(),
                ).cast(pa.binary())
            ]

        # With tiktoken ranks, re-encoding a word in each block is cheaper than shuffling it.
        table = ChunkTable(
            lambda texts: split_texts(texts, _find_word_boundaries),
            self._segment,
            eos.dtype,
            shared=not self.ranks,
        )
        return table.apply(
            select_id_and_text(docs, id_column, text_column),
            append_eos,
            "ids binary",
            turn_column,
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encode_fn = self._ids_by_ranks if self.ranks else self._ids_by_merges
        list_type = pa.list_(pa.from_numpy_dtype(f"<u{self.id_bytes}"))
        return pa.concat_arrays(
            [
                pa.array(
                    encode_fn(list(batch.to_numpy(zero_copy_only=False))), list_type
                )
                for batch in batches
            ]
        )

    def _ids_by_ranks(self, words: list[str]) -> list[list[int]]:
        ranks = self.ranks.value
        return [ranks.encode(word) or self._ids_by_merges([word])[0] for word in words]

    def _ids_by_merges(self, words: list[str]) -> list[list[int]]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self.tokenizer.value.encode_batch_fast(
                words, add_special_tokens=False
            )
        ]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds that follow a known non-whitespace character, where the pre-tokenizer always splits."""
    maybe_unicode_space = shift_mask(data == 0xC2, 2) | shift_mask(
        (data >= 0xE1) & (data <= 0xE3), 3
    )
    return (
        ((data == 0x20) | (data == 0x0A))
        & shift_mask(data > 0x20, 1)
        & ~maybe_unicode_space
    )
