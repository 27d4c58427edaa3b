"""Split a batch of texts into sentences and lowercase words, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.batches import split_texts, lengths_to_offsets, shift_mask

_SENTENCE_END = r"""[.!?]["')\]]*\s|\n"""
_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Sentences:
    """Sentences end at a line break, or at whitespace after '.', '!' or '?'. They cover their text without gaps.

    ``row``, ``start`` and ``end`` have one entry per sentence; the last two are code point offsets in the row's text.
    ``word`` and ``sentence`` have one entry per word occurrence, and ``word`` indexes into ``vocabulary``.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    vocabulary: pa.Array
    word: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Segment texts. Regexes run once per distinct chunk (a non-whitespace run plus its trailing whitespace)."""
        chunks, counts = split_texts(
            texts, lambda data: (data > 0x20) & shift_mask(data <= 0x20, 1)
        )
        distinct = chunks.dictionary
        codes = chunks.indices.to_numpy()
        text_offsets = lengths_to_offsets(counts)

        is_sentence_end = pc.match_substring_regex(distinct, _SENTENCE_END).to_numpy(
            zero_copy_only=False
        )
        boundaries = np.union1d(
            text_offsets, np.flatnonzero(is_sentence_end[codes]) + 1
        )
        row_indices = np.searchsorted(text_offsets, boundaries[:-1], side="right") - 1
        char_offsets = lengths_to_offsets(pc.utf8_length(distinct).to_numpy()[codes])
        text_starts = char_offsets[text_offsets[row_indices]]

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(distinct), _WORD_SEPARATOR, " "
        )
        tokens = pc.ascii_split_whitespace(normalized)
        is_word = pc.not_equal(tokens.values, "")
        words = tokens.values.filter(is_word).dictionary_encode()
        word_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        chunk_words = pa.ListArray.from_arrays(word_offsets, words.indices).take(codes)
        sentence_indices = np.repeat(
            np.arange(len(row_indices)),
            np.diff(chunk_words.offsets.to_numpy()[boundaries]),
        )
        start = char_offsets[boundaries[:-1]] - text_starts
        end = char_offsets[boundaries[1:]] - text_starts
        return cls(
            row_indices,
            start,
            end,
            words.dictionary,
            chunk_words.values.to_numpy(),
            sentence_indices,
        )
