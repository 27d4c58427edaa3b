"""Token counting under a unigram model, using a trie to share Viterbi state across distinct pre-tokens."""

import math
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tabwright.llm.chunk_table import ChunkTable
from tabwright.llm.corpus import select_id_and_text
from tabwright.llm.pieces import PieceModel

UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Unigrams:
    """Log probabilities of pieces. Suffixes that are not pieces themselves score -inf, so searches can stop early.

    An out-of-vocabulary character scores ``unknown``. With byte fallback it counts as one token per byte; otherwise
    a run of such characters counts as one token.
    """

    scores: Mapping[str, float]
    unknown: float
    byte_fallback: bool

    @classmethod
    def of(cls, scores: Mapping[str, float], byte_fallback: bool) -> "Unigrams":
        suffixes = {
            piece[start:]: -math.inf
            for piece in scores
            for start in range(1, len(piece))
        }
        return cls(
            {**suffixes, **scores},
            min(scores.values(), default=0.0) - UNKNOWN_PENALTY,
            byte_fallback,
        )

    @classmethod
    def from_model(cls, processor: SentencePieceProcessor) -> "Unigrams":
        """Read a unigram model's scores, or convert a BPE model's integer ranks to log probabilities by Zipf's law."""
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(f(i) for f in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls.of(scores, any(map(processor.is_byte, ids)))


class ScoredTrie:
    """A trie in which each node holds the forward score and token count of its prefix's best segmentation.

    A node is scored on creation using only its ancestors, so words with a common prefix share that work. Words are
    inserted in sorted order, so earlier branches are never revisited and only the current one is stored.
    """

    def __init__(self, unigrams: Unigrams) -> None:
        self.unigrams = unigrams
        self.nodes = 0
        self._branch = ""
        self._forward = array("d", [0])
        self._tokens = array("q", [0])
        self._ends_unknown = array("b", [0])

    def insert(self, word: str) -> tuple[int, float]:
        """Insert a word and return its token count and score. Ties are broken in favour of the longer last piece."""
        forward = self._forward
        token_counts = self._tokens
        ends_unknown = self._ends_unknown
        get_score = self.unigrams.scores.get
        neg_inf = -math.inf
        prefix_length = len(commonprefix([self._branch, word]))
        del (
            forward[prefix_length + 1 :],
            token_counts[prefix_length + 1 :],
            ends_unknown[prefix_length + 1 :],
        )
        self._branch = word
        self.nodes += len(word) - prefix_length

        for end in range(prefix_length, len(word)):
            score = get_score(word[end], neg_inf)
            added_tokens = 1
            if is_unknown := score == neg_inf:
                score = self.unigrams.unknown
                added_tokens = (
                    len(word[end].encode())
                    if self.unigrams.byte_fallback
                    else 1 - ends_unknown[end]
                )
            best_score = forward[end] + score
            best_count = token_counts[end] + added_tokens
            for start in range(end - 1, -1, -1):
                if (score := get_score(word[start : end + 1])) is None:
                    break
                if (candidate_score := forward[start] + score) >= best_score:
                    best_score = candidate_score
                    best_count = token_counts[start] + 1
                    is_unknown = False
            forward.append(best_score)
            token_counts.append(best_count)
            ends_unknown.append(is_unknown)
        return token_counts[-1], forward[-1]


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, n_words, n_tokens, log_prob) for each row's most probable segmentation.

    Empty or null text yields zeros. For a unigram model the counts match SentencePiece. A BPE vocabulary is treated
    as a unigram model (see :meth:`Unigrams.from_model`), so its counts only approximate those of BPE merging.
    """
    unigrams = Unigrams.from_model(model.processor.value)

    def score_words(words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        trie = ScoredTrie(unigrams)
        word_stats = np.empty((len(words), 2))
        sorted_stats = (trie.insert(word.as_py()) for word in words.take(order))
        word_stats[order.to_numpy()] = np.fromiter(
            sorted_stats, (np.float64, 2), len(words)
        )
        # Model files store single-precision scores; extra precision would only increase the shuffle size.
        word_stats[:, 1] = word_stats[:, 1].astype(np.float32)
        return pa.ListArray.from_arrays(
            np.arange(0, word_stats.size + 1, 2), word_stats.ravel()
        )

    def aggregate_by_document(word_stats: pa.ListArray) -> list[np.ndarray]:
        n_words = word_stats.value_lengths().to_numpy().astype(np.int64) // 2
        row_indices = np.repeat(np.arange(len(word_stats)), n_words)
        token_counts, scores = word_stats.flatten().to_numpy().reshape(-1, 2).T
        n_tokens, log_prob = (
            np.bincount(row_indices, values, len(word_stats))
            for values in (token_counts, scores)
        )
        return [n_words, n_tokens.astype(np.int64), log_prob.astype(np.float64)]

    table = ChunkTable(model.marked_words, score_words, np.float64)
    schema = "n_words long, n_tokens long, log_prob double"
    return table.apply(
        select_id_and_text(docs, id_column, text_column), aggregate_by_document, schema
    )
