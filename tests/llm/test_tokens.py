import math
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tabwright.llm import jobs
from tabwright.llm.batches import split_texts, compress_arrays, decompress_arrays
from tabwright.llm.chunk_table import ChunkTable
from tabwright.llm.corpus import select_id_and_text
from tabwright.llm.pieces import PieceModel
from tabwright.llm.token_counts import ScoredTrie, Unigrams, count_tokens
from tabwright.runtime import create_small_dataframe
from tests.llm.samples import (
    create_documents_df,
    get_executed_plan,
    sha256,
    collect_sorted_tuples,
)

SCORES = {
    "▁": -2.5,
    "a": -3.25,
    "b": -3.5,
    "o": -4.0,
    "ab": -4.5,
    "▁a": -5.75,
    "aba": -7.75,
    "▁word": -3.5,
    "xx": -1.5,
}


def write_unigram_model(output_dir, scores: dict[str, float]) -> str:
    """Write a SentencePiece unigram model with the given pieces as hand-encoded protobuf and return its path."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
        )
        return b"\x0a" + bytes([len(body) + 2]) + body + b"\x18" + bytes([piece_type])

    path = output_dir / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(text, score, 1) for text, score in scores.items())
    )
    return str(path)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model(spark) -> PieceModel:
    return PieceModel.load(spark, jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))


def test_array_compression_round_trip():
    arrays = [
        np.array([-1, 2**40]),
        np.empty(0, np.int32),
        np.array([0.5, -2.0]),
        np.array([True, False]),
    ]
    decompressed = decompress_arrays(
        compress_arrays(*arrays), *[array.dtype for array in arrays]
    )
    assert [array.tolist() for array in decompressed] == [
        array.tolist() for array in arrays
    ]


@pytest.mark.parametrize("partitions_per_table, tables_used", [(128, 1), (2, 2)])
def test_each_distinct_chunk_is_processed_once_per_table(
    spark, partitions_per_table, tables_used
):
    processed_count = spark.sparkContext.accumulator(0)

    def compute_lengths(chunks: pa.Array) -> pa.ListArray:
        processed_count.add(len(chunks))
        return pa.array(
            [[len(chunk)] for chunk in chunks.to_pylist()], pa.list_(pa.int32())
        )

    def split_on_spaces(texts: pa.Array):
        return split_texts(texts, lambda data: data == ord(" "))

    rows = [(i, " a bb" * (i % 5) + " cccc a bb") for i in range(60)]
    chunk_table = ChunkTable(
        split_on_spaces,
        compute_lengths,
        np.int32,
        block_bytes=64,
        partitions_per_table=partitions_per_table,
    )
    result_df = chunk_table.apply(
        select_id_and_text(create_documents_df(spark, rows, 4)),
        lambda values: [values],
        "lengths array<int>",
    )
    assert collect_sorted_tuples(result_df) == [
        (i, [2, 3] * (i % 5) + [5, 2, 3]) for i in range(60)
    ]
    assert processed_count.value == 3 * tables_used
    assert get_executed_plan(result_df).count("MapInArrow") == 1


def test_round_trip_job_matches_sentencepiece(spark, tables, sample_texts, library):
    encoded = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded.items()
    ]
    assert collect_sorted_tuples(
        jobs.document_piece_round_trip(spark, tables)
    ) == sorted(expected)


def test_edge_case_encoding_and_decoding_match_sentencepiece(
    odd_docs, odd_rows, model, library
):
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in odd_rows]
    expected = sorted((doc_id, ids, library.decode(ids)) for doc_id, ids in encoded)
    assert (
        collect_sorted_tuples(
            model.encode(odd_docs).withColumn("decoded", model.decode("ids"))
        )
        == expected
    )
    assert collect_sorted_tuples(model.round_trip(odd_docs)) == expected


def test_decoding_skips_nulls(spark, model, library):
    first_id, second_id = library.encode("one two")
    ids_df = create_small_dataframe(
        spark,
        [(1, None), (2, []), (3, [first_id, None, second_id])],
        "id long, ids array<int>",
    )
    assert collect_sorted_tuples(ids_df.select("id", model.decode("ids"))) == [
        (1, ""),
        (2, ""),
        (3, "one two"),
    ]


def test_empty_input_and_blank_texts_yield_no_tokens(spark, no_docs, model):
    assert (
        model.encode(no_docs).collect() == count_tokens(no_docs, model).collect() == []
    )
    blank_docs = create_documents_df(spark, [(1, None), (2, "")])
    assert collect_sorted_tuples(model.encode(blank_docs)) == [(1, []), (2, [])]
    assert collect_sorted_tuples(count_tokens(blank_docs, model)) == [
        (1, 0, 0, 0.0),
        (2, 0, 0, 0.0),
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, tmp_path):
    with pytest.raises(ValueError, match="crosses"):
        PieceModel.load(spark, write_unigram_model(tmp_path, SCORES | {"a▁b": -1.5}))


def test_token_counts_match_sentencepiece_for_unigram_model(spark, odd_rows, tmp_path):
    path = write_unigram_model(tmp_path, SCORES)
    rows = [*odd_rows, (100, "ababa  aab abba bab??a")]
    reference_tokenizer = SentencePieceProcessor(model_file=path)
    counts_df = count_tokens(
        create_documents_df(spark, [*rows, (None, "a")]), PieceModel.load(spark, path)
    )
    assert collect_sorted_tuples(counts_df.select("doc_id", "n_tokens")) == sorted(
        (i, len(reference_tokenizer.encode(t or ""))) for i, t in rows
    )


def best_segmentation_score(word: str, unigrams: Unigrams) -> float:
    """Return the maximum score over all segmentations of the word."""

    @cache
    def score_suffix(start: int) -> float:
        scores = [
            unigrams.scores.get(word[start:stop], -math.inf)
            for stop in range(start + 1, len(word) + 1)
        ]
        if scores and scores[0] == -math.inf:
            scores[0] = unigrams.unknown
        return max(
            (
                score + score_suffix(start + size)
                for size, score in enumerate(scores, 1)
            ),
            default=0.0,
        )

    return score_suffix(0)


@settings(deadline=None)
@given(st.sets(st.text("▁abxé", min_size=1, max_size=9), max_size=20))
def test_trie_finds_best_scores_and_scores_each_prefix_once(words):
    unigrams = Unigrams.of(SCORES, byte_fallback=True)
    trie = ScoredTrie(unigrams)
    for word in sorted(words):
        count, score = trie.insert(word)
        assert (count, score) == (
            ScoredTrie(unigrams).insert(word)[0],
            best_segmentation_score(word, unigrams),
        )
    assert trie.nodes == len(
        {word[:stop] for word in words for stop in range(1, len(word) + 1)}
    )


def test_token_counts_for_ties_and_unknown_characters():
    assert ScoredTrie(Unigrams.of(SCORES, True)).insert("aba") == (1, -7.75)
    assert ScoredTrie(Unigrams.of(SCORES, True)).insert("é漢")[0] == 5
    assert ScoredTrie(Unigrams.of(SCORES, False)).insert("é漢")[0] == 1


def test_token_counts_job_matches_full_text_viterbi_and_approximates_bpe_counts(
    spark, tables, sample_texts, library
):
    counts = {
        row.doc_id: row for row in jobs.document_token_counts(spark, tables).collect()
    }
    assert counts.keys() == sample_texts.keys()
    unigrams = Unigrams.from_model(library)
    for doc_id in list(sample_texts)[:60]:
        n_tokens, log_prob = ScoredTrie(unigrams).insert(
            library.normalize(sample_texts[doc_id])
        )
        assert (counts[doc_id].n_tokens, counts[doc_id].log_prob) == (
            n_tokens,
            pytest.approx(log_prob),
        )
    bpe_token_count = sum(map(len, library.encode(list(sample_texts.values()))))
    assert sum(row.n_tokens for row in counts.values()) == pytest.approx(
        bpe_token_count, rel=0.05
    )
