import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tabwright.llm import byte_bpe, jobs
from tabwright.llm.byte_bpe import ByteTokenizer
from tabwright.llm.byte_ranks import ByteRanks
from tabwright.llm.chunk_table import ChunkTable
from tabwright.llm.packing import assemble_sequences, pack_documents
from tabwright.runtime import create_small_dataframe
from tests.llm.samples import (
    create_documents_df,
    get_executed_plan,
    collect_sorted_tuples,
    with_clashing_columns,
)


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_contiguous(pieces, sequence_length: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_edge_case_and_random_texts_match_reference_tokenizer(spark, odd_rows, encode):
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x85",
        "a",
        "é",
        "7",
        "'",
        "s",
        "!",
        "。",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(1)
    rows = [
        *odd_rows,
        *((100 + i, "".join(rng.choice(fragments, 14))) for i in range(2000)),
    ]
    tokenizer = ByteTokenizer.load(
        spark, jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    )
    tokens = tokenizer.encode(
        create_documents_df(spark, [*rows, (None, "a")]), end_id=1
    )
    assert collect_sorted_tuples(tokens) == sorted(
        (doc_id, np.array(encode(text), "<u2").tobytes()) for doc_id, text in rows
    )


def test_ranks_match_tokenizer_across_scripts_and_return_none_for_unsupported_input(
    encode,
):
    ranks = ByteRanks.of(
        Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    )
    # Synthetic words that reveal whether a character is classified as a letter, a digit or whitespace.
    words = [
        f"{c}'s {c}1 \n\n{c}"
        for c in map(chr, [*range(0xD800), *range(0xE000, 0x20000)])
    ]
    assert [word for word in words if ranks.encode(word) != encode(word)[:-1]] == []
    assert (
        ranks.encode("a<|endoftext|>") is None and ranks.encode(" " * 2_000_000) is None
    )


@pytest.mark.parametrize(
    "tokens, merges, has_ranks",
    [
        (["bc", "ab", "abc"], [("b", "c"), ("a", "b"), ("a", "bc")], True),
        (["bc", "ab", "abc"], [("b", "c"), ("a", "b"), ("ab", "c")], False),
        (["ab", "bc"], [("b", "c"), ("a", "b")], False),
    ],
)
def test_uses_ranks_only_when_equivalent_to_bpe_merges(
    spark, tmp_path, tokens, merges, has_ranks
):
    reference_tokenizer = Tokenizer(
        BPE(
            {
                token: i
                for i, token in enumerate([*sorted(ByteLevel.alphabet()), *tokens])
            },
            merges,
        )
    )
    reference_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    reference_tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert (ByteTokenizer.load(spark, path).ranks is not None) == has_ranks
    (piece,) = jobs.tokenize_and_pack(
        create_documents_df(spark, [(1, "abc cabcab é")]), path
    ).collect()
    assert piece.ids == as_bytes([*reference_tokenizer.encode("abc cabcab é").ids, 1])


def test_tokenizes_parquet_input_without_shuffle(spark, tiny_tables):
    tokenizer = ByteTokenizer.load(
        spark, jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    )
    tokens = tokenizer.encode(
        spark.read.parquet(f"{tiny_tables}/documents.parquet"), end_id=1
    )
    assert "Exchange" not in get_executed_plan(tokens)


def test_sequences_match_with_and_without_chunk_table(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(byte_bpe, "ChunkTable", partial(ChunkTable, block_bytes=100))
    docs = create_documents_df(
        spark,
        [
            *odd_rows,
            (None, "no id"),
            *((100 + i, f"text {i} " * (i % 7)) for i in range(90)),
        ],
    )
    without_chunk_table = collect_sorted_tuples(
        jobs.tokenize_and_pack(docs, sequence_length=64)
    )
    monkeypatch.setattr(ByteRanks, "of", lambda _: None)
    assert without_chunk_table == collect_sorted_tuples(
        jobs.tokenize_and_pack(docs, sequence_length=64)
    )


def test_block_of_null_and_empty_texts_yields_only_eos_tokens(spark):
    pieces = jobs.tokenize_and_pack(
        create_documents_df(spark, [(2, ""), (1, None), (1, None)], partitions=1)
    )
    eos = as_bytes([1])
    assert collect_sorted_tuples(pieces.select("doc_id", "offset", "ids")) == [
        (1, 0, eos),
        (1, 1, eos),
        (2, 2, eos),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.load(spark, jobs.resolve_tokenizer_path("word_bpe_49k.json"))


def test_every_token_is_packed_exactly_once(spark, tables, sample_texts, encode):
    pieces = jobs.document_packing(spark, tables).collect()
    assert_contiguous(pieces, 2048)
    ids_by_doc = {doc_id: encode(text) for doc_id, text in sample_texts.items()}
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_packing_is_contiguous_across_partitions_empty_rows_and_duplicates(spark):
    lengths = {1: 3, 2: 8, 3: 0, 4: 29, 5: 1, 6: 16}
    rows = [
        (doc_id, as_bytes(range(100 * doc_id, 100 * doc_id + n)))
        for doc_id, n in lengths.items()
    ]
    tokens = create_small_dataframe(
        spark,
        [*rows, rows[0], (7, None), (None, as_bytes([9]))],
        "doc_id long, tokens binary",
    )
    pieces = pack_documents(
        with_clashing_columns(tokens).repartition(11), 8, ids_column="tokens"
    ).collect()
    assert_contiguous(pieces, 8)
    assert sum(piece.length for piece in pieces) == sum(lengths.values()) + lengths[1]
    for piece in pieces:
        first_id = 100 * piece.doc_id + piece.start
        assert piece.ids == as_bytes(range(first_id, first_id + piece.length))


@pytest.mark.parametrize("rest, padding", [(4, 0), (3, 5)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, rest, padding):
    rows = [(1, as_bytes(range(5))), (2, as_bytes(range(5, 8 + rest)))]
    pieces = pack_documents(
        create_small_dataframe(spark, rows, "doc_id long, ids binary"), 8
    )
    full_sequence, last_sequence = sorted(
        assemble_sequences(pieces, 8, pad_id=77).collect()
    )
    assert (full_sequence.ids, last_sequence.ids) == (
        as_bytes(range(8)),
        as_bytes([*range(8, 8 + rest), *[77] * padding]),
    )
    assert list(map(tuple, full_sequence.boundaries)) == [(1, 0, 5, 0), (2, 0, 3, 5)]


def test_empty_input_returns_no_pieces(no_docs):
    assert jobs.tokenize_and_pack(no_docs).collect() == []
