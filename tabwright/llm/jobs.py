"""Jobs that apply each operator to a whole corpus table and return the result in a form that is easy to compare.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). A ``tokenizer`` is a path, or the name of a file in ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tabwright.llm import simhash
from tabwright.llm.byte_bpe import ByteTokenizer
from tabwright.llm.corpus import read_corpus
from tabwright.llm.exact_dedup import find_exact_duplicates
from tabwright.llm.html_extraction import extract_main_text
from tabwright.llm.packing import pack_documents
from tabwright.llm.pieces import PieceModel
from tabwright.llm.pii import PiiModel
from tabwright.llm.pii_labelers import PII_TYPES
from tabwright.llm.token_counts import count_tokens
from tabwright.llm.top_k import quantize, top_k
from tabwright.llm.toxicity import THRESHOLD, ToxicityModel
from tabwright.llm.warc import parse_page_id, read_warc, write_warc
from tabwright.sources.tables import resolve_output_location
from tabwright.sources.versions import new_version

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
FOLDS = 5


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text using the most common article paths for its host."""
    texts = extract_main_text(read_corpus(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(read_corpus(spark, source, "documents"))


def page_archive_round_trip(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back the record metadata."""
    with new_version(resolve_output_location(spark, output) / "pages.warc") as archives:
        write_warc(
            read_corpus(spark, source, "pages"), archives.path, min_revisit_bytes
        )
    return read_warc(spark, archives.path, payloads=False).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the base spans."""
    docs = read_corpus(spark, source, "documents")
    detections = (
        PiiModel.fit(docs)
        .find(docs)
        .withColumn("base", F.filter("spans", lambda span: span["base"]))
    )

    def format_spans(spans_column: str) -> Column:
        return array_join(
            transform(
                spans_column, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    counts = [
        count_base_spans(pii_type.name) for pii_type in PII_TYPES if pii_type.base
    ]
    digest = sha2(format_spans("base"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def document_piece_round_trip(
    spark: SparkSession, source: str, *, tokenizer: str = PIECE_MODEL
) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, returning digests of the ids and decoded text."""
    model = PieceModel.load(spark, resolve_tokenizer_path(tokenizer))
    return model.round_trip(read_corpus(spark, source, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_top_matches(
    spark: SparkSession, source: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top ``k`` matches by quantized inner product for each vec_id divisible by ``query_every``."""
    vectors = read_corpus(spark, source, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def document_token_counts(
    spark: SparkSession, source: str, *, tokenizer: str = PIECE_MODEL
) -> DataFrame:
    """Count the words and tokens in every document, treating a SentencePiece vocabulary as a unigram model."""
    return count_tokens(
        read_corpus(spark, source, "documents"),
        PieceModel.load(spark, resolve_tokenizer_path(tokenizer)),
    )


def document_near_duplicates(
    spark: SparkSession,
    source: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of SimHash fingerprints within Hamming distance ``max_distance``."""
    groups = simhash.find_near_duplicates(
        read_corpus(spark, source, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_packing(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into full training sequences and return each segment with a checksum of its token ids."""
    return tokenize_and_pack(
        read_corpus(spark, source, "documents"), tokenizer, sequence_length
    ).drop("ids")


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity and locate toxic sentences. A fifth of the labels is held out."""
    scored = fit_toxicity(spark, source).score(read_corpus(spark, source, "documents"))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    spans = transform(
        "sentences", lambda sentence: concat_ws(":", sentence["start"], sentence["end"])
    )
    toxic_spans = array_join(spans, ",").alias("offending_sentences")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, toxic_spans
    )


def fit_toxicity(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read_corpus(spark, source, "labels").filter(~_is_held_out())
    return ToxicityModel.fit(read_corpus(spark, source, "documents"), labels)


def tokenize_and_pack(
    docs: DataFrame,
    tokenizer: str = BYTE_TOKENIZER,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and pack documents, returning each segment's boundaries, token ids and checksum."""
    model = ByteTokenizer.load(docs.sparkSession, resolve_tokenizer_path(tokenizer))
    tokens = model.encode(docs, END_OF_DOCUMENT, turn_column="turn")
    segments = pack_documents(
        tokens, sequence_length, model.id_bytes, turn_column="turn"
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative name against ``$TOKENIZER_DIR``, or the working directory if that is not set."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


JOBS = (
    page_main_text,
    page_archive_round_trip,
    document_exact_copies,
    document_near_duplicates,
    document_personal_data,
    document_toxicity,
    document_piece_round_trip,
    document_token_counts,
    document_packing,
    embedding_top_matches,
)
