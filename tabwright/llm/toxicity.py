"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Labels are document-level only. Each sentence is scored by a logistic model over its terms (words and word
prefixes), and the noisy-OR of the sentence scores is trained against the label. The sentence scores also locate
the toxic spans. A long clean document scores no higher than a short one.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    length,
    lit,
    log,
    min_by,
    octet_length,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tabwright.functions.hashing import DEFAULT_SEED, random_sort_key
from tabwright.llm.batches import rebatch_by_bytes, lengths_to_offsets
from tabwright.llm.corpus import (
    column,
    select_id_and_text,
    identified,
    sanitize_text,
    with_ids,
)
from tabwright.llm.noisy_or import Bags, instance_hazard, probability
from tabwright.llm.sentences import Sentences
from tabwright.runtime import materialize_with_metrics, create_small_dataframe
from tabwright.sources.storage import Location

THRESHOLD = 0.5
STEM_LENGTHS = (3, 4, 5, 6, 7)
STEM_MARKER = "*"
MIN_LIFT = 2
MIN_PENALTY = 0.01
_BLOCK_BYTES = 8 * 2**20
_SIGNATURE_CHARS = 40
_SCORES_SCHEMA = "doc_id long, score double, sentences array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Up to ``rows_per_class`` labelled documents per class are sampled by id hash, stopping once their total length
    reaches ``chars_per_class``. Classes are then reweighted to their original proportions. The model keeps up to
    ``max_terms`` terms, those most significantly overrepresented in toxic documents. A term's regularization penalty
    is 1 when its log-likelihood ratio equals ``significance``, and decays with the inverse square of that ratio.
    """

    rows_per_class: int = 20_000
    chars_per_class: int = 64_000_000
    max_terms: int = 10_000
    significance: float = 9.0
    dropout: float = 0.3
    steps: int = 300
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and the noisy-OR leak, which is the baseline hazard of a document with no matching terms."""

    weights: dict[str, float]
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> "ToxicityModel":
        """Train on the documents labelled 0 or 1 in ``labels``, ignoring nulls and other values.

        Exact and near-duplicates with the same label are counted once. If either class is missing, the returned
        model scores every text 0.
        """
        label = column(label_column).cast("double")
        valid_df = identified(labels, id_column).filter(label.isin(0, 1))
        valid_df = valid_df.select(
            column(id_column).cast("long").alias("doc_id"), (label == 1).alias("toxic")
        )
        sample_df, class_counts = draw_sample(
            select_id_and_text(docs, id_column, text_column), valid_df, config
        )
        if not all(class_counts):
            return cls({}, 0.0)
        terms = _select_toxic_terms(sample_df, *class_counts, config.max_terms)
        penalties = (
            MIN_PENALTY + (config.significance / np.array(list(terms.values()))) ** 2
        )
        bags = _collect_bags(sample_df, list(terms))
        weights, leak = bags.fit(penalties, config.dropout, config.steps, config.seed)
        return cls(
            {
                term: weight
                for term, weight in zip(terms, weights.tolist())
                if weight > 0
            },
            leak,
        )

    @classmethod
    def load(cls, file: Location) -> "ToxicityModel":
        return cls(**json.loads(file.read_text()))

    def save(self, file: Location) -> None:
        file.write_text(json.dumps(asdict(self), ensure_ascii=False))

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return (doc_id, score, sentences) for each row, based only on its text.

        Empty or null text gets the baseline (leak) score. ``sentences`` lists the sentences at or above the threshold
        as (start, end, score), with offsets in code points. If a document reaches the threshold but no single
        sentence does, its highest-scoring sentences are listed instead.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
                parsed, sentence_scores, scores = self._judge(batch["text"])
                toxic_spans = _build_toxic_spans(parsed, sentence_scores, scores)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "sentences": toxic_spans,
                    }
                )

        return select_id_and_text(docs, id_column, text_column).mapInArrow(
            score_batches, _SCORES_SCHEMA
        )

    def drop_toxic(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns. Requires no shuffle."""

        @arrow_udf("double")
        def score_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_by_bytes(
                (pa.record_batch({"text": texts}) for texts in arrays), _BLOCK_BYTES
            ):
                yield pa.array(self._judge(batch["text"])[-1])

        return identified(docs, id_column).filter(
            score_texts(sanitize_text(text_column)) < THRESHOLD
        )

    def _judge(self, texts: pa.Array) -> tuple[Sentences, np.ndarray, np.ndarray]:
        """Return the parsed sentences, their scores, and each text's noisy-OR of its sentence scores and the leak."""
        terms = pa.array(list(self.weights), pa.large_string())
        weights = np.array([*self.weights.values(), 0.0])
        parsed = Sentences.of(texts)
        word_weights = weights[_lookup_term_indices(parsed.vocabulary, terms)].sum(
            axis=0
        )
        hazards = instance_hazard(
            np.bincount(parsed.sentence, word_weights[parsed.word], len(parsed.row))
        )
        return (
            parsed,
            probability(hazards),
            probability(self.leak + np.bincount(parsed.row, hazards, len(texts))),
        )


def draw_sample(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, list[int]]:
    """Return a (doc_id, text, toxic, weight) sample within the configured limits, and its clean and toxic counts."""
    labelled = with_ids(texts, labels.select("doc_id"))
    signatures = labelled.select(
        "doc_id",
        length("text").alias("chars"),
        _minhash_signature(col("text")).alias("signature"),
    )
    duplicate_groups = signatures.join(labels, "doc_id").groupBy("toxic", "signature")
    deduped, *class_counts = materialize_with_metrics(
        duplicate_groups.agg(
            F.min("doc_id").alias("doc_id"), min_by("chars", "doc_id").alias("chars")
        ),
        count_if(~col("toxic")),
        count_if("toxic"),
    )
    sampled_ids = []
    for toxic in (False, True):
        shuffled = deduped.filter(col("toxic") == toxic).orderBy(
            random_sort_key(["doc_id"], config.seed, "toxicity")
        )
        rows = shuffled.limit(config.rows_per_class).collect()
        char_offsets = lengths_to_offsets(
            np.array([row.chars for row in rows], np.int64)
        )
        sampled_ids.append(
            [
                row.doc_id
                for row, offset in zip(rows, char_offsets)
                if offset < config.chars_per_class
            ]
        )

    weights = [
        max(1, total) / max(1, len(ids))
        for total, ids in zip(class_counts, sampled_ids)
    ]
    rows = [
        (i, bool(toxic), weights[toxic] / min(weights))
        for toxic, ids in enumerate(sampled_ids)
        for i in ids
    ]
    sample_df = create_small_dataframe(
        texts.sparkSession, rows, "doc_id long, toxic boolean, weight double"
    )
    return texts.join(broadcast(sample_df), "doc_id"), [len(ids) for ids in sampled_ids]


def _minhash_signature(text: Column) -> Column:
    """Return the minimum hash of a text's long sentences. Near-duplicates usually share this signature."""
    sentences = F.filter(
        split(text, r"\."), lambda sentence: octet_length(sentence) >= _SIGNATURE_CHARS
    )
    return coalesce(
        array_min(transform(sentences, lambda sentence: xxhash64(sentence))),
        xxhash64(text),
    )


def _select_toxic_terms(
    sample_df: DataFrame, n_clean: int, n_toxic: int, max_terms: int
) -> dict[str, float]:
    """Return the words and shared prefixes overrepresented in toxic documents, with their log-likelihood ratios."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            parsed = Sentences.of(batch["text"])
            n_words = len(parsed.vocabulary)
            doc_word_pairs = pc.unique(
                parsed.row[parsed.sentence] * n_words + parsed.word
            ).to_numpy()
            row, word = np.divmod(doc_word_pairs, max(1, n_words))
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row]
            toxic, clean = (
                np.bincount(word[mask], minlength=n_words)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {
                    "word": parsed.vocabulary.cast(pa.string()),
                    "toxic": toxic,
                    "clean": clean,
                }
            )

    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    sums = [F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")]
    doc_freqs = sample_df.select("text", "toxic").mapInArrow(
        count_doc_freqs, "word string, toxic long, clean long"
    )
    stems = [
        when(length(word) > n, concat(substring(word, 1, n), lit(STEM_MARKER)))
        for n in STEM_LENGTHS
    ]
    toxic_word_hash = when(toxic > 0, xxhash64(word))
    terms = (
        doc_freqs.groupBy(word)
        .agg(*sums)
        .withColumn("term", explode(array(word, *stems)))
        .dropna(subset="term")
        .groupBy("term")
        .agg(*sums, (F.min(toxic_word_hash) < F.max(toxic_word_hash)).alias("shared"))
        .filter(col("shared") | ~col("term").endswith(STEM_MARKER))
    )
    lift = toxic / ((clean + 0.5) * (n_toxic / n_clean))
    rate = (toxic + clean) / (n_toxic + n_clean)
    log_ratio = toxic * log(toxic / (rate * n_toxic)) + zeroifnull(
        clean * log(clean / (rate * n_clean))
    )
    toxic_terms = terms.filter(lift >= MIN_LIFT).select(
        "term", log_ratio.alias("log_ratio")
    )
    return dict(
        toxic_terms.orderBy(desc("log_ratio"), "term").limit(max_terms).collect()
    )


def _lookup_term_indices(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the indices in ``terms`` of each word and its prefixes, one column per word, with -1 for no match."""
    is_stem = pc.ends_with(terms, STEM_MARKER)
    stems = pc.if_else(
        is_stem, pc.utf8_slice_codeunits(terms, 0, -1), pa.scalar(None, terms.type)
    )
    lengths = pc.utf8_length(words).to_numpy()
    term_indices = [pc.index_in(words, terms).fill_null(-1).to_numpy()]
    for n in STEM_LENGTHS:
        stem_indices = (
            pc.index_in(pc.utf8_slice_codeunits(words, 0, n), stems)
            .fill_null(-1)
            .to_numpy()
        )
        term_indices.append(np.where(lengths > n, stem_indices, -1))
    return np.stack(term_indices)


def _collect_bags(sample_df: DataFrame, terms: list[str]) -> Bags:
    """Collect occurrences of ``terms`` into one bag per document. Sentences without a match do not affect the fit."""
    term_array = pa.array(terms, pa.large_string())

    def find_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
            parsed = Sentences.of(batch["text"])
            term_indices = _lookup_term_indices(parsed.vocabulary, term_array).T
            matches = np.flatnonzero((term_indices >= 0).any(axis=1)[parsed.word])
            hit, variant = np.nonzero(term_indices[parsed.word[matches]] >= 0)
            sentence_idx = parsed.sentence[matches[hit]]
            offsets = lengths_to_offsets(
                np.bincount(parsed.row[sentence_idx], minlength=batch.num_rows)
            )
            starts = pa.ListArray.from_arrays(
                offsets, parsed.start[sentence_idx].astype(np.int32)
            )
            hits = pa.ListArray.from_arrays(
                offsets,
                term_indices[parsed.word[matches[hit]], variant].astype(np.int32),
            )
            yield batch.drop_columns("text").append_column(
                "starts", starts
            ).append_column("terms", hits)

    schema = (
        "doc_id long, toxic boolean, weight double, starts array<int>, terms array<int>"
    )
    table = (
        sample_df.mapInArrow(find_terms, schema)
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    )
    starts = table["starts"].combine_chunks()
    hits = table["terms"].combine_chunks()
    sentence_keys = (
        starts.value_parent_indices().to_numpy() << 32 | starts.flatten().to_numpy()
    )
    unique_keys, instance_idx = np.unique(sentence_keys, return_inverse=True)
    toxic = table["toxic"].to_numpy()
    weight = table["weight"].to_numpy()
    return Bags(
        toxic,
        weight,
        unique_keys >> 32,
        instance_idx,
        hits.flatten().to_numpy().astype(np.int64),
    )


def _build_toxic_spans(
    parsed: Sentences, sentence_scores: np.ndarray, document_scores: np.ndarray
) -> pa.ListArray:
    max_scores = np.zeros(len(document_scores))
    np.maximum.at(max_scores, parsed.row, sentence_scores)
    thresholds = np.where(
        document_scores >= THRESHOLD, np.minimum(max_scores, THRESHOLD), THRESHOLD
    )
    is_toxic = (sentence_scores >= thresholds[parsed.row]) & (sentence_scores > 0)
    fields = [
        values[is_toxic] for values in (parsed.start, parsed.end, sentence_scores)
    ]
    offsets = lengths_to_offsets(
        np.bincount(parsed.row[is_toxic], minlength=len(document_scores))
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["start", "end", "score"])
    )
