"""PII detection and redaction with weak supervision, using only Spark SQL functions on the executors.

Regexes generate candidate spans and three labelers vote on each. A single pass counts each combination of votes and
surface features. From those counts, expectation-maximisation estimates each labeler's reliability, and its soft labels
train a logistic span classifier. The classifier is a column expression, so inference needs no shuffle.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from tabwright.functions.literals import map_lookup
from tabwright.llm.corpus import column, identified, sanitize_text
from tabwright.llm.pii_labelers import PII_TYPES, LABELERS, PiiType
from tabwright.llm.weak_labels import LabelModel, fit_classifier
from tabwright.runtime import collect_bounded

CONTEXT_CHARS = 40
# Categories for the text immediately before and after a span. Unmatched context falls into one extra category.
LEFT_CONTEXT_PATTERNS = (r"[\p{L}0-9]\z", r"[:=][\s\"']*\z", r"(?:\A|[.!?\n])\s*\z")
RIGHT_CONTEXT_PATTERNS = (r"\A[\p{L}0-9]", r"\A[.,;:!?\"')]")
NUM_LENGTH_BUCKETS = 7
# Cardinality of each feature: the votes, then span length, digit ratio, left context and right context.
FEATURE_SIZES = (
    *[3] * len(LABELERS),
    NUM_LENGTH_BUCKETS,
    4,
    len(LEFT_CONTEXT_PATTERNS) + 1,
    len(RIGHT_CONTEXT_PATTERNS) + 1,
)


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities and classifier weights for each PII type."""

    reliabilities: Mapping[str, LabelModel]
    weights: Mapping[str, np.ndarray]

    @classmethod
    def fit(
        cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "PiiModel":
        """Fit on all candidates in all rows. A PII type with no candidates keeps its prior, which needs two votes."""
        candidates = identified(docs, id_column).select(
            inline_outer(_find_all_candidates(text_column))
        )
        pattern_counts = (
            candidates.filter(col("kind").isNotNull())
            .groupBy("kind", "base", "features")
            .count()
        )
        rows = sorted(
            collect_bounded(
                pattern_counts,
                len(PII_TYPES) * math.prod(FEATURE_SIZES),
                "feature patterns",
            )
        )

        reliabilities = {}
        weights = {}
        n_votes = len(LABELERS)
        for pii_type in PII_TYPES:
            type_rows = [
                [row["count"], row.base, *row.features]
                for row in rows
                if row.kind == pii_type.name
            ]
            counts, base, *features = (
                np.array(type_rows, np.int64).reshape(-1, 2 + len(FEATURE_SIZES)).T
            )
            votes = np.stack(features[:n_votes], axis=1) - 1
            surface = np.hstack(
                [
                    np.eye(size)[x]
                    for size, x in zip(FEATURE_SIZES[n_votes:], features[n_votes:])
                ]
            )
            reliabilities[pii_type.name] = LabelModel.fit(votes, counts, base == 1)
            weights[pii_type.name] = fit_classifier(
                reliabilities[pii_type.name], votes, surface, counts, base == 1
            )
        return cls(reliabilities, weights)

    def find(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Detect PII and return (doc_id, spans) for every row. Empty or null text has no spans.

        A span is (kind, start, end, base), in code points with the end exclusive, ordered by PII type and start. Base
        spans are the valid emails, IP addresses, card numbers and international phone numbers, and are always
        reported. Other spans are reported if the classifier accepts them. Spans of different types may overlap.
        """
        doc_id = column(id_column).cast("long").alias("doc_id")
        return identified(docs, id_column).select(
            doc_id, self._spans(text_column).alias("spans")
        )

    def redact(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Replace each span with its PII type, such as ``[EMAIL]``. Nulls and texts without spans are unchanged.

        Overlapping spans are merged into one placeholder with the type of the first span.
        """
        text = sanitize_text(text_column)
        ranges = transform(
            self._spans(text_column),
            lambda span: struct(span["start"], span["end"], span["kind"]),
        )
        redacted = _let(
            sort_array(ranges).cast("array<struct<start:int,end:int,kind:string>>"),
            lambda spans: when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(
                column(text_column)
            ),
        )
        return identified(docs, id_column).withColumn(text_column, redacted)

    def _spans(self, text_column: str) -> Column:
        weights_by_type = {
            name: values.tolist() for name, values in self.weights.items()
        }
        weight_offsets = lit(
            [sum(FEATURE_SIZES[:i]) for i in range(len(FEATURE_SIZES))]
        )

        def is_pii(span: Column) -> Column:
            weights = map_lookup(span["kind"], weights_by_type, "array<double>")
            terms = zip_with(
                span["features"],
                weight_offsets,
                lambda value, offset: get(weights, offset + value),
            )
            return span["base"] | (
                aggregate(terms, lit(0.0), lambda acc, x: acc + x) > 0
            )

        pii_spans = F.filter(_find_all_candidates(text_column), is_pii)
        return transform(pii_spans, lambda span: span.dropFields("features"))


@cache
def _find_all_candidates(text_column: str) -> Column:
    """Find candidates for each PII type whose trigger matches. Cached because the expression takes seconds to build."""
    triggers = list(dict.fromkeys(pii_type.trigger for pii_type in PII_TYPES))

    def find_in_text(text: Column) -> Column:
        def find_for_triggered_types(has_trigger: Column) -> Column:
            by_type = [
                when(has_trigger[triggers.index(t.trigger)], _find_candidates(text, t))
                for t in PII_TYPES
            ]
            return flatten(F.filter(array(*by_type), lambda spans: spans.isNotNull()))

        return _let(
            array(*[text.rlike(trigger) for trigger in triggers]),
            find_for_triggered_types,
        )

    return _let(sanitize_text(text_column), find_in_text)


def _find_candidates(text: Column, pii_type: PiiType) -> Column:
    """Return the leftmost non-overlapping matches as (kind, start, end, base, features), or null if there are none.

    Offsets and context come from the gaps between matches, since indexing into a long text costs a scan each time.
    """

    def build_span(
        match: Column, end: Column, gap_before: Column, gap_after: Column
    ) -> Column:
        features = _let(
            substring(gap_before, -CONTEXT_CHARS, CONTEXT_CHARS),
            lambda left_context: _extract_features(
                pii_type, match, left_context, substring(gap_after, 1, 1)
            ),
        )
        return _let(
            features,
            lambda values: struct(
                lit(pii_type.name).alias("kind"),
                (end - length(match)).alias("start"),
                end.alias("end"),
                (lit(pii_type.base) & (values[LABELERS.index("regex")] == 2)).alias(
                    "base"
                ),
                values.alias("features"),
            ),
        )

    def to_spans(matches: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            lambda a, b: a + b,
        )
        return transform(
            ends, lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1])
        )

    return _let(
        regexp_extract_all(text, lit(pii_type.pattern), 0),
        lambda matches: when(
            F.size(matches) > 0,
            _let(split(text, pii_type.pattern), lambda gaps: to_spans(matches, gaps)),
        ),
    )


def _extract_features(
    pii_type: PiiType, span: Column, left_context: Column, right_context: Column
) -> Column:
    def categorize(context: Column, patterns: tuple[str, ...]) -> Column:
        return coalesce(
            *[when(context.rlike(p), i) for i, p in enumerate(patterns)],
            lit(len(patterns))
        )

    length_bucket = least(floor(log2(length(span))), lit(NUM_LENGTH_BUCKETS - 1))
    digit_bucket = ceil(3 * (regexp_count(span, lit("[0-9]")) / length(span)))
    surface = [
        length_bucket.cast("int"),
        digit_bucket.cast("int"),
        categorize(left_context, LEFT_CONTEXT_PATTERNS),
        categorize(right_context, RIGHT_CONTEXT_PATTERNS),
    ]
    return array(*[vote + 1 for vote in pii_type.votes(span, left_context)], *surface)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans, which must be sorted by start, with placeholders. UTF-32 allows slicing without a scan."""
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    byte_order_mark, substring(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def redact(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, redact), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(
            _prefix_scan(spans["end"], greatest),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of counts.

    Uses recursive doubling because appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return _let(
        values.cast("array<int>"),
        lambda items: aggregate(
            sequence(lit(0), ceil(log2(F.size(items)))), items, scan_step
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Inside a lambda, Spark re-evaluates every reference."""
    return transform(array(value), lambda bound: body(bound))[0]
