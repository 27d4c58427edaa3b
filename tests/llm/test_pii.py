"""All names, addresses, numbers and keys in this file are synthetic test data."""

import re

import numpy as np
import pytest

from tabwright.llm import jobs
from tabwright.llm.pii import PiiModel
from tabwright.llm.weak_labels import LabelModel
from tests.llm.samples import (
    create_documents_df,
    get_executed_plan,
    sha256,
    collect_sorted_tuples,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text: str | None) -> list[tuple[str, int, int]]:
    kinds = [kind for kind in BASELINE_RULES if kind != "email" or "@" in (text or "")]
    matches = (
        (kind, match)
        for kind in kinds
        for match in re.finditer(BASELINE_RULES[kind][0], text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if BASELINE_RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, tables) -> PiiModel:
    return PiiModel.fit(spark.read.parquet(f"{tables}/documents.parquet"))


def test_job_finds_all_baseline_spans_without_false_positives(
    spark, tables, sample_texts
):
    result_df = jobs.document_personal_data(spark, tables)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        text = sample_texts[row.doc_id]
        spans = find_baseline_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in BASELINE_RULES),
            sha256(serialized_spans),
        )
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer('(?i)token.{1,12}"([0-9a-f]{40})"', text)
        ]
        assert row.spans == ",".join(filter(None, [serialized_spans, *secret_spans]))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_spans_match_baseline_for_edge_case_and_random_texts(spark, model, odd_rows):
    fragments = [
        "a",
        "_",
        "@",
        "x@y.z",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "😀",
    ]
    fragments.append("4111" + "1111" * 3)
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(fragments, 16)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 20_000,
        "a@" + "b." * 20_000 + "c",
        "😀 10.0.0.1, " * 3000,
        "9" * 30 + ".1.1.1",
    ]
    rows = [*odd_rows, *enumerate(texts, start=100)]
    detections = model.find(
        create_documents_df(spark, [*rows, (None, "a@b.c")])
    ).collect()
    actual = sorted(
        (row.doc_id, [span[:3] for span in row.spans if span.base])
        for row in detections
    )
    assert actual == sorted(
        (doc_id, find_baseline_spans(text)) for doc_id, text in rows
    )


def test_redacts_only_spans_with_labeler_agreement(spark, model):
    expected_redactions = {
        "Write to jo@mail.example.com or jo [at] example [dot] org.": "Write to [EMAIL] or [SPELLED_EMAIL].",
        "Ask Dr. Mary Ellsworth or John Smith, phone (212) 555-0142": "Ask Dr. [NAME] or [NAME], phone [LOCAL_PHONE]",
        "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.": "SSN [NATIONAL_ID], IBAN [IBAN].",
        "She lives at 12 Old Mill Road now": "She lives at [ADDRESS] now",
        'password = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'password = "[SECRET]"',
        "\ufeff😀 +10.20.30.40\ufeff and u@10.0.0.1 😀": "\ufeff😀 [PHONE]\ufeff and [EMAIL] 😀",
    }
    clean_texts = [
        None,
        "",
        "Green Valley is near George Washington University.",
        "order 4111111111111112 of 2024-01-02, version 1.2.3.400",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
    ]
    docs = create_documents_df(spark, enumerate([*expected_redactions, *clean_texts]))
    redacted_df = model.redact(docs)
    assert redacted_df.columns == docs.columns
    assert [
        text for _, text in collect_sorted_tuples(redacted_df.select("doc_id", "text"))
    ] == [*expected_redactions.values(), *clean_texts]


def test_model_fitted_on_empty_input_requires_two_votes(spark, no_docs):
    detections_df = PiiModel.fit(no_docs).find(
        create_documents_df(spark, [(1, "John Smith"), (2, "John Deere")])
    )
    assert [len(spans) for _, spans in collect_sorted_tuples(detections_df)] == [1, 0]


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.8, 0.6])
    true_labels = rng.random(200_000) < 0.3
    votes = np.where(
        (rng.random((len(true_labels), 3)) < accuracies) == true_labels[:, None], 1, -1
    )
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    label_model = LabelModel.fit(patterns, counts, np.zeros(len(counts), bool))
    assert label_model.prevalence == pytest.approx(0.3, abs=0.02)
    assert label_model.vote_rates[:, 1, 2] == pytest.approx(0.7 * accuracies, abs=0.03)
    assert label_model.vote_rates[:, 0, 0] == pytest.approx(0.7 * accuracies, abs=0.03)
