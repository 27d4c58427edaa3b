import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabwright.llm import jobs
from tabwright.llm.sentences import Sentences
from tabwright.llm.toxicity import ToxicityModel, TrainingConfig, draw_sample
from tabwright.runtime import create_small_dataframe
from tabwright.sources.storage import Location
from tests.llm.samples import (
    create_documents_df,
    get_executed_plan,
    collect_sorted_tuples,
)

# Made-up insults for the tests.
INSULTS = ["grobnak", "snivvle"]


def generate_synthetic_corpus(
    n: int = 200,
) -> tuple[list[tuple[int, str]], list[tuple[int, int]]]:
    """Generate documents and labels, with an insult in one sentence of every fourth document."""
    rng, rows = np.random.default_rng(7), []
    for doc_id in range(n):
        sentences = [
            [f"w{word}" for word in rng.integers(0, 300, 10)]
            for _ in range(rng.integers(2, 12))
        ]
        if doc_id % 4 == 0:
            sentences[rng.integers(len(sentences))][3] = rng.choice(INSULTS)
        rows.append(
            (doc_id, " ".join(" ".join(sentence) + "." for sentence in sentences))
        )
    return rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(n)]


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows, labels = generate_synthetic_corpus()
    docs = create_documents_df(
        spark, [*rows, rows[0], (500, None), (501, ""), (502, "w1")]
    )
    return ToxicityModel.fit(
        docs,
        create_labels_df(
            spark, [*labels, labels[1], (500, 0), (501, 0), (502, None), (None, 1)]
        ),
    )


def test_sentence_spans_cover_text_and_words_map_to_sentences():
    texts = ["Één, twee!  Drie-vier\nv1.5 «x»", "", " \n", "..."]
    sentences = Sentences.of(pa.array(texts))
    sentence_texts = [
        texts[row][start:end]
        for row, start, end in zip(sentences.row, sentences.start, sentences.end)
    ]
    assert sentence_texts == ["Één, twee!  ", "Drie-vier\n", "v1.5 «x»", " \n", "..."]
    assert sentences.vocabulary.take(sentences.word).to_pylist() == [
        "één",
        "twee",
        "drie",
        "vier",
        "v1",
        "5",
        "x",
    ]
    assert sentences.sentence.tolist() == [0, 0, 1, 1, 2, 2, 2]


def test_learns_sentence_toxicity_from_document_labels(spark, model):
    text = "w1 😀 w2. You w3 GROBNAK, w4! w5 w6.\nSnivvle w7"
    (scored,) = model.score(create_documents_df(spark, [(1, text)])).collect()
    assert [text[start:end] for start, end, _ in scored.sentences] == [
        "You w3 GROBNAK, w4! ",
        "Snivvle w7",
    ]
    prob_all_clean = math.prod(1 - sentence.score for sentence in scored.sentences)
    assert 1 - scored.score == pytest.approx(
        math.exp(-model.leak) * prob_all_clean, rel=0.01
    )


def test_classifies_long_documents_correctly(spark, model):
    clean_text = " ".join(f"w{i % 300} w{i % 7}." for i in range(50_000))
    docs = create_documents_df(spark, [(1, clean_text), (2, clean_text + " grobnak")])
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df.select("doc_id")
    ) == [(1,)]


def test_drop_toxic_scans_once_without_shuffle_or_join(
    spark, model, odd_docs, no_docs, tmp_path
):
    odd_docs.union(create_documents_df(spark, [(100, "w1 grobnak")])).write.parquet(
        str(tmp_path / "docs")
    )
    filtered_df = model.drop_toxic(spark.read.parquet(str(tmp_path / "docs")))
    plan = get_executed_plan(filtered_df)
    assert plan.count("Scan") == 1 and "Exchange" not in plan and "Join" not in plan
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        odd_docs.dropna(subset="doc_id")
    )
    assert model.drop_toxic(no_docs).collect() == []


def test_edge_case_scores_equal_leak_probability(model, odd_docs, odd_rows, no_docs):
    leak_prob = pytest.approx(1 - math.exp(-model.leak))
    assert collect_sorted_tuples(model.score(odd_docs)) == [
        (doc_id, leak_prob, []) for doc_id in sorted(row[0] for row in odd_rows)
    ]
    assert model.score(no_docs).collect() == []


def test_scores_are_zero_when_training_data_is_missing_a_class(spark, no_docs):
    docs = create_documents_df(spark, [(1, "grobnak")])
    assert ToxicityModel.fit(no_docs, create_labels_df(spark, [])) == ToxicityModel(
        {}, 0.0
    )
    assert collect_sorted_tuples(
        ToxicityModel.fit(docs, create_labels_df(spark, [(1, 1)])).score(docs)
    ) == [(1, 0.0, [])]


def test_identical_texts_with_conflicting_labels_yield_no_weights(spark):
    docs = create_documents_df(spark, [(1, "same"), (2, "same"), (3, "")])
    labels = create_labels_df(spark, [(1, 0), (2, 1), (3, 1)])
    assert ToxicityModel.fit(docs, labels).weights == {}


@pytest.mark.parametrize(
    "bounds, sizes",
    [({"rows_per_class": 20}, [20, 10]), ({"chars_per_class": 40}, [5, 5])],
)
def test_training_sample_is_bounded_and_reweighted_to_class_ratio(spark, bounds, sizes):
    docs = create_small_dataframe(
        spark,
        [(i, f"text {i % 100:03d}") for i in range(300)],
        "doc_id long, text string",
    )
    sample_df, actual_sizes = draw_sample(
        docs,
        docs.selectExpr("doc_id", "doc_id % 10 = 0 AS toxic"),
        TrainingConfig(**bounds),
    )
    (_, clean_weight), (_, toxic_weight) = collect_sorted_tuples(
        sample_df.groupBy("toxic").sum("weight")
    )
    assert actual_sizes == sizes and clean_weight / toxic_weight == pytest.approx(9)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(Location(spark, tmp_path / "model.json"))
    assert ToxicityModel.load(Location(spark, tmp_path / "model.json")) == model


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, large_tables, tmp_path
):
    labels = pq.read_table(f"{large_tables}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_tables}/documents.parquet")

    scored = labels[held_out].merge(
        jobs.document_toxicity(spark, str(tmp_path)).toPandas()
    )
    assert len(scored) == held_out.sum() and scored.held_out.all()
    # Label noise caps recall: about 6% of the sample documents labeled toxic contain no insult to detect.
    assert scored.predicted[scored.toxic == 1].mean() >= 0.94
    scored_docs = (
        pq.read_table(f"{large_tables}/documents.parquet").to_pandas().merge(scored)
    )
    assert scored_docs.predicted[
        scored_docs.text.str.contains("idiot|moron|stupid|loser|clown")
        & (scored_docs.toxic == 1)
    ].all()
    assert scored.predicted[scored.toxic == 0].mean() <= 0.01
