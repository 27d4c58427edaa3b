import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabwright.cli import build_parser
from tabwright.llm import jobs
from tests.llm.samples import with_clashing_columns


def run_stages(spark, docs, input_dir: str, output_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, input_dir).write.parquet(str(output_dir / name))
        docs = results[name] = spark.read.parquet(str(output_dir / name))
    return results


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    long_text = " ".join(
        "".join(chr(97 + i // 26**position % 26) for position in range(3)) + "q"
        for i in range(4000)
    )
    # The insult and the email address are synthetic test data.
    texts = {
        1: "you stupid idiot, you pathetic loser",
        2: "a plain text",
        3: "a plain text",
        4: long_text,
        5: long_text + " more",
        6: "write to jo@mail.example.com today",
        7: None,
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    rows += [rows[0], rows[5], (None, "no id", "en", None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_clashing_columns(spark.createDataFrame(rows, schema))
    results = run_stages(spark, docs, tables, tmp_path)

    *ids_by_stage, packed_doc_ids = [
        sorted(row.doc_id for row in result.collect()) for result in results.values()
    ]
    assert ids_by_stage == [
        [2, 3, 4, 5, 6, 6, 7],
        [3, 4, 5, 6, 7],
        [3, 4, 6, 7],
        [3, 4, 6, 7],
    ] and set(packed_doc_ids) == {3, 4, 6, 7}
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:-1])
    redacted = {row.doc_id: (row.text, row.n_chars) for row in results["pii"].collect()}
    assert redacted == {
        3: (texts[3], 12),
        4: (long_text, len(long_text)),
        6: ("write to [EMAIL] today", 22),
        7: (None, 0),
    }


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline_runs_end_to_end(spark, tiny_tables, tmp_path, rows):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{tiny_tables}/{name}.parquet").slice(0, rows),
            tmp_path / f"{name}.parquet",
        )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0.7 * rows <= len({piece.doc_id for piece in pieces}) <= 0.97 * rows
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_jobs_register_as_cli_subcommands():
    parser = build_parser({job.__name__: job for job in jobs.JOBS})
    assert (
        parser.parse_args(
            ["document_packing", "--input", "a", "--output", "b"]
        ).sequence_length
        == 2048
    )
