"""Jobs give the same rows when a part of every shuffle is lost and has to be computed again."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tabwright.llm import jobs
from tests.llm.samples import collect_sorted_tuples

FILES_PER_TABLE = 3


@pytest.fixture(scope="module")
def split_tables(tiny_tables, tmp_path_factory) -> str:
    """Tables of several files, so that recomputed output has to fit in with output that survived."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("documents", "labels", "pages", "embeddings"):
        table = pq.read_table(f"{tiny_tables}/{name}.parquet")
        files = folder / f"{name}.parquet"
        files.mkdir()
        for number in range(FILES_PER_TABLE):
            pq.write_table(table[number::FILES_PER_TABLE], files / f"{number}.parquet")
    return str(folder)


def lose_first_map_outputs(df: DataFrame) -> int:
    """Run the shuffles of ``df``, then make Spark forget each one's first task. Returns how many outputs were lost."""
    df._jdf.queryExecution().toRdd()
    environment = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    lost = 0
    tracker = environment.mapOutputTracker()
    executor = environment.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().values().toList().iterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if before := shuffle.numAvailableMapOutputs():
            shuffle.removeMapOutput(0, executor)
            lost += before - shuffle.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return lost


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_lost_shuffle_output_changes_no_result(spark, split_tables, monkeypatch, job):
    undisturbed = job(spark, split_tables)
    expected = collect_sorted_tuples(undisturbed)
    checkpoint = type(undisturbed).checkpoint
    losses = []
    lose_first_map_outputs(undisturbed)

    def after_a_loss(df: DataFrame) -> DataFrame:
        losses.append(lose_first_map_outputs(df))
        return df

    monkeypatch.setattr(
        type(undisturbed), "checkpoint", lambda df: checkpoint(after_a_loss(df))
    )
    assert (
        collect_sorted_tuples(after_a_loss(job(spark, split_tables))) == expected != []
    )
    assert sum(losses) > 0
