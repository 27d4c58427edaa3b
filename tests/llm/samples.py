"""Shared sample data and helpers for the corpus tests. All data is synthetic."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two words",
    "  leading and   inner  and trailing  ",
    "line one\nline two\r\n\r\n\tindented \n end",
    "marker ▁ inside▁▁ the text▁",
    "ÀÉÎ Straße İstanbul ǅ ﬁ ΣΊΣΥΦΟΣ e\u0301",
    "漢字かな交じり文 and emoji 👩\u200d👩\u200d👧 𝔘𝔫𝔦",
    "wide\u00a0 spaces\u2003 \u3000 here\u0085 \u2028\n now \x1c x",
    "it's they've I'll 'quoted' 1,234.56",
    "before  <|endoftext|> after<|endoftext|>\n<s> </s> <unk> <0x0A>",
    "\ufeffnul\x00byte\ufffd",
    "x" * 20_000,
    " ".join(f"word{i % 977}" for i in range(60_000)),
]
# Column names that the operators use internally.
CLASHING_COLUMNS = """
    address band base bucket component_id content count fingerprint host ids keep_id kept n node part paths rank
    score spans toxic
""".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
            partitions
        )
    )


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
