"""Builders for small test corpora. All text is synthetic, including low-quality, toxic and benchmark samples."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "text_hash",
    "n",
    "size",
    "first",
    "part",
    "row",
    "score",
    "words",
    "lane",
    "given",
    "odd.name",
)

LONG_TEXT = " ".join(f"long{number}" for number in range(30_000))
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (None, "a document without an id"),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (904, "one id"),
    (904, "with two texts"),
    (905, "Ünïcödé    日本語 🙂\x00 é <|endoftext|> it's  spaced .\n\n x"),
    (906, LONG_TEXT),
]


def generate_text(
    seed: int, word_count: int, syllables: str = "ta re mi so lu ne ka di po ve"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


def table(spark: SparkSession, rows, **types: pa.DataType) -> DataFrame:
    columns = list(zip(*rows)) or [[] for _ in types]
    return spark.createDataFrame(
        pa.table(dict(zip(types, map(pa.array, columns, types.values()))))
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame coalesced to two partitions, with extra columns to test name collisions."""
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(2)
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def benchmark(spark: SparkSession, texts) -> DataFrame:
    return table(spark, list(enumerate(texts)), item_id=pa.int64(), text=pa.string())


def labels(spark: SparkSession, rows) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())


def run_sql(data_dir: str, table_name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()
