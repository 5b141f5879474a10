"""End-to-end pipeline tests on a synthetic corpus containing a test case for each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from stallbook.llm.queries import read_table
from tests.llm.builders import CLASHING_COLUMNS, EDGE_CASE_ROWS, generate_text

PASSAGE = "\n".join(generate_text(seed, 20) for seed in (1001, 1002, 1003))
TEST_ITEM = generate_text(1004, 30)


def write_tables(output_dir, docs, labels, benchmark_items) -> str:
    texts = pa.array([text for _, text in docs], pa.string())
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": texts,
    }
    columns["n_chars"] = pa.array(
        [text and len(text) or None for _, text in docs], pa.int64()
    )
    columns |= dict.fromkeys(
        CLASHING_COLUMNS, pa.array(["extra"] * len(docs), pa.string())
    )
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    labels_schema = pa.schema(dict.fromkeys(("doc_id", "quality", "toxic"), pa.int64()))
    pq.write_table(
        pa.Table.from_pylist(labels, labels_schema), output_dir / "labels.parquet"
    )
    benchmark_schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist(benchmark_items, benchmark_schema),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = [(doc_id, generate_text(doc_id, 90)) for doc_id in range(90)]
    low_quality = [
        (doc_id, generate_text(doc_id, 90).replace(" ", "### "))
        for doc_id in range(100, 130)
    ]
    repeated_passages = [
        (200, f"{generate_text(200, 90)}\n{PASSAGE}"),
        (201, f"{PASSAGE}\n{generate_text(201, 90)}"),
        (202, PASSAGE),
    ]
    duplicates = [
        (300, clean[0][1]),
        (301, f"{clean[1][1]} ta re"),
        clean[2],
        (None, clean[3][1]),
    ]
    contaminated = [(400, f"{generate_text(400, 90)} {TEST_ITEM}")]
    id_edge_cases = [(None, generate_text(500, 90)), (4, generate_text(501, 90))]
    rows = (
        clean
        + low_quality
        + repeated_passages
        + duplicates
        + contaminated
        + id_edge_cases
        + EDGE_CASE_ROWS[:3]
    )
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 100), "toxic": 0}
        for doc_id, _ in clean[10:] + low_quality[5:]
    ]
    data_dir = write_tables(tmp_path, rows, labels, [{"item_id": 1, "text": TEST_ITEM}])

    docs_df, expected = read_table(spark, data_dir, "documents"), Counter(rows)
    expected_changes = [
        (low_quality + EDGE_CASE_ROWS[:3], []),
        (repeated_passages[1:], [(201, generate_text(201, 90))]),
        (duplicates, []),
        (contaminated, []),
    ]
    for (stage_name, stage_fn), (removed, added) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        stage_fn(spark, docs_df, data_dir).write.parquet(str(tmp_path / stage_name))
        input_schema = docs_df.schema
        docs_df = spark.read.parquet(str(tmp_path / stage_name))
        actual, expected = docs_df.collect(), expected - Counter(removed) + Counter(
            added
        )
        assert (
            docs_df.schema == input_schema
            and Counter((row.doc_id, row.text) for row in actual) == expected
        ), stage_name
        assert all(
            row.n_chars == len(row.text) and row[column] == "extra"
            for row in actual
            for column in CLASHING_COLUMNS
        )

    segments = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert Counter(
        segment.doc_id for segment in segments if not segment.start
    ) == Counter(doc_id for doc_id, _ in expected)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
