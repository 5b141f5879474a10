"""Tests for line-window deduplication against a sequential reference implementation."""

import random
from collections import Counter

from stallbook.llm.line_dedup import remove_repeated_lines
from tests.llm.builders import CLASHING_COLUMNS, EDGE_CASE_ROWS, documents


def reference_line_dedup(rows) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            len(removed_indices),
        )
    return Counter(results[row] for row in rows)


def test_duplicate_windows_and_edge_cases_match_reference(as_if_huge):
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", " a\r", "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(60)
    ]
    rows += [
        (doc_id, f"own {doc_id}\nhot 1\nhot 2\nhot 3") for doc_id in range(100, 400)
    ]
    rows += [
        (None, "hot 1\nhot 2\nhot 3"),
        (500, "\n".join(str(i % 7000) for i in range(20_000))),
    ]
    rows += [rows[30], *EDGE_CASE_ROWS]
    actual = remove_repeated_lines(documents(as_if_huge, rows)).collect()
    assert Counter(
        (row.doc_id, row.text, row.lines_removed) for row in actual
    ) == reference_line_dedup(rows)
    assert all(row[column] == "extra" for row in actual for column in CLASHING_COLUMNS)


def test_merges_overlapping_and_adjacent_windows_without_python_udfs(spark, capsys):
    rows = [
        (2, "own\na\nb\nc\nd\nx\ny\nz\nmid\na\nb\nend\nx\ny\nz"),
        (1, "a\nb\nc\nd\n-\nx\ny\nz"),
    ]
    deduplicated_df = remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "text", "removed_spans"
    )
    assert sorted(deduplicated_df.collect()) == [
        (1, rows[1][1], []),
        (2, "own\nmid\na\nb\nend", [(1, 7), (12, 14)]),
    ]
    deduplicated_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
