"""Tests for the filtered containment join against brute-force matching of every block and template."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.llm.license_templates import NOTICES, Template
from stallbook.llm.licenses import WORD, scan_licenses
from stallbook.llm.plain_sql import BASE_LICENSE_PHRASES
from stallbook.llm.queries import document_licenses
from tests.comparison import assert_same_table
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql,
)

# Synthetic templates use a small vocabulary to produce many near matches.
TEMPLATES = [
    Template("x", "a b c d e f"),
    Template("y", "e f g h g"),
    Template("z", "a a b", verbatim=True),
]


def brute_force_matches(text: str | None, stride: int = 6) -> tuple[int, tuple]:
    words = re.findall(WORD, (text or "").encode().lower().decode())
    matches = set()
    for template_id, template in enumerate(TEMPLATES):
        template_words = template.text.split()
        for start in range(0, len(words), 1 if template.verbatim else stride):
            block = words[start : start + 2 * stride]
            containment = len(set(template_words) & set(block)) / len(
                set(template_words)
            )
            if (
                block[: len(template_words)] == template_words
                if template.verbatim
                else containment >= 0.75
            ):
                match_offset = next(
                    offset
                    for offset, word in enumerate(block)
                    if word in template_words
                )
                matches.add(
                    (start + match_offset, template_id, template.label, containment)
                )
    return len(words), tuple(sorted(matches))


def test_filtered_join_matches_brute_force(as_if_huge):
    rng = random.Random(0)
    vocabulary = [*"aaaAbbcdefgh", "other", "other", "words", "é"]
    rows = [
        (n, rng.choice(" -\n").join(rng.choices(vocabulary, k=rng.randint(0, 40))))
        for n in range(150)
    ] + EDGE_CASE_ROWS
    actual = scan_licenses(
        documents(as_if_huge, rows), TEMPLATES, min_percent=75
    ).collect()
    expected = Counter((doc_id, *brute_force_matches(text)) for doc_id, text in rows)
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(map(tuple, row.matches))) for row in actual
        )
        == expected
    )


def test_base_phrases_match_reference_sql_and_reworded_notice_is_labelled(
    spark, tmp_path
):
    texts = [
        f"{generate_text(1, 45)} {NOTICES[1].text.replace('permitted', 'allowed').upper()}",
        "Under the MIT-License; CC BY-NC 4.0 and cc_by_nc. All rights reserved.",
        f"{LONG_TEXT} Apache License, Version 2.0",
        "license mit the under, cc by ncé, under the mit license, UNDER THE MİT LICENSE",
        None,
        *(
            f"{generate_text(2, prefix_length)} under the mit license"
            for prefix_length in range(100)
        ),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    actual = document_licenses(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    expected = run_sql(str(tmp_path), "documents", BASE_LICENSE_PHRASES)
    assert_same_table(actual.select(expected.column_names), expected)
    assert actual["labels"].to_pylist()[:5] == [
        "bsd",
        "all-rights-reserved,cc-by-nc,mit",
        "apache-2",
        "",
        "",
    ]
    assert 0.9 < actual["score"][0].as_py() < 1 and actual["score"].to_pylist()[
        1:5
    ] == [1, 1, 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, []), TEMPLATES).collect() == []
