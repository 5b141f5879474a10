"""Tests that encoding, sequence packing and token files exactly reproduce the tokenizer's full-text output."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from stallbook.llm import queries
from stallbook.llm.packing import pack, build_sequences
from stallbook.llm.token_files import ShardReader, read_token_files, write_token_files
from stallbook.llm.tokens import ID_TYPE, Encoder, Vocabulary
from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1f",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "a",
    "Σ",
    "İ",
    "é",
    "́",
    "7",
]
ROWS = [(i * 7 % 40, generate_text(i, i)) for i in range(40)] + EDGE_CASE_ROWS


def make_reference_encoder(vocabulary: Vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    )


def unpack_ids(ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(ids, ID_TYPE).tolist())


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_per_word_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr("stallbook.llm.tokens._REMEMBERED_IDS", 300)
    monkeypatch.setattr("stallbook.llm.tokens._SLOT_BITS", 6)
    vocabulary = Vocabulary.from_file(file, end_id=2)
    encoder = Encoder(vocabulary)
    reference_encoder = make_reference_encoder(vocabulary)
    fragments = st.sampled_from(
        [*EDGE_CASE_STRINGS, "word", " the", " Überlangeswort", "<|endoftext|>"]
    ) | st.text(max_size=2)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.none() | st.lists(fragments, max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [tuple(token_ids) for token_ids in np.split(ids, offsets[1:-1])] == list(
            map(reference_encoder, texts)
        )

    assert_matches_reference()


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    model = models.BPE(
        {"f": 0, " ": 1, "t": 2, "f ": 3, "f t": 4}, [("f", " "), ("f ", "t")]
    )
    assert Encoder(Vocabulary(Tokenizer(model).to_str(), 9)).encode(pa.array(["f t"]))[
        0
    ].tolist() == [4, 9]


def test_packed_segments_fill_sequences_and_reconstruct_documents(spark):
    vocabulary = Vocabulary.from_file("word_bpe_49k.json", end_id=2)
    packed_df = pack(documents(spark, ROWS), vocabulary, length=100)
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    global_offsets = [
        segment.sequence_id * 100 + segment.offset for segment in segments
    ]
    assert global_offsets == list(
        accumulate((segment.length for segment in segments[:-1]), initial=0)
    )
    assert all(segment.offset + segment.length <= 100 for segment in segments)

    reconstructed = Counter()
    current_ids = ()
    reference_encoder = make_reference_encoder(vocabulary)
    for segment in segments:
        assert segment.start == len(current_ids)
        current_ids += unpack_ids(segment.ids)
        if len(current_ids) == segment.doc_tokens:
            reconstructed[segment.doc_id, current_ids] += 1
            current_ids = ()
    assert reconstructed == Counter(
        (doc_id, reference_encoder(text)) for doc_id, text in ROWS
    )

    rows = sorted(build_sequences(packed_df, pad_id=1, length=100).collect())
    token_bytes = b"".join(segment.ids for segment in segments)
    assert b"".join(row.ids[: 4 * row.n_tokens] for row in rows) == token_bytes
    assert sum(len(row.boundaries) for row in rows) == len(segments)


def test_pads_short_sequence_unless_length_is_power_of_two(spark):
    segments_df = spark.range(3, 5).selectExpr(
        *(
            "id AS sequence_id",
            "id AS length",
            "0 AS offset",
            "0 AS start",
            "id AS doc_id",
        ),
        "unhex(repeat('07000000', int(id))) AS ids",
    )
    rows = sorted(build_sequences(segments_df, pad_id=1, length=6).collect())
    assert [unpack_ids(row.ids) for row in rows] == [(7, 7, 7, 1, 1, 1), (7, 7, 7, 7)]


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_rows_sorted_by_doc_id(spark, tmp_path, end_id, id_type):
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id)
    output_dir = tmp_path / "token files"
    write_token_files(documents(spark, ROWS), vocabulary, str(output_dir), shards=3)
    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    reference_encoder = make_reference_encoder(vocabulary)
    expected_rows = Counter((doc_id, reference_encoder(text)) for doc_id, text in ROWS)
    assert (
        Counter((row.doc_id, unpack_ids(row.ids)) for row in stored_rows)
        == expected_rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    manifest = pq.read_table(output_dir / "manifest").sort_by("base").to_pylist()
    token_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{entry['shard']}.tokens", id_type, "r")
            for entry in manifest
        ]
    )
    assert len(manifest) == 3 and token_ids.astype(ID_TYPE).tobytes() == b"".join(
        row.ids for row in stored_rows
    )
    with pytest.raises(OSError, match="manifest"):
        ShardReader(str(output_dir), manifest[0] | {"n_tokens": 1})
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), vocabulary, str(output_dir))


def test_empty_input_produces_no_segments_or_shards(spark, tmp_path):
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id=0)
    write_token_files(documents(spark, []), vocabulary, str(tmp_path))
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == pack(documents(spark, []), vocabulary).collect()
        == []
    )


def test_sample_documents_round_trip_with_matching_checksums(spark, sample_dir):
    reference_encoder = make_reference_encoder(
        Vocabulary.from_file("byte_bpe_50k.json", end_id=0)
    )
    docs = queries.read_table(spark, sample_dir("sf0.001"), "documents").collect()
    expected_checksums = {
        doc.doc_id: zlib.crc32(np.array(reference_encoder(doc.text), ID_TYPE))
        for doc in docs
    }
    stored_rows = queries.stored_tokens(spark, sample_dir("sf0.001")).collect()
    assert {row.doc_id: row.ids_crc32 for row in stored_rows} == expected_checksums
