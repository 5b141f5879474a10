"""Concat-and-chunk sequence packing: concatenate all documents' token ids and split them into fixed-size sequences."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import to_binary
from stallbook.llm.staging import stage, with_partition_offsets
from stallbook.llm.tokens import ID_TYPE, Vocabulary, encoder
from stallbook.llm.workers import ship_package, slice_batches

_ID_BYTES = ID_TYPE.itemsize


def pack(docs: DataFrame, vocabulary: Vocabulary, length: int = 4096) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, returning one row per document chunk.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (within the sequence). Every sequence but the last is full.

    The first pass tokenizes each partition and stages it with partition-local offsets. Prefix sums over the partition
    totals convert those to global offsets, and the second pass splits at sequence boundaries. Token ids are never
    shuffled, and documents stay in partition order.

    All rows are packed, including duplicates and rows with a null ``doc_id``. Null or empty text yields only the EOS
    token, long text spans several sequences, and empty input produces empty output.
    """
    encoded_df = stage(_encode(docs, vocabulary)).rows
    offsets = stage(
        with_partition_offsets(
            encoded_df.groupBy("part").agg(F.sum("doc_tokens").alias("n_tokens"))
        )
    )
    doc_spans_df = encoded_df.join(offsets.for_join, "part").selectExpr(
        "doc_id",
        "ids",
        "doc_tokens",
        "base + before AS doc_start",
        "base + before + doc_tokens AS doc_end",
    )
    chunk_start = f"greatest(doc_start, sequence_id * {length})"
    chunk_size = f"(least(doc_end, (sequence_id + 1) * {length}) - {chunk_start})"
    chunk_struct = f"""struct(
        {chunk_start} - doc_start AS start,
        {chunk_size} AS length,
        substring(ids, int(({chunk_start} - doc_start) * {_ID_BYTES}) + 1, int({chunk_size} * {_ID_BYTES})) AS ids,
        doc_tokens,
        sequence_id AS sequence_id,
        {chunk_start} - sequence_id * {length} AS offset
    )"""
    sequence_ids = f"sequence(doc_start DIV {length}, (doc_end - 1) DIV {length})"
    return doc_spans_df.selectExpr(
        "doc_id", f"inline(transform({sequence_ids}, sequence_id -> {chunk_struct}))"
    )


def build_sequences(chunks_df: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Assemble chunks from ``pack`` into training rows: ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is padded to ``length``, unless its size is a power of two.
    """
    grouped_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
        ).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_bytes = F.expr(
        f"int(IF(bit_count(n_tokens) = 1, n_tokens, {length}) * {_ID_BYTES})"
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids, padded_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    ship_package(docs.sparkSession)
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches):
        batch_offset = 0
        for batch in slice_batches(batches):
            token_ids, offsets = encoder(vocab_bc.value).encode(batch["text"])
            yield pa.record_batch(
                {
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "before": batch_offset + offsets[:-1],
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary(token_ids, offsets),
                }
            )
            batch_offset += len(token_ids)

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        encode_partition,
        "part long, before long, doc_id long, doc_tokens long, ids binary",
    )
