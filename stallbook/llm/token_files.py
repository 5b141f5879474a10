"""Read and write token ids as flat binary files that a trainer can memory-map.

A directory holds shards in ascending ``doc_id`` order. Each shard consists of three headerless little-endian files:

- ``<shard>.tokens``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<shard>.offsets``: the uint64 start offset of each document, followed by the end offset of the last one;
- ``<shard>.documents``: the int64 ``doc_id`` of each document.

The Parquet table ``manifest`` lists each shard with its ``base``: the total token count of all preceding shards. It is
written last, and any files that it doesn't list are orphans from failed tasks.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.arrays import run_offsets, to_binary
from stallbook.llm.staging import stage, with_partition_offsets
from stallbook.llm.tokens import ID_TYPE, Encoder, Vocabulary, encoder
from stallbook.llm.workers import ship_package, slice_batches
from stallbook.sources import files

_SHARD_SCHEMA = "part long, shard string, id_type string, n_documents long, n_unnamed long, n_tokens long"
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, output_dir: str, shards: int | None = None
) -> None:
    """Tokenize documents into ``output_dir``, which must be new or empty and reachable from every executor.

    Documents are range-partitioned by id, with one task per shard. Spark picks the number unless ``shards`` is given.
    Each task attempt uses a unique file name, so failed or speculative attempts can't corrupt a shard.

    Every row is written. Null ids sort first, duplicate ids are ordered by text hash, and null or empty text yields
    only the EOS token. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    if files.children(spark, output_dir):
        raise FileExistsError(output_dir)
    files.make_folder(spark, output_dir)
    ship_package(spark)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)

    def write_partition(batches):
        batches = slice_batches(batches)
        if (first := next(batches, None)) is not None:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_shard(
                        chain([first], batches), encoder(vocab_bc.value), output_dir
                    )
                ]
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    sort_keys = ["doc_id", F.xxhash64("text")]
    sharded_df = (
        texts_df.repartitionByRange(shards, *sort_keys)
        if shards
        else texts_df.repartitionByRange(*sort_keys)
    )
    manifest_df = stage(
        sharded_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _SHARD_SCHEMA
        )
    ).rows
    with_partition_offsets(manifest_df).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and 32-bit ``ids``."""
    ship_package(spark)
    input_dir = files.qualify_path(spark, input_dir)
    manifest_df = spark.read.parquet(f"{input_dir}/manifest")

    def read_shards(batches):
        for batch in batches:
            for entry in batch.to_pylist():
                yield from ShardReader(input_dir, entry).batches()

    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "part")
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class ShardReader:
    """Random-access reader for the shard described by a manifest entry.

    Files on a local or mounted disk are memory-mapped. Files in remote storage use range reads.
    """

    def __init__(self, input_dir: str, entry: dict):
        self._entry = entry
        self._id_type = np.dtype(entry["id_type"])
        file_system, path = _locate(input_dir, entry["shard"])
        open_file = (
            pa.memory_map
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file
        )
        self._tokens = open_file(f"{path}.tokens")
        self.offsets = np.frombuffer(open_file(f"{path}.offsets").read_buffer(), "<i8")
        self.doc_ids = np.frombuffer(
            open_file(f"{path}.documents").read_buffer(), "<i8"
        )
        if (
            self._tokens.size() != entry["n_tokens"] * self._id_type.itemsize
            or self.offsets[-1] != entry["n_tokens"]
        ):
            raise OSError(f"{path} does not hold the ids that the manifest lists.")

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the shard's documents from index ``start_doc`` to ``end_doc`` (exclusive)."""
        start_byte, end_byte = (
            int(self.offsets[doc_idx]) * self._id_type.itemsize
            for doc_idx in (start_doc, end_doc)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), self._id_type
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        batch_boundaries = run_offsets(self.offsets[:-1] // _IDS_PER_BATCH).tolist()
        for start, end in zip(batch_boundaries, batch_boundaries[1:]):
            offsets = self.offsets[start : end + 1]
            is_null_id = np.arange(start, end) < self._entry["n_unnamed"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(self.doc_ids[start:end], mask=is_null_id),
                    "start": self._entry["base"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(
                        self.ids(start, end).astype(ID_TYPE), offsets - offsets[0]
                    ),
                }
            )


def _write_shard(
    batches: Iterator[pa.RecordBatch], tokenizer: Encoder, output_dir: str
) -> dict:
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    id_type = "<u2" if tokenizer.largest_id < 1 << 16 else "<u4"
    entry = {
        "part": partition_id,
        "shard": name,
        "id_type": id_type,
        "n_documents": 0,
        "n_unnamed": 0,
        "n_tokens": 0,
    }
    file_system, path = _locate(output_dir, name)
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(file_system.open_output_stream(f"{path}.{extension}"))
            for extension in ("tokens", "offsets", "documents")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_ids, offsets = tokenizer.encode(batch["text"])
            tokens_file.write(token_ids.astype(id_type))
            offsets_file.write((entry["n_tokens"] + offsets[1:]).astype("<u8"))
            documents_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            entry["n_documents"] += len(batch)
            entry["n_unnamed"] += batch["doc_id"].null_count
            entry["n_tokens"] += len(token_ids)
    return entry


def _locate(directory: str, name: str) -> tuple[fs.FileSystem, str]:
    if directory.startswith(("file:", "/")):
        return fs.LocalFileSystem(), posixpath.normpath(
            f"{directory.removeprefix('file:')}/{name}"
        )
    return fs.FileSystem.from_uri(f"{directory}/{name}".replace("s3a://", "s3://", 1))
