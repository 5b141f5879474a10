"""Queries that run each operator on its full input table, read from ``<data_dir>/<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm import language
from stallbook.llm.decontamination import flag_leaks
from stallbook.llm.html_text import extract_main_text
from stallbook.llm.jaccard import find_near_duplicate_groups
from stallbook.llm.license_templates import BASE_PHRASES, TEMPLATES
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.line_dedup import remove_repeated_lines
from stallbook.llm.packing import pack
from stallbook.llm.quality import classify
from stallbook.llm.search import find_nearest_neighbors, quantize
from stallbook.llm.token_files import read_token_files, write_token_files
from stallbook.llm.tokens import Vocabulary
from stallbook.sources import files
from stallbook.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is flagged ``held_out`` and excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the chunks, with a checksum instead of token ids."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences using the word-level vocabulary."""
    chunks_df = pack(
        docs, Vocabulary.from_file("word_bpe_49k.json", end_id=2), length=4096
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and report what was removed from each document."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "text", "lines_removed", "removed_spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight and whether to keep it."""
    scored_df = classify(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id",
        "keep",
        "selected",
        "score",
        "log_weight",
        "n_tokens",
        "toxic",
        "toxicity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the leaked test items."""
    flagged_df = flag_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "score", "item_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every twentieth embedding by quantized inner product, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return find_nearest_neighbors(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in shared scratch storage, then read them back and checksum each document."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.from_file("byte_bpe_50k.json", end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, output_dir)
    files.delete_on_exit(spark, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, top containment score and match positions for the three base phrases."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.75 on five-word shingles."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), n=5, min_percent=75
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")
