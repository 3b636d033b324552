"""Queries that run each operator on its corpus table, reporting digests instead of full texts.

Every query takes a Spark session and the directory that stores the corpus as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from lakesmelt import storage
from lakesmelt.errors import ConfigError
from lakesmelt.jobs.lake import read_table, table_path
from lakesmelt.llm import bpe
from lakesmelt.llm.chat import rotate_perspectives
from lakesmelt.llm.decontamination import mark_contamination
from lakesmelt.llm.html_extraction import extract_main_text
from lakesmelt.llm.language_id import train_language_identifier
from lakesmelt.llm.licenses import scan_licenses
from lakesmelt.llm.pii import BASE_RECOGNIZERS, find_pii
from lakesmelt.llm.search import quantize_vector, top_k
from lakesmelt.llm.simhash import group_near_duplicates
from lakesmelt.llm.substring_dedup import remove_repeated_passages
from lakesmelt.llm.vocabulary import Vocabulary

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# A Parquet file up to this size usually has a single row group, so only one task reads it.
_ROW_GROUP_BYTES = 128 * 1024**2


def read_and_repartition(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning it if its files are small and fewer than the cores."""
    df = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = len(df.inputFiles())
    if (
        n_files < n_cores
        and storage.count_bytes(spark, table_path(data_dir, table_name))
        < n_files * _ROW_GROUP_BYTES
    ):
        return df.repartition(n_cores)
    return df


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ConfigError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.load(Path(vocabulary_dir, VOCABULARY_FILE))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation from each speaker's perspective, with the loss mask as ``start:end`` ranges."""
    dialogues = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    n_loss_chars = aggregate(
        "loss_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return dialogues.withColumns(
        {
            "n_loss_chars": n_loss_chars,
            "loss_spans": _format_structs(col("loss_spans"), "start", "end"),
        }
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items matched."""
    docs = read_and_repartition(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return mark_contamination(docs, benchmark, window=10, output_col="found").select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        size("found.item_ids").cast("long").alias("n_items"),
        sha2(array_join("found.item_ids", ","), 256).alias("items_sha256"),
        (col("found.n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, with vectors quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        col("vec_id").alias("id"),
        quantize_vector(col("embedding"), 256).alias("vector"),
    )
    return top_k(vectors.filter("id % 50 = 0"), vectors, k=5).withColumnRenamed(
        "candidate_id", "vec_id"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses and the containment score of its best-matching notice."""
    return scan_licenses(
        read_and_repartition(spark, data_dir, "documents"), output_col="found"
    ).select(
        "doc_id",
        size("found").cast("long").alias("n_licenses"),
        _format_structs(col("found"), "license").alias("licenses"),
        array_max("found.containment").alias("containment"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's email addresses, IP addresses, card and phone numbers, and list all detected PII spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    return find_pii(
        read_and_repartition(spark, data_dir, "documents"), output_col="found"
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            _format_structs(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_structs(col("found"), "kind", "start", "end").alias("spans"),
        _format_structs(col("found"), "score").alias("scores"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_and_repartition(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    model = train_language_identifier(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    return model.identify(
        read_and_repartition(spark, data_dir, "documents"), output_col="found"
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.bits_per_char",
        "found.rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and report word counts and a digest of the remainder."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and report digests of its token ids and of the decoded bytes."""
    docs = read_and_repartition(spark, data_dir, "documents")
    return with_token_digests(
        bpe.encode(
            docs,
            load_default_vocabulary(tokenizer_dir),
            outputs=["packed_ids", "decoded"],
        )
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Replace the ``packed_ids`` and ``decoded`` columns with their SHA-256 digests and the token count."""
    digests = {
        "n_tokens": expr("length(packed_ids) div 4"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("packed_ids", "decoded")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (four-word shingles) and near-duplicate component (Hamming distance <= 4)."""
    groups = group_near_duplicates(
        read_and_repartition(spark, data_dir, "documents"),
        shingle_words=4,
        max_distance=4,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *(struct[name] for name in fields))
        ),
        ",",
    )
