"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Every stage
except the last returns the same columns as its input.

Extra columns pass through regardless of name, text is never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, nullif
from pyspark.sql.types import StructType

from lakesmelt import storage
from lakesmelt.jobs.lake import read_table, table_path
from lakesmelt.llm import bpe
from lakesmelt.llm.decontamination import mark_contamination
from lakesmelt.llm.language_id import UNDETERMINED, train_language_identifier
from lakesmelt.llm.pii import redact_pii
from lakesmelt.llm.queries import (
    load_default_vocabulary,
    read_and_repartition,
    with_token_digests,
)
from lakesmelt.llm.simhash import drop_near_duplicates
from lakesmelt.session import new_scratch_folder, generate_unique_name


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents, drop those it rejects, and fill in missing labels.

    Documents whose text is null or has no letters are dropped. Duplicate rows are all kept or all dropped.
    """
    prediction_col = generate_unique_name("language")
    predictions_df = train_language_identifier(docs).identify(
        docs, output_col=prediction_col
    )
    lang = coalesce("lang", nullif(col(prediction_col)["lang"], lit(UNDETERMINED)))
    return (
        predictions_df.filter(~col(prediction_col)["rejected"])
        .withColumn("lang", lang)
        .drop(prediction_col)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id per cluster linked by SimHash Hamming distance <= 4.

    Null and empty texts count as duplicates of each other. Identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    contamination_col = generate_unique_name("contamination")
    marked_df = mark_contamination(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        window=10,
        output_col=contamination_col,
    )
    return marked_df.filter(col(contamination_col)["n_hit"] == 0).drop(
        contamination_col
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    No rows are dropped. Null text stays null and has a null length.
    """
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes.

    Produces one row per input row. Null and empty texts have no tokens.
    """
    return with_token_digests(
        bpe.encode(
            docs,
            load_default_vocabulary(),
            outputs=["token_ids", "packed_ids", "decoded"],
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the tokens. See ``stage_results`` for ``work_dir``."""
    *_, tokens_df = stage_results(spark, sf_dir, work_dir).values()
    return tokens_df


def stage_results(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> dict[str, DataFrame]:
    """Return each stage's output by name. All but the last are checkpointed to Parquet for the next stage to read.

    Checkpoints go under ``work_dir``, which defaults to a new shared scratch directory. Reusing a ``work_dir``
    skips the stages already completed, unless the corpus path or the size of its tables has changed.
    Each stage attempt writes to its own directory, so nothing is overwritten and partial output is never read.
    """
    docs = read_and_repartition(spark, sf_dir, "documents")
    checkpoint_dir = work_dir or new_scratch_folder(spark, "corpus")
    table_paths = [
        storage.qualify_path(spark, table_path(sf_dir, table))
        for table in ("documents", "benchmark")
    ]
    source = {path: storage.count_bytes(spark, path) for path in table_paths}
    results = {}
    *preprocessing_stages, (final_name, final_stage) = STAGES
    for name, stage in preprocessing_stages:
        commit_log = storage.VersionedDocument(
            spark, f"{checkpoint_dir}/{name}/_finished"
        )
        attempt = commit_log.latest()
        if not attempt or attempt["source"] != source:
            stage_df = stage(spark, docs, sf_dir)
            output_subdir = f"{name}/{generate_unique_name('attempt')}"
            stage_df.write.parquet(f"{checkpoint_dir}/{output_subdir}")
            attempt = {
                "source": source,
                "output": output_subdir,
                "schema": stage_df.schema.jsonValue(),
            }
            commit_log.add(attempt)
        source = attempt["output"]
        reader = spark.read.schema(StructType.fromJson(attempt["schema"]))
        docs = results[name] = reader.parquet(
            storage.escape_glob(f"{checkpoint_dir}/{source}")
        )
    return results | {final_name: final_stage(spark, docs, sf_dir)}


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into training tokens, and print as JSON how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens, as Parquet")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for what the stages keep; name it again to resume",
    )
    options = parser.parse_args(arguments)

    spark = SparkSession.builder.getOrCreate()
    if storage.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    *intermediate_results, (final_name, tokens_df) = stage_results(
        spark, options.corpus, options.work_dir
    ).items()
    tokens_df.write.parquet(options.output)
    output_df = spark.read.parquet(storage.escape_glob(options.output))
    tables = [
        ("documents", read_table(spark, options.corpus, "documents")),
        *intermediate_results,
        (final_name, output_df),
    ]
    print(json.dumps({name: df.count() for name, df in tables}, indent=2))


if __name__ == "__main__":
    main()
