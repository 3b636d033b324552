"""Tests for the corpus pipeline. The injected documents are synthetic."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from lakesmelt.jobs.lake import read_table
from tests import odd_lake
from tests.dataset import SimulatedCrash
from tests.llm import brute_force
from tests.llm.odd_corpus import generate_text, with_clashing_columns


def test_applies_every_stage_and_retains_clean_documents(
    spark, sample_lake, tmp_path, vocabulary
):
    random = Random(1)
    clean_texts = [generate_text(random, 700) for _ in range(90)]
    benchmark_text = generate_text(random, 12)
    texts_to_drop = [
        None,
        "12345",
        "日本語の文章です。" * 9,
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(random, 200)} {benchmark_text}",
    ]
    pii_text = f"{generate_text(random, 700)} ana@mail.example"
    docs = [
        {"doc_id": n, "text": text, "lang": "xa"}
        for n, text in enumerate([*clean_texts, pii_text])
    ]
    docs += [{"doc_id": 100 + n, "text": text} for n, text in enumerate(texts_to_drop)]
    corpus = odd_lake.write(
        {"documents": docs, "benchmark": [{"item_id": 1, "text": benchmark_text}]},
        sample_lake,
        tmp_path,
    )

    decode = brute_force.build_tokenizer(vocabulary).decode
    texts = {
        row.doc_id: decode(row.token_ids)
        for row in corpus_pipeline.run(spark, corpus).collect()
    }
    assert texts == dict(
        enumerate([*clean_texts, pii_text.replace("ana@mail.example", "[EMAIL]")])
    )


@pytest.mark.parametrize(
    "stage", [pytest.param(stage, id=name) for name, stage in corpus_pipeline.STAGES]
)
def test_stage_handles_edge_cases_and_duplicates_and_preserves_extra_columns(
    spark, awkward_corpus, stage
):
    docs_df = with_clashing_columns(read_table(spark, awkward_corpus, "documents"))
    result_df = stage(spark, docs_df.union(docs_df), awkward_corpus)
    doc_ids = [row.doc_id for row in result_df.collect()]
    assert (
        len(doc_ids)
        == len(set(doc_ids))
        * (1 if stage is corpus_pipeline.keep_one_of_each_group else 2)
        > 0
    )
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_runs_without_library_installed_on_executors(awkward_corpus, tmp_path):
    library_dir = str(Path(corpus_pipeline.__file__).parent)
    script = f"import sys; sys.path.append({library_dir!r}); import corpus_pipeline; corpus_pipeline.main()"
    spark_options = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2"
    submit_args = (
        f"{spark_options} --driver-java-options -XX:TieredStopAtLevel=1 pyspark-shell"
    )
    environment = os.environ | {"PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": submit_args}
    command = [sys.executable, "-c", script, awkward_corpus, str(tmp_path / "tokens")]
    row_counts = json.loads(
        subprocess.check_output(command, cwd=tmp_path, env=environment, timeout=600)
    )
    assert row_counts["documents"] > row_counts["bpe_encoding"] > 0


def test_interrupted_run_resumes_after_completed_stages_unless_corpus_differs(
    spark, awkward_corpus, empty_corpus, tmp_path, monkeypatch, capsys
):
    calls, work_dir = [], str(tmp_path / "work[1]")

    def make_stage(name, condition):
        def filter_documents(_spark, docs_df, _corpus_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise SimulatedCrash(name)
            return docs_df.filter(condition)

        return name, filter_documents

    stages = [
        make_stage("first", "doc_id < 0"),
        make_stage("second", "doc_id > -10"),
        make_stage("last", "true"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, awkward_corpus, work_dir)

    arguments = [awkward_corpus, str(tmp_path / "tokens"), "--work-dir", work_dir]
    corpus_pipeline.main(arguments)
    n_documents = read_table(spark, awkward_corpus, "documents").count()
    assert json.loads(capsys.readouterr().out) == {
        "documents": n_documents,
        "first": 7,
        "second": 3,
        "last": 3,
    }
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)
    assert calls == ["first", "second", "second", "last"]
    assert corpus_pipeline.run(spark, empty_corpus, work_dir).collect() == []
