"""Tests that the corpus pipeline applies its stages in order and that every job handles empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from heatledger.cli import discover_jobs
from heatledger.llm import queries
from heatledger.sources.scratch import materialize
from tests.llm.corpora import (
    numbered,
    make_edge_case_rows,
    split_words,
    random_text,
    collect_tuples,
    write_corpus,
)
from tests.support import assert_same_rows


def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch):
    benchmark_text = random_text("item", 12)
    clean_rows = [
        {
            "doc_id": doc_id,
            "text": random_text(doc_id, 80),
            "lang": "aa",
            "source": "large" if doc_id % 5 else "small",
        }
        for doc_id in range(300)
    ]
    bad_texts = [
        "too short",
        clean_rows[1]["text"],
        f"{clean_rows[2]['text']} again",
        f"{random_text('leak', 60)} {benchmark_text}",
    ]
    folder = write_corpus(
        tmp_path,
        clean_rows + numbered(bad_texts, 500, source="large") + make_edge_case_rows(),
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage.append(sorted(collect_tuples(docs_df, "doc_id"), key=str))

    def build_expected_ids(*extra_ids):
        return sorted(
            [
                (doc_id,)
                for doc_id in (*range(300), 9006, 9100, 9100, None, 9200, *extra_ids)
            ],
            key=str,
        )

    assert ids_by_stage[:3] == [
        build_expected_ids(501, 502, 9100, 503),
        build_expected_ids(503),
        build_expected_ids(),
    ]
    assert (
        set(ids_by_stage[3]) < set(build_expected_ids())
        and ids_by_stage[4] == ids_by_stage[3]
    )
    assert docs_df.columns == [*columns, "shard", "slot"]

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([folder, str(tmp_path / "shards")])
    assert_same_rows(
        collect_tuples(spark.read.parquet(str(tmp_path / "shards")), *docs_df.columns),
        collect_tuples(docs_df),
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    folder = write_corpus(
        tmp_path, make_edge_case_rows(), [(1, random_text("repeated", 10))]
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_counts = Counter(collect_tuples(docs_df))
    output_counts = {
        name: Counter(collect_tuples(stage(spark, docs_df, folder), *docs_df.columns))
        for name, stage in corpus_pipeline.STAGES
    }
    assert output_counts["quality_rules"] == {
        row: count
        for row, count in input_counts.items()
        if len(split_words(row[1])) >= 20
    }
    assert output_counts["near_dedup"] == dict.fromkeys(input_counts, 1)
    assert output_counts["decontamination"] == {
        row: 1 for row, count in input_counts.items() if count == 1
    }
    assert output_counts["mixing"] and all(
        split_words(row[1]) and input_counts[row] == count
        for row, count in output_counts["mixing"].items()
    )
    assert output_counts["sharding"] == input_counts


def test_each_operator_is_a_subcommand():
    jobs = discover_jobs(["heatledger.llm"])
    assert len(jobs) == 10 and jobs["near_duplicates"] is queries.near_duplicates


@pytest.mark.parametrize(
    "job",
    [
        queries.language_model_scores,
        queries.near_duplicates,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.quality_verdicts,
        queries.document_languages,
        queries.mixture_sample,
        queries.shard_assignments,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert collect_tuples(job(spark, write_corpus(tmp_path, []))) == []
