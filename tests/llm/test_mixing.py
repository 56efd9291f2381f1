"""Tests for raking against reference iterative proportional fitting (IPF), and for mixture sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from heatledger.llm import mixing
from heatledger.llm.mixing import (
    Margin,
    MixtureConfig,
    classify_topic,
    sample_mixture,
    plan_mixture,
    rake,
)
from heatledger.llm.queries import mixture_sample
from tests.llm.corpora import (
    documents,
    numbered,
    make_edge_case_rows,
    split_words,
    collect_tuples,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_records

TARGETS = {
    "source": {"web": 0.4, "books": 0.4, None: 0.2},
    "lang": {"aa": 0.5, "bb": 0.5},
    "topic": {"legal": 0.3, "general": 0.7},
}


def make_skewed_rows() -> list[dict]:
    rng = random.Random(1)
    return [
        {
            "doc_id": doc_id,
            "source": (
                source := rng.choices(["web", "books", None, "unwanted"], [6, 2, 1, 1])[
                    0
                ]
            ),
            "lang": "aa" if rng.random() < (0.8 if source == "web" else 0.5) else "bb",
            "text": rng.choices(["License. ", "Hello. "], [1, 3])[0]
            + "word " * rng.randint(5, 40),
        }
        for doc_id in range(8000)
    ]


def test_sample_matches_all_target_margins(spark):
    margin_columns = {"source": "source", "lang": "lang", "topic": classify_topic()}
    config = MixtureConfig(
        {
            name: Margin(margin_columns[name], shares)
            for name, shares in TARGETS.items()
        },
        token_share=0.3,
    )
    docs = documents(spark, make_skewed_rows())
    plan = collect_records(plan_mixture(docs, config))
    token_budget = 0.3 * sum(row["n_tokens"] for row in plan)
    for name, target_shares in TARGETS.items():
        for column, tolerance in (("probability", 1e-3), ("kept", 0.03)):
            actual_shares = Counter()
            for row in plan:
                actual_shares[row["cell"][name]] += (
                    row[column] * row["n_tokens"] / token_budget
                )
            assert dict(+actual_shares) == pytest.approx(target_shares, abs=tolerance)

    sample = sample_mixture(docs.repartition(7), config)
    assert sample.columns == docs.columns
    assert_same_rows(
        collect_tuples(sample, "doc_id"),
        [(row["doc_id"],) for row in plan if row["kept"]],
    )


@pytest.mark.parametrize("cells_per_task", [0, 100])
def test_single_task_and_distributed_raking_match_reference_ipf(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    tokens = np.random.default_rng(1).integers(200, 1000, (3, 4))
    fitted = tokens.astype(float)
    for _ in range(100):
        for axis in (0, 1):
            fitted *= (
                0.1
                * tokens.sum()
                / tokens.shape[1 - axis]
                / fitted.sum(axis=axis, keepdims=True)
            )
    rows = [((str(a), str(b)), int(count)) for (a, b), count in np.ndenumerate(tokens)]
    cells = create_df(spark, rows, "cell struct<a: string, b: string>, tokens bigint")
    raked = rake(
        cells,
        MixtureConfig(
            {name: Margin(name, exponent=0) for name in "ab"}, token_share=0.1
        ),
    )
    probabilities = [
        value for *_, value in sorted(collect_tuples(raked, "cell.*", "probability"))
    ]
    assert probabilities == pytest.approx((fitted / tokens).ravel(), abs=1e-4)


def test_undersized_level_is_fully_sampled(spark):
    docs = documents(
        spark,
        numbered(["a b"] * 5, source="rare")
        + numbered(["a b"] * 95, 5, source="common"),
    )
    plan = plan_mixture(docs, MixtureConfig({"source": Margin("source", exponent=0)}))
    assert dict(collect_tuples(plan, "cell.source", "probability")) == pytest.approx(
        {"rare": 1, "common": 25 / 95}
    )


def test_edge_case_rows_get_valid_sampling_probabilities(spread, tmp_path):
    plan = mixture_sample(spread, write_corpus(tmp_path, make_edge_case_rows()))
    token_counts = [
        (row["doc_id"], len(split_words(row["text"]))) for row in make_edge_case_rows()
    ]
    assert_same_rows(collect_tuples(plan, "doc_id", "n_tokens"), token_counts)
    assert all(
        (row["probability"] > 0) == (row["n_tokens"] > 0) and row["probability"] <= 1
        for row in collect_records(plan)
    )


def test_classifies_topics_by_distinct_keyword_count(spark):
    texts = [
        "Court, COURT and a server with a database",
        "doctor price",
        "licensee",
        None,
    ]
    topics = documents(spark, numbered(texts)).select(
        "doc_id", classify_topic().alias("topic")
    )
    assert sorted(collect_tuples(topics)) == list(
        enumerate(["software", "commerce", "general", "general"])
    )
