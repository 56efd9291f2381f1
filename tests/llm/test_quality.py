"""Tests for quality metrics (against brute force), quality rules and host-level filtering."""

from collections import Counter

import numpy as np
import pytest

from heatledger.llm.quality import drop_low_quality, fit_beta_prior, evaluate_quality
from heatledger.llm.queries import quality_verdicts
from tests.llm.corpora import (
    documents,
    read_generated_rows,
    numbered,
    make_edge_case_rows,
    split_words,
    random_text,
    collect_tuples,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, create_df

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measured(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spread, small, tmp_path):
    passage = random_text("passage", 15)
    edge_cases = [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx\r\n",
        random_text(1, 19),
        random_text(2, 20),
        f"{passage} {random_text(3, 70)} {passage}",
        f"{passage} {random_text(4, 69)} {passage}",
    ]
    rows = (
        read_generated_rows(small) + make_edge_case_rows() + numbered(edge_cases, 5000)
    )
    assert_same_rows(
        collect_tuples(
            quality_verdicts(spread, write_corpus(tmp_path, rows)), *METRIC_COLUMNS
        ),
        map(measured, rows),
    )


def test_each_rule_flags_matching_low_quality_text(spark):
    # Synthetic texts, each built to fail exactly one rule.
    words = random_text("junk", 40).split()
    bad_text_by_rule = {
        "too_short": random_text(1, 19),
        "repeated_passages": " ".join(words * 2),
        "symbols": "### ".join(words),
        "duplicate_lines": "\nread more\nshare\n".join(words),
        "stutter": " ".join(word for word in words for _ in range(3)),
        "shouting": " ".join(words).upper(),
        "word_length": " ".join(word * 9 for word in words),
    }
    results_by_doc = collect_by_key(
        evaluate_quality(
            documents(spark, numbered([*bad_text_by_rule.values(), " ".join(words)]))
        ),
        "doc_id",
    )
    assert [results_by_doc[doc_id]["failed_rules"] for doc_id in range(8)] == [
        *([rule] for rule in bad_text_by_rule),
        [],
    ]
    assert [doc_id for doc_id, row in results_by_doc.items() if row["kept"]] == [7]


def test_drops_clean_pages_only_from_hosts_with_enough_failures(spread):
    counts_by_host = {
        "spam": (54, 60),
        "tiny": (2, 3),
        None: (20, 22),
        **{f"site{n}": (2, 30) for n in range(6)},
    }
    rows = [
        {
            "doc_id": 1000 * host_index + page,
            "source": host,
            "text": random_text((host, page), 5 if page < n_failed else 30),
        }
        for host_index, (host, (n_failed, n_pages)) in enumerate(counts_by_host.items())
        for page in range(n_pages)
    ]
    docs_df = documents(spread, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = {
        host: n_pages - n_failed
        for host, (n_failed, n_pages) in counts_by_host.items()
        if host != "spam"
    }
    assert Counter(host for host, in collect_tuples(filtered_df, "source")) == expected


def test_fit_beta_prior_recovers_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    page_counts = rng.integers(5, 200, 3000)
    failure_counts = rng.binomial(page_counts, rng.beta(2, 8, len(page_counts)))
    hosts_df = create_df(
        spark,
        zip(map(float, page_counts), map(float, failure_counts)),
        "n double, k double",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_quality_verdicts_match_labels(spark, medium):
    results_by_doc = collect_by_key(quality_verdicts(spark, medium), "doc_id")
    labels = [
        row
        for row in read_generated_rows(medium, "labels")
        if not results_by_doc[row["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [results_by_doc[row["doc_id"]]["kept"] == row["quality"] for row in labels]
        )
        > 0.99
    )
