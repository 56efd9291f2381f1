"""Tests for the Gibbs sampler against exact distributions, and for scores against brute force and held-out text.

Customers, tables, dishes and seatings refer to the Chinese restaurant process representation of the Pitman-Yor model.
"""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from heatledger.llm.arrays import mix_hash64
from heatledger.llm.exchange import (
    Bucket,
    build_requests,
    pack_arrays,
    decode_responses,
    unpack_arrays,
)
from heatledger.llm.language_model import (
    PitmanYorConfig,
    _Bigrams,
    _SeatingCounts,
    _GibbsSweep,
    _VocabularyTotals,
    score_documents,
)
from heatledger.llm.queries import language_model_scores
from heatledger.llm.seating import (
    sample_gamma,
    sample_table_counts,
    log_stirling_numbers,
)
from tests.llm.corpora import (
    ascii_lower,
    documents,
    read_generated_rows,
    numbered,
    make_edge_case_rows,
    split_words,
    collect_tuples,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key

RANDOM_VALUES = mix_hash64(np.arange(50_000))
KEYS = [0, 1, 2**61, 2**62, 2**63 - 1]
COUNTS = [0, 1, 254, 255, 65_534, 65_535, 2**45]
SHORT_CHAIN = {"burn_in": 0, "samples": 1}


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1), max_size=9), min_size=1, max_size=3)
)
def test_pack_unpack_round_trip(lists):
    assert [
        array.tolist()
        for array in unpack_arrays(
            pack_arrays(*(np.array(values, np.int64) for values in lists))
        )
    ] == lists


@given(
    st.lists(
        st.dictionaries(st.sampled_from(KEYS), st.sampled_from(COUNTS), min_size=1),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([1, 3, 10**9]),
)
@settings(deadline=None)
def test_exchange_returns_global_totals_and_elects_one_block_per_key(blocks, n_buckets):
    requests = [
        build_requests(block_id, n_buckets, *np.array(sorted(block.items())).T.copy())
        for block_id, block in enumerate(blocks)
    ]
    requests = pa.concat_tables(requests)
    buckets = [
        Bucket(requests.filter(pc.field("bucket") == bucket_id))
        for bucket_id in requests["bucket"].unique()
    ]
    responses = pa.concat_tables(
        bucket.answer(bucket.totals[0][bucket.places], bucket.elect())
        for bucket in buckets
    )
    elected_keys = []
    for block_id, block in enumerate(blocks):
        totals, is_elected = decode_responses(
            responses.filter(pc.field("block") == block_id), len(block)
        )
        assert totals.tolist() == [
            sum(counts.get(key, 0) for counts in blocks) for key in sorted(block)
        ]
        elected_keys += [key for key, flag in zip(sorted(block), is_elected) if flag]
    assert sorted(elected_keys) == sorted(set().union(*blocks))


@pytest.mark.parametrize("shape", [0.3, 1.0, 40.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(RANDOM_VALUES), shape), RANDOM_VALUES)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.05)


def test_table_counts_match_exact_distribution_for_few_customers():
    def enumerate_seatings(customers: int) -> list[list[int]]:
        if not customers:
            return [[]]
        return [
            [*sizes[:table], size + 1, *sizes[table + 1 :]]
            for sizes in enumerate_seatings(customers - 1)
            for table, size in enumerate([*sizes, 0])
        ]

    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        weights[len(sizes)] += math.prod(
            1.5 * math.gamma(size - 0.7) / math.gamma(0.3) for size in sizes
        )
    tables = sample_table_counts(
        np.full(len(RANDOM_VALUES), 6),
        np.full(len(RANDOM_VALUES), 1.5),
        0.7,
        RANDOM_VALUES,
    )
    assert np.bincount(tables) / len(RANDOM_VALUES) == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("customers", [65, 1500])
@pytest.mark.parametrize("weight", [0.01, 1.0, 30.0, 5000.0])
def test_table_counts_approximate_exact_mean_for_many_customers(customers, weight):
    log_weights = log_stirling_numbers(customers, 0.8)[customers] + np.arange(
        customers + 1
    ) * math.log(weight)
    exact_mean = np.average(
        np.arange(customers + 1), weights=np.exp(log_weights - log_weights.max())
    )
    tables = sample_table_counts(
        np.full(len(RANDOM_VALUES), customers),
        np.full(len(RANDOM_VALUES), weight),
        0.8,
        RANDOM_VALUES,
    )
    assert tables.mean() == pytest.approx(exact_mean, rel=0.05)
    assert 1 <= tables.min() and tables.max() <= customers


def test_gibbs_sampler_matches_exact_posterior_mean():
    config = PitmanYorConfig(discount=0.5, strength=1, parent_strength=20)
    words = np.arange(2)
    bigrams = _Bigrams(
        np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]), np.array([2, 4, 4, 6])
    )

    def seating_probability(
        customers, tables, discount: float, strength: float
    ) -> float:
        numerator = math.prod(
            strength + discount * table for table in range(sum(tables))
        )
        denominator = math.prod(
            strength + customer for customer in range(sum(customers))
        )
        return (
            numerator
            / denominator
            * math.exp(log_stirling_numbers(10, discount)[customers, tables].sum())
        )

    def sum_by_word(word_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.bincount(word_indices, counts).astype(int)

    def enumerate_table_counts(customers: np.ndarray) -> np.ndarray:
        return np.array(list(product(*(range(1, count + 1) for count in customers))))

    def unnormalized_posterior(tables: np.ndarray) -> float:
        parent_customers = sum_by_word(bigrams.dishes, tables)
        parent_probability = sum(
            seating_probability(parent_customers, counts, config.parent_discount, 20)
            / 3 ** sum(counts)
            for counts in enumerate_table_counts(parent_customers)
        )
        counts_by_context = zip(bigrams.customers.reshape(2, 2), tables.reshape(2, 2))
        return parent_probability * math.prod(
            seating_probability(*counts, 0.5, 1) for counts in counts_by_context
        )

    samples, tables, parent_tables = [], np.ones(4), np.ones(2)
    for iteration in range(5000):
        context_totals = (
            sum_by_word(bigrams.contexts, counts)
            for counts in (bigrams.customers, tables)
        )
        seating = _SeatingCounts(
            *context_totals, sum_by_word(bigrams.dishes, tables), parent_tables
        )
        share_total = _GibbsSweep(config, iteration).shares(words, seating, words).sum()
        sweep = _GibbsSweep(
            config,
            iteration,
            _VocabularyTotals(2, 16, tables.sum(), parent_tables.sum(), share_total),
        )
        tables = sweep.reseat_bigrams(words, seating, bigrams)
        parent_tables = sweep.reseat_parent(words, sum_by_word(bigrams.dishes, tables))
        samples.append(tables)
    states = enumerate_table_counts(bigrams.customers)
    assert np.mean(samples, axis=0) == pytest.approx(
        np.average(states, 0, list(map(unnormalized_posterior, states))), abs=0.08
    )


def test_token_counts_and_baseline_score_match_brute_force(spread, small, tmp_path):
    rows = read_generated_rows(small) + make_edge_case_rows()
    held_out = [
        row["doc_id"] is None or zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
        for row in rows
    ]
    tokenized_docs = [[*split_words(ascii_lower(row["text"])), None] for row in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(row: dict, is_held_out: bool, tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            row["doc_id"],
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            base_score,
        )

    result = collect_tuples(language_model_scores(spread, write_corpus(tmp_path, rows)))
    assert_same_rows(
        [row[:6] for row in result],
        map(build_expected_row, rows, held_out, tokenized_docs),
    )
    assert all(
        -math.inf < score < 0 and perplexity > 1 for *_, score, perplexity in result
    )


def test_learns_bigram_context_regardless_of_partitioning(spark, spread):
    rng = random.Random(1)

    def random_walk_text() -> str:
        return " ".join(
            f"w{word % 40}" for word in np.cumsum(rng.choices([1, 7], k=100))
        )

    rows = numbered(random_walk_text() for _ in range(200))
    held_out = col("doc_id") < 20
    single_block_scores = score_documents(
        documents(spark, rows, 1), held_out, PitmanYorConfig(burn_in=1, samples=2)
    )
    multi_block_scores = score_documents(
        documents(spread, rows),
        held_out,
        PitmanYorConfig(burn_in=1, samples=2, block_bytes=5000),
    )
    assert_same_rows(
        collect_tuples(multi_block_scores), collect_tuples(single_block_scores)
    )
    # Each word has two possible successors and the end token is rare, so perplexity should be just above 2.
    assert all(
        2 < perplexity < 2.5
        for perplexity, in collect_tuples(
            single_block_scores.filter("held_out"), "perplexity"
        )
    )


def test_text_probabilities_sum_to_one(spark):
    """Recover the transition probabilities by scoring all texts of up to two words over one known and one unseen word."""
    training_texts = ["a", "a a a", "", "a " * 90, "a a"] * 3
    probe_texts = ["", "a", "new", "a a", "a new", "new a", "new new"]
    docs = documents(spark, numbered(probe_texts) + numbered(training_texts, 100))
    result = collect_by_key(
        score_documents(docs, col("doc_id") < 100, PitmanYorConfig(**SHORT_CHAIN)),
        "doc_id",
    )
    p_empty, *p_nonempty = (
        10 ** result[doc_id]["score"] for doc_id in range(len(probe_texts))
    )
    p_one_word = np.array(p_nonempty[:2])
    p_two_words = np.reshape(p_nonempty[2:], (2, 2))
    # The probability of a text u ... w is P(u) times P(v v') / P(v) for each bigram (v, v').
    assert p_empty + p_one_word @ np.linalg.inv(
        np.eye(2) - p_two_words / p_one_word[:, None]
    ).sum(axis=1) == pytest.approx(1)


def test_scores_are_zero_without_training_rows(spark):
    scores = score_documents(
        documents(spark, numbered(["a b", None])),
        lit(True),
        PitmanYorConfig(**SHORT_CHAIN),
    )
    assert (
        collect_tuples(scores, "n_known", "train_tokens", "base_score", "score")
        == [(0, 0, 0, 0)] * 2
    )
