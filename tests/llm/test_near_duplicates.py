"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from heatledger.llm import crowds
from heatledger.llm.chosen_path import ChosenPathForest, find_candidate_edges
from heatledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from heatledger.llm.queries import near_duplicates
from heatledger.llm.shingles import SimilarityConfig, link_blocks
from heatledger.operators.components import connected_components
from tests.llm.corpora import (
    ascii_lower,
    documents,
    read_generated_rows,
    numbered,
    make_edge_case_rows,
    split_words,
    random_text,
    collect_tuples,
)
from tests.support import assert_same_rows, create_df


def brute_force(rows: list[dict]) -> list[tuple]:
    tokenized_docs = [split_words(ascii_lower(row["text"])) for row in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_docs
    ]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    component_ids = [
        min({rows[i]["doc_id"] for i in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row["doc_id"], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    words = text.split()
    for position in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[position] = random_text((seed, position), 1) + "x"
    return " ".join(words)


def test_groups_match_brute_force_on_generated_documents(spark, medium):
    expected = [
        (*row, row[0] == row[2]) for row in brute_force(read_generated_rows(medium))
    ]
    assert_same_rows(collect_tuples(near_duplicates(spark, medium)), expected)


def test_threshold_boundaries_transitive_matches_and_edge_cases(spread):
    texts = ["Two Words", "two\n words", "É", "é"]
    for seed in range(60):
        words = random_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    chain_words = random_text("chain", 400).split()
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)
    ]
    rows = (
        numbered(texts) + make_edge_case_rows() + [{"doc_id": None, "text": texts[4]}]
    )
    assert_same_rows(
        collect_tuples(find_near_duplicate_groups(documents(spread, rows))),
        brute_force(rows),
    )


def test_candidate_group_exceeding_task_size_matches_brute_force(spark):
    original = random_text("crowd", 150)
    boilerplate = random_text("boilerplate", 60)
    variants = [apply_random_edits(original, 1 + seed % 8, seed) for seed in range(240)]
    derived_variants = [
        apply_random_edits(text, 1, "follower") for text in variants[7::40]
    ]
    rows = numbered(
        [
            *variants,
            *derived_variants,
            original,
            *(f"{boilerplate} {random_text(seed, 40)}" for seed in range(100)),
        ]
    )
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(block_sets=16, task_size=30)
    )
    assert_same_rows(collect_tuples(groups), brute_force(rows))


def test_finds_duplicate_pairs_among_non_duplicates_sharing_a_passage(spark):
    passages = [random_text(("passage", i), 104) for i in range(6)]
    pairs = [f"{passages[i // 2]} {random_text(('short', i), 10)}" for i in range(12)]
    non_duplicates = [f"{passages[i % 6]} {random_text(i, 100)}" for i in range(6000)]
    groups = find_near_duplicate_groups(
        documents(spark, numbered(pairs + non_duplicates)),
        SimilarityConfig(task_size=4),
    )
    expected = [
        (doc_id, doc_id - doc_id % 2 if doc_id < 12 else doc_id)
        for doc_id in range(6012)
    ]
    assert_same_rows(collect_tuples(groups, "doc_id", "component_id"), expected)


def make_candidate_group(
    spark, texts: list[str], similarity: SimilarityConfig, n_blocks: int
):
    shingle_counts = [
        count for text in texts for _, count, _ in brute_force(numbered([text]))
    ]
    sets = create_df(
        spark,
        zip(range(len(texts)), texts, shingle_counts),
        "set_id bigint, text string, n_shingles bigint",
    )
    group_columns = {
        "neighbourhood": lit(0).cast("long"),
        "n_blocks": lit(n_blocks),
        "load": similarity.load(),
    }
    return sets.withColumns(group_columns)


def test_cross_block_comparison_finds_all_matches_across_set_sizes(spark):
    rng = random.Random(1)
    words = random_text("source", 200).split()
    similarity = SimilarityConfig(block_sets=6)
    spans = [(rng.randrange(120), rng.randrange(8, 80)) for _ in range(250)]
    texts = [
        apply_random_edits(
            " ".join(words[start : start + length]), length % 3, start % 2
        )
        for start, length in spans
    ]
    # Use enough blocks that each set gets its own, so the within-block contraction step merges nothing.
    groups = dict(
        collect_tuples(
            crowds.cluster_large_neighbourhoods(
                make_candidate_group(spark, texts, similarity, 10**12), similarity
            )
        )
    )
    assert [groups.get(set_id, set_id) for set_id in range(250)] == [
        component_id for *_, component_id in brute_force(numbered(texts))
    ]


def test_variants_just_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    compared_row_counts = []

    def link_blocks_spy(df, *args):
        compared_row_counts.append(df.count())
        return link_blocks(df, *args)

    monkeypatch.setattr(crowds, "link_blocks", link_blocks_spy)
    original = random_text("crowd", 150)
    similarity = SimilarityConfig(block_sets=50)
    texts = [apply_random_edits(original, 1 + seed % 8, seed) for seed in range(2000)]
    crowds.cluster_large_neighbourhoods(
        make_candidate_group(spark, texts, similarity, 40), similarity
    )
    assert sum(compared_row_counts) < 6 * len(texts)


def test_non_duplicates_sharing_passages_skip_cross_block_comparison(
    spark, monkeypatch
):
    compared_row_counts = []

    def link_blocks_spy(df, *args):
        compared_row_counts.append(df.count())
        return link_blocks(df, *args)

    monkeypatch.setattr(crowds, "link_blocks", link_blocks_spy)
    texts = [
        f"{random_text(('passage', i % 10), 104)} {random_text(i, 100)}"
        for i in range(1000)
    ]
    similarity = SimilarityConfig(block_sets=50)
    assert crowds.cluster_large_neighbourhoods(
        make_candidate_group(spark, texts, similarity, 20), similarity
    ).isEmpty()
    assert compared_row_counts[-1] == 0


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text("text", 100)
    rows = numbered(
        [
            apply_random_edits(text, 1, 1),
            text,
            text,
            random_text("other", 100),
            None,
            None,
        ],
        1,
    )
    docs = documents(spark, rows + rows[:1])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_tuples(deduplicated, "doc_id")) == [(1,), (4,), (5,), (6,)]


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_forest_meets_target_recall_at_similarity_threshold(spark, recall):
    forest = ChosenPathForest(0.75, recall)
    n_pairs = 2000
    unions = np.random.default_rng(1).integers(0, 2**64, (n_pairs, 80), np.uint64)
    elements = np.concatenate([unions[:, :70], unions[:, 10:]]).ravel()
    roots, sketches = forest.sketch(elements, np.arange(0, len(elements), 70))
    rows = zip(range(2 * n_pairs), roots.tolist(), map(bytes, sketches))
    edges = set(
        collect_tuples(
            find_candidate_edges(
                create_df(
                    spark, rows, "set_id bigint, roots array<bigint>, sketch binary"
                ),
                forest,
            )
        )
    )
    assert all(src - dst == n_pairs for src, dst in edges)
    assert len(edges) >= recall * n_pairs


def test_forest_meets_target_recall_when_other_sets_share_the_overlap(spark):
    forest, n_pairs, rng, rows = (
        ChosenPathForest(0.75, 0.99, leaf_size=1),
        1000,
        np.random.default_rng(1),
        [],
    )
    unique_counts = [10, 10] + [50] * 98
    for _ in range(n_pairs):
        overlap = rng.integers(0, 2**64, 60, np.uint64)
        sets = [
            np.append(overlap, rng.integers(0, 2**64, n_unique, np.uint64))
            for n_unique in unique_counts
        ]
        roots, sketches = forest.sketch(
            np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        )
        rows += zip(
            range(len(rows), len(rows) + len(sets)),
            roots.tolist(),
            map(bytes, sketches),
        )
    edges = find_candidate_edges(
        create_df(spark, rows, "set_id bigint, roots array<bigint>, sketch binary"),
        forest,
    )
    groups = dict(collect_tuples(connected_components(edges)))
    assert (
        sum(
            groups.get(first_id + 1) == first_id
            for first_id in range(0, len(rows), len(unique_counts))
        )
        >= 0.99 * n_pairs
    )
