"""Tests for benchmark overlap against a brute-force reference, and for document- and span-level decontamination."""

import hashlib
import re
from collections import defaultdict

import pytest

from heatledger.llm.decontamination import decontaminate, find_contamination
from heatledger.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    ascii_lower,
    documents,
    read_generated_rows,
    numbered,
    make_edge_case_rows,
    random_text,
    collect_tuples,
    write_corpus,
)
from tests.support import assert_same_rows, create_df

QUESTION = random_text("question", 14)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"{QUESTION} and more"),
    (10, f"{QUESTION} and more"),
    (1000, "Two words"),
    (1001, "Été"),
    (1002, "?!"),
    (1003, None),
    (1004, " ".join(random_text("repeated", 60).split()[5:17])),
    (None, "nameless item here"),
]
CONTAMINATED_TEXTS = [
    f"So: {QUESTION.upper().replace(' ', ', ')}? Yes.",
    " ".join(QUESTION.split()[:9]),
    "TWO_words, two\nwords",
    "Été ÉTÉ été",
    "a nameless item here",
]


def brute_force(rows: list[dict], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    results = []
    for row in rows:
        words = tokenize(row["text"])
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        results.append(
            (
                row["doc_id"],
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions),
            )
        )
    return results


@pytest.fixture(scope="module")
def benchmark(spread):
    return create_df(spread, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_overlap_matches_brute_force(spread, small, tmp_path):
    rows = (
        read_generated_rows(small)
        + make_edge_case_rows()
        + numbered(CONTAMINATED_TEXTS, 5000)
    )
    items = [
        tuple(item.values()) for item in read_generated_rows(small, "benchmark")
    ] + BENCHMARK_ITEMS
    assert_same_rows(
        collect_tuples(benchmark_overlap(spread, write_corpus(tmp_path, rows, items))),
        brute_force(rows, items),
    )


def test_shuffled_index_matches_broadcast_index(spread, benchmark):
    docs = documents(spread, numbered(CONTAMINATED_TEXTS) + make_edge_case_rows())
    shuffle_result = find_contamination(docs, benchmark, max_broadcast_bytes=0)
    assert_same_rows(
        collect_tuples(shuffle_result),
        collect_tuples(find_contamination(docs, benchmark)),
    )


def test_removes_contaminated_documents_or_spans(spread, benchmark):
    docs = documents(spread, numbered([*CONTAMINATED_TEXTS, None]))
    assert sorted(collect_tuples(decontaminate(docs, benchmark), "doc_id")) == [
        (1,),
        (5,),
    ]
    cleaned = decontaminate(docs, benchmark, remove="spans")
    assert cleaned.columns == docs.columns
    expected = ["So: Yes.", CONTAMINATED_TEXTS[1], "", "ÉTÉ été", "a ", None]
    assert sorted(collect_tuples(cleaned, "doc_id", "text")) == list(
        enumerate(expected)
    )


def test_empty_benchmark_keeps_all_documents(spread, benchmark):
    assert decontaminate(
        documents(spread, numbered(CONTAMINATED_TEXTS)), benchmark.limit(0)
    ).count() == len(CONTAMINATED_TEXTS)
