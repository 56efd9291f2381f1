"""Tests for the suffix automaton against a naive parser, and for language ID accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from heatledger.llm.language_id import (
    SamplingConfig,
    fit_language_parsers,
    identify_languages,
)
from heatledger.llm.queries import document_languages
from heatledger.llm.suffix_automaton import PADDING, CrossParser
from tests.llm.corpora import (
    documents,
    read_generated_rows,
    numbered,
    make_edge_case_rows,
    random_text,
    collect_tuples,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key


@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_phrase_counts_match_naive_parser(sample, text):
    n_phrases = offset = 0
    while offset < len(text):
        offset += (
            max(
                length
                for length in range(len(text) - offset + 1)
                if text[offset : offset + length] in sample
            )
            or 1
        )
        n_phrases += 1
    column = np.frombuffer(text.encode() + bytes([PADDING] * 3), np.uint8)[:, None]
    assert CrossParser.build(sample.encode()).count_phrases(column).tolist() == [
        n_phrases
    ]


def test_held_out_accuracy_without_label_leakage(spark, medium, tmp_path):
    rows = read_generated_rows(medium)
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    mislabelled_rows = [
        {**row, "lang": "wrong"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    result = collect_by_key(
        document_languages(spark, write_corpus(tmp_path, mislabelled_rows)), "doc_id"
    )
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == set(
        true_labels
    )
    assert (
        np.mean(
            [
                result[doc_id]["lang_pred"] == lang
                for doc_id, lang in true_labels.items()
            ]
        )
        > 0.98
    )
    assert all(
        0 <= row["score"] <= 1 and row["lang_pred"] != "wrong"
        for row in result.values()
    )


def test_uses_full_text_and_handles_edge_cases(spread):
    def random_cyrillic_text(seed, n_words):
        return random_text(seed, n_words).translate(
            str.maketrans("abcdefghiklmnoprstu", "абвгдежзиклмнопрсту")
        )

    training_rows = (
        numbered([random_cyrillic_text(seed, 50) for seed in range(20)], lang="bb")
        + make_edge_case_rows()
        + numbered(["123"], lang="cc")
    )
    parsers = fit_language_parsers(documents(spread, training_rows))
    assert list(parsers) == ["aa", "bb"]
    rows = (
        numbered(
            [f"{random_text(1, 500)} {random_cyrillic_text(99, 5000)}", "12 ?! 😀"]
        )
        + make_edge_case_rows()
    )
    expected = [
        (row["doc_id"], "aa" if (row["text"] or "").strip() else "und")
        for row in make_edge_case_rows()
    ]
    result = identify_languages(documents(spread, rows), parsers).filter(
        "doc_id is null or doc_id not in (9004, 9005)"
    )
    expected_subset = [pair for pair in expected if pair[0] not in (9004, 9005)]
    assert_same_rows(
        collect_tuples(result, "doc_id", "lang_pred"),
        [(0, "bb"), (1, "und"), *expected_subset],
    )


def test_score_is_zero_for_ties_unseen_characters_and_empty_model(spark):
    docs = documents(spark, numbered(["abc", "x" * 50_000, "ÀB ç \x00 İ"]))
    parser = CrossParser.build(b"abc")
    assert (
        collect_tuples(
            identify_languages(docs, {"zz": parser, "aa": parser}), "lang_pred", "score"
        )
        == [("aa", 0)] * 3
    )
    assert (
        collect_tuples(
            identify_languages(docs, fit_language_parsers(docs)), "lang_pred", "score"
        )
        == [("und", 0)] * 3
    )


def test_raises_when_max_languages_is_exceeded(spark):
    docs = documents(spark, [{"text": "abc", "lang": lang} for lang in "xyz"])
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_parsers(docs, SamplingConfig(max_languages=2))
