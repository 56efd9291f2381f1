"""Tests for PII seed detection (against brute force) and bootstrapping. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from heatledger.llm.personal_data import BootstrapConfig, find_personal_data
from heatledger.llm.queries import personal_data_spans
from tests.llm.corpora import (
    documents,
    read_generated_rows,
    numbered,
    make_edge_case_rows,
    random_text,
    collect_tuples,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_records

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_seed_values(text: str | None) -> list[str]:
    spans = sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, pattern) in enumerate(PII_PATTERNS.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    )
    return [span for *_, span in spans]


def get_discovered_values(result_df, texts: list[str]) -> dict[str, str]:
    """Map each detected value that was not matched by its format to its PII kind."""
    return {
        texts[row["doc_id"]][span["start"] : span["end"]]: span["kind"]
        for row in collect_records(result_df)
        for span in row["spans"]
        if not span["by_form"]
    }


def test_seed_spans_match_brute_force(spread, small, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"1.. -+(@_aé😀",
        "255",
        "256",
        "007",
        "@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+49 30 1234 5678",
    ]
    edge_cases = [
        "😀 a@b.example_d@e.example",
        "1.2.3.4.5.6.7.8 999.1.1.1.1 0000000000000000000001.0.0.0",
        "+4111111111111111 +30569309025904 4111-1111-1111-1112",
        "1 " * 30_000,
        "a@" + "b." * 20_000,
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    rows = (
        read_generated_rows(small)
        + make_edge_case_rows()
        + numbered(edge_cases, 5000)
        + numbered(edge_cases[:1], 5000)
    )
    result_df = personal_data_spans(spread, write_corpus(tmp_path, rows))

    def build_expected_row(row: dict) -> tuple:
        spans = find_seed_values(row["text"])
        counts = (sum(span.startswith(kind) for span in spans) for kind in PII_PATTERNS)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )

    assert_same_rows(
        collect_tuples(result_df, *result_df.columns[:6]), map(build_expected_row, rows)
    )
    spans_by_doc = dict(collect_tuples(result_df, "doc_id", "spans"))
    assert all(
        set(find_seed_values(row["text"]))
        <= set(spans_by_doc[row["doc_id"]].split(","))
        for row in rows
    )


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark):
    local_numbers = [f"(030) 555-01{number:02}" for number in range(5)]
    phrases = [
        *(f"call me on +49 30 5550 01{number:02}" for number in range(40)),
        *(f"call me on {number}" for number in local_numbers),
        *(f"our fax {number}" for number in [*local_numbers, "555.987.6543"]),
        "call me on 2024-05-17",
        "part number 555-000-1111",
    ]
    texts = [
        f"{random_text(('before', phrase), 5)} {phrase} {random_text(('after', phrase), 5)}"
        for phrase in phrases
    ]
    docs_df = documents(spark, numbered(texts))
    first_round_values = dict.fromkeys(local_numbers, "phone")
    assert (
        get_discovered_values(
            find_personal_data(
                docs_df, settings=BootstrapConfig(1, min_confidence=0.6)
            ),
            texts,
        )
        == first_round_values
    )
    discovered = get_discovered_values(
        find_personal_data(docs_df, settings=BootstrapConfig(min_confidence=0.6)), texts
    )
    assert discovered == {**first_round_values, "555.987.6543": "phone"}


def test_known_values_seed_new_pii_kind(spark):
    texts = [
        f"{random_text(number, 4)} staff badge EMP-100{number} {random_text(-number, 4)}"
        for number in range(1, 10)
    ]
    known_df = create_df(
        spark,
        [("staff", f"EMP-100{number}") for number in range(1, 9)],
        "kind string, value string",
    )
    discovered = get_discovered_values(
        find_personal_data(documents(spark, numbered(texts)), known_df), texts
    )
    assert discovered == {f"EMP-100{number}": "staff" for number in range(1, 10)}


def test_ignores_context_word_shared_across_pii_kinds(spark):
    values = [
        value
        for n in range(20)
        for value in (f"user{n}@mail.example", f"192.0.2.{n}", f"+49 30 5550 01{n:02}")
    ]
    texts = [
        f"{random_text(value, 4)} the {value}" for value in [*values, "SKU-123456"]
    ]
    assert (
        get_discovered_values(
            find_personal_data(documents(spark, numbered(texts))), texts
        )
        == {}
    )
