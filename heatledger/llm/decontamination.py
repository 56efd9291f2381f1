"""Detect and remove benchmark contamination in training documents.

The n-grams of the normalised benchmark items are hashed and broadcast. Every document n-gram is looked up by hash,
and the few matches are verified word for word. The search does not shuffle document text and uses only built-in
functions.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from heatledger.llm.columns import (
    hint_shuffle_hash,
    ascii_lower,
    bind_once,
    to_keyed_rows,
    row_key,
    select_without_inlining,
    text_or_empty,
    words,
)
from heatledger.sources.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters, so punctuation cannot prevent a match. The
# separators are listed individually because Java uses a lookup table for single characters but tests ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
PLAIN_WORD_PATTERN = f"[^{_SEPARATORS}]+"

WINDOW_WORDS = 10
# Tables estimated to exceed this size fall back to a shuffle join, with the same result.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched word positions (``hit_words``) and matched ``item_ids`` for every row.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window_words`` words forms a single n-gram, and
    one without words matches nothing. An item with a null id flags words but is not listed; duplicate items count once.
    A null or empty document has no words. Duplicate rows get the same result, null ids are passed through, texts are
    never truncated, and an empty benchmark leaves both arrays empty.
    """
    n_words = regexp_count(text_or_empty(), lit(PLAIN_WORD_PATTERN)).cast("long")
    word_counts = docs.select(row_key().alias("key"), n_words.alias("n_words"))
    overlaps = _find_overlaps(docs, benchmark, window_words, max_broadcast_bytes)
    match_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return word_counts.join(overlaps, "key", "left").select(
        "key.doc_id", "n_words", *match_columns
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the contamination detected by ``find_contamination``, preserving all columns.

    Either drop contaminated rows, or remove each matched word from ``text`` with its trailing punctuation and
    whitespace. Clean rows, including those without text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    overlaps = _find_overlaps(docs, benchmark, window_words, max_broadcast_bytes)
    if remove == "documents":
        contaminated_keys = _broadcast_if_small(
            overlaps.select("key"),
            overlaps.count() * _BYTES_PER_ENTRY,
            max_broadcast_bytes,
        )
        return (
            to_keyed_rows(docs).join(contaminated_keys, "key", "anti").select("row.*")
        )
    text = col("row.text")
    hit_words = col("hit_words")
    cleaned = when(hit_words.isNull(), text).otherwise(_remove_words(text, hit_words))
    joined = to_keyed_rows(docs).join(hint_shuffle_hash(overlaps), "key", "left")
    return joined.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark n-gram as a ``phrase``, with its ``hash``, ``width`` and source ``item_ids``."""
    items = select_without_inlining(
        benchmark, item_id=col("item_id"), words=_normalised_words()
    ).filter(size("words") > 0)
    ngrams = _explode_ngrams(
        items.withColumn("width", least(size("words"), lit(window_words))), window_words
    )
    return ngrams.groupBy("hash", "phrase", "width").agg(
        collect_set("item_id").alias("item_ids")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Materialize and return the ``key``, ``hit_words`` and ``item_ids`` of each contaminated document."""
    index = materialize(build_benchmark_ngrams(benchmark, window_words))
    entry_bytes = (
        _BYTES_PER_ENTRY
        + octet_length("phrase")
        + 8 * octet_length(col("item_ids").cast("string"))
    )
    widths, n_entries, index_bytes = index.agg(
        collect_set("width"), count("*"), F.sum(entry_bytes)
    ).first()
    hashes = _broadcast_if_small(
        index.select("hash"), n_entries * _BYTES_PER_ENTRY, max_broadcast_bytes
    )
    phrases = _broadcast_if_small(
        index.select("phrase", "item_ids"), index_bytes or 0, max_broadcast_bytes
    )

    tokenised = select_without_inlining(docs, key=row_key(), words=_normalised_words())
    by_width = tokenised.withColumn(
        "width", explode(lit(sorted(widths) or [window_words]))
    )
    matches = (
        _explode_ngrams(by_width, window_words)
        .join(hashes, "hash", "semi")
        .join(phrases, "phrase")
    )

    def collect_sorted_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    matched_positions = sequence("start", col("start") + col("width") - 1)
    match_columns = collect_sorted_union(matched_positions).alias(
        "hit_words"
    ), collect_sorted_union(col("item_ids")).alias("item_ids")
    return materialize(matches.groupBy("key").agg(*match_columns))


def _broadcast_if_small(
    df: DataFrame, estimated_bytes: int, max_broadcast_bytes: int
) -> DataFrame:
    return broadcast(df) if estimated_bytes <= max_broadcast_bytes else df


def _normalised_words() -> Column:
    return words(ascii_lower(text_or_empty()), PLAIN_WORD_PATTERN)


def _explode_ngrams(tokenised: DataFrame, max_width: int) -> DataFrame:
    """Explode ``words`` into n-grams of length ``width``. Codegen only evaluates ``phrase`` where it is read."""
    start, width = col("start"), col("width")
    starts = when(size("words") >= width, sequence(lit(0), size("words") - width))
    ngram_words = [
        when(width > offset, get("words", start + offset))
        for offset in range(max_width)
    ]
    ngram_columns = {
        "hash": xxhash64(*ngram_words),
        "phrase": concat_ws(" ", *ngram_words),
    }
    return (
        tokenised.withColumn("start", explode(starts))
        .withColumns(ngram_columns)
        .drop("words")
    )


def _remove_words(text: Column, positions: Column) -> Column:
    def rebuild_text(parts: Column) -> Column:
        tokens = parts["tokens"]
        separators = parts["gaps"]
        remaining_positions = array_except(
            sequence(lit(0), size(tokens) - 1), positions
        )
        return concat_ws(
            "",
            separators[0],
            transform(
                remaining_positions, lambda i: concat(tokens[i], separators[i + 1])
            ),
        )

    tokens = words(text, PLAIN_WORD_PATTERN)
    separators = split(text, PLAIN_WORD_PATTERN)
    return bind_once(
        struct(tokens.alias("tokens"), separators.alias("gaps")), rebuild_text
    )
