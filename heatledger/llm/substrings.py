"""Remove every passage that occurs more than once in a corpus, using super-k-mer partitioning.

A window's *minimiser* is its lowest-ranked short phrase, so identical windows have the same minimiser. Consecutive
windows usually share a minimiser and are shuffled to its bucket as one packed string, a *super-k-mer*, rather than
individually. Within each bucket, windows are sorted and counted exactly (Deorowicz et al., "KMC 2", 2015).

Two measures limit bucket skew. Frequent phrases rank last, so a common phrase does not become a hot key for all the
windows containing it. Identical super-k-mers are deduplicated before the shuffle, since they are known to repeat.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    isnotnull,
    log2,
    sort_array,
    struct,
)

from heatledger.llm.arrays import (
    TokenisedTexts,
    to_binary_array,
    iter_chunks,
    from_binary_array,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    mix_hash64,
    compute_span_hashes,
)
from heatledger.llm.columns import hint_shuffle_hash, to_keyed_rows, row_key
from heatledger.sources.scratch import materialize, scratch_scope

WINDOW_WORDS = 35
_MINIMISER_WORDS = 4
_CHUNK_BYTES = 2 << 20

# Size limits for the broadcast word dictionary (two-byte codes) and phrase list. They affect cost, never results.
_MAX_DICTIONARY_WORDS = (1 << 16) - 1
_MAX_DEMOTED_PHRASES = 1 << 18
_ESCAPE_CODE = _MAX_DICTIONARY_WORDS
_MIN_COUNT_IN_CHUNK = 3
_MIN_PHRASE_COUNT = 64

_WORD_WITH_WHITESPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, and add ``n_words`` and ``n_removed``.

    All rows and other columns are preserved; existing ``n_words`` and ``n_removed`` columns are replaced. Each word
    is removed with its trailing whitespace, so the remaining text keeps its line breaks. Null text stays null and
    has zero words, and text shorter than a window is unchanged. Duplicate rows repeat all their windows, so every
    copy is emptied. Null ids get no special handling, text length is not limited, and empty input returns no rows.
    """
    joined = to_keyed_rows(docs).join(
        hint_shuffle_hash(find_repeated_spans(docs, window_words)), "key", "left"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_from_texts, "text binary, n_words bigint, n_removed bigint"
    )
    result = remove_spans_udf(col("row.text").cast("binary"), "spans")
    row = col("row").withField("text", col("cut.text").cast("string"))
    row = row.withField("n_words", col("cut.n_words")).withField(
        "n_removed", col("cut.n_removed")
    )
    return joined.withColumn("cut", result).select(row.alias("row")).select("row.*")


def find_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return the ``key`` of each document with windows that also occur elsewhere, and the word ``spans`` they cover."""
    keyed = docs.select(row_key().alias("key"), "text")
    key_ddl = f"key {keyed.schema['key'].dataType.simpleString()}"
    frequent = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_terms(docs, window_words)
    )
    packed = keyed.mapInArrow(
        partial(_pack_super_kmers, frequent=frequent, width=window_words),
        f"{key_ddl}, start int, n_windows int, minimiser bigint, repeats boolean, codes binary, spelled string",
    )
    buckets = packed.repartition("minimiser").sortWithinPartitions("minimiser")
    spans = buckets.mapInArrow(
        partial(_find_repeats_in_buckets, width=window_words),
        f"{key_ddl}, start int, end int",
    )
    return materialize(
        spans.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
    )


def _find_frequent_terms(docs: DataFrame, width: int) -> dict[str, pa.Array]:
    """Return the most frequent ``words`` and ``phrases`` in the corpus."""
    counts = docs.select("text").mapInArrow(
        partial(_count_terms_per_chunk, width=width),
        "word string, phrase bigint, n bigint",
    )
    with scratch_scope():
        totals = materialize(
            counts.groupBy("word", "phrase").agg(F.sum("n").alias("n"))
        )
        words = _collect_most_frequent(totals, "word", _MAX_DICTIONARY_WORDS)
        phrases = _collect_most_frequent(
            totals.filter(col("n") >= _MIN_PHRASE_COUNT), "phrase", _MAX_DEMOTED_PHRASES
        )
        return {"words": words, "phrases": phrases}


def _collect_most_frequent(totals: DataFrame, column: str, limit: int) -> pa.Array:
    """Collect up to ``limit`` most frequent values. A count histogram sets the cutoff to avoid single-task ranking."""
    binned = totals.filter(isnotnull(column)).withColumn("bin", floor(16 * log2("n")))
    histogram = sorted(binned.groupBy("bin").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    selected_bins = [
        bin_id
        for (bin_id, _), size in zip(histogram, cumulative_sizes)
        if size <= limit
    ]
    return (
        binned.filter(col("bin").isin(selected_bins))
        .select(column)
        .toArrow()[column]
        .combine_chunks()
    )


def _count_terms_per_chunk(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count the words and phrases that recur within each chunk, as any term frequent in the corpus is expected to."""
    schema = pa.schema({"word": pa.string(), "phrase": pa.int64(), "n": pa.int64()})
    for chunk in iter_chunks(batches, "text", 2 * _CHUNK_BYTES):
        words = TokenisedTexts.split(chunk["text"])
        counts = np.bincount(words.ids)
        is_frequent = counts >= _MIN_COUNT_IN_CHUNK
        yield pa.record_batch(
            [
                words.spellings.filter(is_frequent),
                pa.nulls(is_frequent.sum()),
                counts[is_frequent],
            ],
            schema,
        )
        phrases, counts = np.unique(_hash_phrases(words, width), return_counts=True)
        is_frequent = counts >= _MIN_COUNT_IN_CHUNK
        yield pa.record_batch(
            [pa.nulls(is_frequent.sum()), phrases[is_frequent], counts[is_frequent]],
            schema,
        )


def _hash_phrases(words: TokenisedTexts, width: int) -> np.ndarray:
    """Compute a 62-bit hash of the short phrase at each position."""
    length = min(_MINIMISER_WORDS, width)
    return (
        compute_span_hashes(
            words.hashes(), np.arange(len(words.ids) - length + 1), length
        )
        >> 2
    ).view(np.int64)


def _compute_minimisers(
    words: TokenisedTexts, demoted_phrases: pa.Array, width: int
) -> np.ndarray:
    """Compute the minimum phrase rank in each sliding window, doubling the covered range on each pass."""
    phrases = _hash_phrases(words, width)
    min_ranks = (
        phrases
        | pc.is_in(phrases, demoted_phrases)
        .to_numpy(zero_copy_only=False)
        .astype(np.int64)
        << 62
    )
    n_covered = 1
    phrases_per_window = max(width - _MINIMISER_WORDS + 1, 1)
    while n_covered < phrases_per_window:
        step = min(n_covered, phrases_per_window - n_covered)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        n_covered = n_covered + step
    return min_ranks


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        words = TokenisedTexts.split(chunk["text"])
        text_starts = counts_to_offsets(words.counts)[:-1]
        windows_per_text = np.maximum(words.counts - width + 1, 0)
        if not windows_per_text.any():
            continue
        windows = concat_ranges(text_starts, windows_per_text)
        rows = np.repeat(np.arange(len(chunk)), windows_per_text)
        minimisers = _compute_minimisers(words, frequent.value["phrases"], width)[
            windows
        ]
        # Periodic text keeps the same minimiser indefinitely. Split long runs so the pieces can be deduplicated.
        _, run_lengths = find_runs(rows, minimisers)
        run_starts, n_windows = find_runs(
            rows,
            minimisers,
            concat_ranges(np.zeros_like(run_lengths), run_lengths) // width,
        )
        codes, oov_words = _encode_word_runs(
            words, frequent.value["words"], windows[run_starts], n_windows + width - 1
        )
        columns = {
            "key": chunk["key"].take(rows[run_starts]),
            "start": (windows[run_starts] - text_starts[rows[run_starts]]).astype(
                np.int32
            ),
            "n_windows": n_windows.astype(np.int32),
            "minimiser": minimisers[run_starts],
            "repeats": np.zeros(len(run_starts), bool),
            "codes": codes,
            "spelled": oov_words,
        }
        for table in _deduplicate_super_kmers(pa.table(columns)):
            yield from table.to_batches()


def _encode_word_runs(
    words: TokenisedTexts, dictionary: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Dictionary-encode word runs losslessly, returning a two-byte code per word and the out-of-vocabulary words."""
    ids = words.ids[concat_ranges(starts, lengths)]
    offsets = counts_to_offsets(lengths)
    codes = (
        pc.index_in(words.spellings, dictionary)
        .fill_null(_ESCAPE_CODE)
        .to_numpy()
        .astype("<u2")[ids]
    )
    is_oov = codes == _ESCAPE_CODE
    oov_words = pa.ListArray.from_arrays(
        counts_to_offsets(is_oov)[offsets].astype(np.int32),
        words.spellings.take(ids[is_oov]),
    )
    return to_binary_array(codes, offsets), pc.binary_join(oov_words, " ")


def _decode_word_runs(kmers: pa.Table) -> np.ndarray:
    """Decode packed super-k-mers into a flat array of word ids, with exactly one id per distinct word."""
    ids = from_binary_array(kmers["codes"], "<u2").astype(np.uint32)
    ids[ids == _ESCAPE_CODE] = _ESCAPE_CODE + TokenisedTexts.split(kmers["spelled"]).ids
    return ids


def _deduplicate_super_kmers(kmers: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the distinct super-k-mers, flagged if they repeat, and their duplicates.

    Duplicates have their words set to null and their minimisers salted to spread them across buckets.
    """
    numbered = kmers.append_column("row", pa.array(np.arange(len(kmers))))
    aggregations = [("row", "min"), ("row", "count"), ("repeats", "any")]
    groups = numbered.group_by(["codes", "spelled"], use_threads=False).aggregate(
        aggregations
    )
    is_repeated = pc.or_(pc.greater(groups["row_count"], 1), groups["repeats_any"])
    duplicate_rows = np.delete(np.arange(len(kmers)), groups["row_min"].to_numpy())
    salted_minimisers = mix_hash64(
        kmers["minimiser"].to_numpy()[duplicate_rows] ^ duplicate_rows
    ).view(np.int64)
    nulls = pa.nulls(len(duplicate_rows))
    return (
        _replace_columns(kmers.take(groups["row_min"]), repeats=is_repeated),
        _replace_columns(
            kmers.take(duplicate_rows),
            minimiser=salted_minimisers,
            codes=nulls,
            spelled=nulls,
        ),
    )


def _replace_columns(table: pa.Table, **columns: object) -> pa.Table:
    return pa.table(
        [columns.get(name, table[name]) for name in table.column_names], table.schema
    )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated spans in super-k-mers sorted by minimiser. Each chunk's last bucket carries over to the next."""
    pending = []
    for chunk in iter_chunks(batches, "codes", _CHUNK_BYTES):
        has_words = pc.is_valid(pc.field("codes"))
        kmers, duplicates = _deduplicate_super_kmers(
            pa.concat_tables([*pending, chunk.filter(has_words)])
        )
        for repeated in (chunk.filter(~has_words), duplicates):
            yield from _build_span_batches(
                repeated,
                repeated["start"].to_numpy(),
                repeated["n_windows"].to_numpy(),
                width,
            )
        in_last_bucket = pc.field("minimiser") == chunk["minimiser"][-1]
        yield from _find_repeated_windows(kmers.filter(~in_last_bucket), width)
        pending = [kmers.filter(in_last_bucket)]
    for kmers in pending:
        yield from _find_repeated_windows(kmers, width)


def _find_repeated_windows(kmers: pa.Table, width: int) -> list[pa.RecordBatch]:
    """Find repeated windows in complete buckets by sorting on hash, then verifying matches word for word."""
    if not len(kmers):
        return []
    ids = _decode_word_runs(kmers)
    n_windows = kmers["n_windows"].to_numpy()
    windows = concat_ranges(counts_to_offsets(n_windows + width - 1)[:-1], n_windows)
    candidates = np.flatnonzero(
        _is_duplicated(compute_span_hashes(mix_hash64(ids), windows, width))
    )
    candidate_words = np.lib.stride_tricks.sliding_window_view(ids, width)[
        windows[candidates]
    ]
    is_repeated = np.repeat(kmers["repeats"].to_numpy(), n_windows)
    is_repeated[candidates] |= _is_duplicated(
        candidate_words.view(f"S{width * ids.itemsize}").ravel()
    )

    rows = np.repeat(np.arange(len(kmers)), n_windows)
    run_starts, run_lengths = find_runs(rows, is_repeated)
    run_starts, run_lengths = (
        run_starts[is_repeated[run_starts]],
        run_lengths[is_repeated[run_starts]],
    )
    span_starts = concat_ranges(kmers["start"].to_numpy(), n_windows)[run_starts]
    return _build_span_batches(
        kmers.select(["key"]).take(rows[run_starts]), span_starts, run_lengths, width
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _build_span_batches(
    keys: pa.Table, starts: np.ndarray, n_windows: np.ndarray, width: int
) -> list[pa.RecordBatch]:
    ends = starts + n_windows + width - 1
    return pa.table(
        {
            "key": keys["key"],
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    ).to_batches()


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _remove_spans_from_text(text.as_py(), text_spans.as_py())
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(
        results,
        pa.struct(
            {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        ),
    )


def _remove_spans_from_text(
    text: bytes | None, spans: list[dict] | None
) -> tuple[bytes | None, int, int]:
    if not spans:
        return text, len((text or b"").split()), 0
    words = _WORD_WITH_WHITESPACE_PATTERN.findall(text)
    retained_words, cursor = [], 0
    for span in spans:
        retained_words += words[cursor : span["start"]]
        cursor = max(cursor, span["end"])
    retained_words += words[cursor:]
    return b"".join(retained_words), len(words), len(words) - len(retained_words)
