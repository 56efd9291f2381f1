"""Language identification by cross-parsing entropy.

Each language has a suffix automaton built from labelled text. A document is split into the longest phrases that the
automaton matches, and the phrase count, normalised for sample size, estimates its cross-entropy. The language with
the shortest code length is predicted. Prediction takes one pass over the texts, without a shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    sort_array,
    substring,
    xxhash64,
)

from heatledger.llm.arrays import iter_chunks
from heatledger.llm.suffix_automaton import PADDING, CrossParser
from heatledger.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Texts are split into fixed-size segments so that parsing can be vectorised across long and short texts.
_SEGMENT_BYTES = 512
_CHUNK_BYTES = 8 << 20
# Digits, punctuation and line breaks say little about the language, so they are treated as spaces.
_NON_LETTERS_TO_SPACES = bytes(
    byte if chr(byte).isalpha() or byte > 0x7F else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class SamplingConfig:
    """Training sample limits: for each language, one excerpt from each of up to ``rows`` distinct texts."""

    rows: int = 256
    excerpt_chars: int = 384
    max_languages: int = 256
    seed: int = 0


def fit_language_parsers(
    labelled: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> dict[str, CrossParser]:
    """Fit a parser for each ``lang`` from ``text``, ignoring unlabelled rows and excerpts without letters.

    Rows and excerpts are sampled by a hash of the text, so duplicates count once and row order does not matter.
    Each parser takes about 1 MB. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    text_hash = xxhash64(lit(sampling.seed), "text")
    start = (
        pmod(
            xxhash64(text_hash),
            greatest(length("text") - sampling.excerpt_chars + 1, lit(1)),
        )
        + 1
    )
    excerpt = substring("text", start.cast("int"), sampling.excerpt_chars)
    excerpts = labelled.select("lang", text_hash.alias("lot"), excerpt.alias("excerpt"))
    valid_excerpts = excerpts.filter(isnotnull("lang") & col("excerpt").rlike(r"\p{L}"))
    buckets = valid_excerpts.groupBy(
        "lang", pmod("lot", lit(sampling.rows)).alias("seat")
    )
    with scratch_scope():
        sampled = materialize(buckets.agg(min_by("excerpt", "lot").alias("excerpt")))
        if (
            n_languages := sampled.select("lang").distinct().count()
        ) > sampling.max_languages:
            raise ValueError(
                f"{n_languages} languages are labelled, but max_languages is {sampling.max_languages}"
            )
        training_texts = sampled.groupBy("lang").agg(
            array_join(sort_array(collect_list("excerpt")), " ").alias("text")
        )
        parsers = training_texts.mapInArrow(
            _build_parsers,
            "lang string, sample_bytes bigint, symbols binary, table binary",
        )
        return {
            lang: CrossParser(*fields) for lang, *fields in sorted(parsers.collect())
        }


def identify_languages(
    docs: DataFrame, parsers: Mapping[str, CrossParser]
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of bits saved over the second-best language, to every row.

    Only ``text`` is read, and in full, so duplicate rows get the same result and other nulls do not matter. A text
    that is null or has no letters gets ``und`` with score 0, as does every text if ``parsers`` is empty. Ties go to
    the language that sorts first. Existing ``lang_pred`` and ``score`` columns are overwritten, and empty input
    returns no rows.
    """
    broadcast_parsers = docs.sparkSession.sparkContext.broadcast(
        {lang: tuple(parsers[lang]) for lang in sorted(parsers)}
    )

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        local_parsers = {
            lang: CrossParser(*fields)
            for lang, fields in broadcast_parsers.value.items()
        }
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text", _CHUNK_BYTES)
        return pa.concat_arrays(
            [_predict(chunk["text"], local_parsers) for chunk in chunks]
        )

    prediction = predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def _build_parsers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, sample in zip(batch["lang"].to_pylist(), _normalise(batch["text"])):
            yield pa.RecordBatch.from_pylist(
                [{"lang": lang, **CrossParser.build(sample)._asdict()}]
            )


def _normalise(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    lowercased = (
        pc.utf8_lower(pc.fill_null(texts, ""))
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    return [
        b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split()) for text in lowercased
    ]


def _predict(
    texts: pa.ChunkedArray, parsers: Mapping[str, CrossParser]
) -> pa.StructArray:
    lang_indices = np.zeros(len(texts), np.int64)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy()
    if parsers and has_letter.any():
        bits = _compute_code_lengths(_normalise(texts.filter(has_letter)), parsers)
        best, second_best = np.sort(
            np.vstack([bits, np.full(bits.shape[1], np.inf)]), axis=0
        )[:2]
        lang_indices[has_letter], scores[has_letter] = (
            bits.argmin(axis=0) + 1,
            1 - best / second_best,
        )
    return pa.StructArray.from_arrays(
        [pa.array([UNDETERMINED, *parsers]).take(lang_indices), scores],
        ["lang", "score"],
    )


def _compute_code_lengths(
    texts: list[bytes], parsers: Mapping[str, CrossParser]
) -> np.ndarray:
    """Return code lengths in bits, with one row per language and one column per text."""
    padded = [text + bytes([PADDING]) * (-len(text) % _SEGMENT_BYTES) for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text) // _SEGMENT_BYTES for text in padded]
    )
    segments = (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _SEGMENT_BYTES).T.copy()
    )
    bits = [
        parser.count_phrases(segments) * parser.bits_per_phrase()
        for parser in parsers.values()
    ]
    return np.array(
        [np.bincount(text_indices, segment_bits, len(texts)) for segment_bits in bits]
    )
