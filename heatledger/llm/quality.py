"""Quality rules for documents, and verdicts on the hosts that they come from.

Every document is held against a few rules. Failures are counted by host, and each host's failure rate is shrunk
towards a beta prior that is fitted to all hosts, so that a few bad pages do not condemn a small site. A host that
mostly fails loses its remaining documents too. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count_if,
    get,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from heatledger.llm.columns import (
    WORD_PATTERN,
    hint_shuffle_hash,
    bind_once,
    to_keyed_rows,
    row_key,
    select_without_inlining,
    text_or_empty,
    words,
)
from heatledger.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep, and the failure rate from which its host is given up."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    max_stutter_percent: int = 30
    max_capital_percent: int = 50
    min_word_length: int = 2
    max_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """For each rule, whether a row of ``measure_texts`` breaks it."""
        n_words = col("n_words")
        word_chars = col("word_chars")

        def exceeds(part: str, percent: int, whole: Column) -> Column:
            return 100 * col(part) > percent * whole

        return {
            "too_short": n_words < self.min_words,
            "repeated_passages": exceeds(
                "n_repeat_words", self.max_repeated_percent, n_words
            ),
            "symbols": exceeds("n_symbols", self.max_symbols_per_100_words, n_words),
            "duplicate_lines": exceeds(
                "n_dup_lines", self.max_duplicate_line_percent, col("n_lines")
            ),
            "stutter": exceeds("n_stutters", self.max_stutter_percent, n_words),
            "shouting": exceeds("n_capitals", self.max_capital_percent, word_chars),
            "word_length": ~word_chars.between(
                self.min_word_length * n_words, self.max_word_length * n_words
            ),
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """For every row: ``doc_id``, its measures, its ``failed_rules``, its host's verdict and whether it is ``kept``.

    ``host`` names the column with the site or source. A null or empty text has no words and is too short. A row
    without a host is judged by the rules alone. Repeated rows each count towards their host and get the same
    verdict, a null id is handed on, texts of any length are measured whole, and an empty table gives no rows.
    """
    return (
        _compute_quality_decisions(docs, rules, host)
        .select("key.doc_id", "*")
        .drop("key")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all their columns."""
    rejected = (
        _compute_quality_decisions(docs, rules, host)
        .filter(~col("kept"))
        .select(struct("key", "host").alias("rejected"))
    )
    is_rejected = struct("key", col("row")[host].alias("host")) == col("rejected")
    return (
        to_keyed_rows(docs)
        .join(hint_shuffle_hash(rejected), is_rejected, "anti")
        .select("row.*")
    )


def compute_text_metrics(docs: DataFrame, window_words: int, host: str) -> DataFrame:
    """The counts that the rules look at, beside each row's ``key`` and ``host``."""
    text = text_or_empty()
    parts = select_without_inlining(
        docs,
        key=row_key(),
        host=col(host),
        words=words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
        n_capitals=regexp_count(text, lit(r"\p{Lu}")),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_ngrams(col("words"), window_words),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
        "n_stutters": size(
            F.filter("words", lambda word, at: word == get("words", at - 1))
        ),
    }
    return parts.select(
        "key",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def evaluate_hosts(judged: DataFrame, max_failure_rate: float) -> DataFrame:
    """Each ``host`` with its shrunk failure rate. It is rejected if that is two deviations above the limit."""
    counts = F.count("*").cast("double").alias("n"), count_if(
        size("failed_rules") > 0
    ).cast("double").alias("k")
    hosts = materialize(judged.filter(isnotnull("host")).groupBy("host").agg(*counts))
    alpha, beta = fit_beta_prior(hosts)
    weight = col("n") + alpha + beta
    rate = (col("k") + alpha) / weight
    deviation = sqrt(rate * (1 - rate) / (weight + 1))
    rejected = rate - 2 * deviation > max_failure_rate
    return hosts.select(
        "host", rate.alias("host_failure_rate"), rejected.alias("host_rejected")
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta for hosts with ``k`` failures in ``n`` documents, by the moments of the beta-binomial law.

    The less the hosts differ beyond chance, the stronger the prior. It counts for at least two documents and at most
    for as many as it was fitted to.
    """
    n, k = col("n"), col("k")
    n_hosts, total, failed, squares, sizes = hosts.agg(
        F.count("*"), F.sum(n), F.sum(k), F.sum(k * k / n), F.sum(n * n)
    ).first()
    if n_hosts < 2 or total == n_hosts or failed in (0, total):
        return 1.0, 1.0
    mean = failed / total
    beyond_chance = (squares - mean * failed) / (mean * (1 - mean)) - (n_hosts - 1)
    correlation = beyond_chance / (total - sizes / total - (n_hosts - 1))
    strength = min(max(1 / correlation - 1, 2.0), total) if correlation > 0 else total
    return mean * strength, (1 - mean) * strength


def _compute_quality_decisions(
    docs: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    failed = array_compact(
        array(*(when(broken, name) for name, broken in rules.failures().items()))
    )
    judged = materialize(
        compute_text_metrics(docs, rules.window_words, host)
    ).withColumn("failed_rules", failed)
    joined = judged.join(
        evaluate_hosts(judged, rules.max_host_failure_rate), "host", "left"
    )
    kept = (size("failed_rules") == 0) & ~col("host_rejected")
    return joined.fillna({"host_rejected": False}).withColumn("kept", kept)


def _count_words_in_repeated_ngrams(tokens: Column, width: int) -> Column:
    """How many words lie in a window that occurs twice in the text. Windows are compared by a 64-bit hash."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(ranked, at - 1)["hash"], get(ranked, at + 1)["hash"]
            )

        return sort_array(F.filter(ranked, has_twin)["start"])

    def covered(starts: Column) -> Column:
        steps = transform(
            starts, lambda start, at: least(get(starts, at + 1) - start, lit(width))
        )
        return aggregate(steps, lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        ranked = sort_array(
            transform(
                hashes, lambda value, at: struct(value.alias("hash"), at.alias("start"))
            )
        )
        has_repeats = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_repeats, bind_once(bind_once(ranked, repeated_starts), covered)
        ).otherwise(0)

    starts = sequence(lit(0), size(tokens) - width)
    hashes = transform(
        starts,
        lambda start: xxhash64(*(tokens[start + offset] for offset in range(width))),
    )
    return when(size(tokens) > width, bind_once(hashes, count)).otherwise(0)
