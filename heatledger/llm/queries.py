"""Jobs that run the corpus operators with production settings on the tables in a directory.

The ``source`` directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``benchmark.parquet`` and ``pages.parquet``. Each job returns one row per input row, with counts and digests in place of
large values so that runs are cheap to compare. Holdout splits use the CRC-32 of the id; rows with a null id are also
held out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from heatledger.llm.columns import text_or_empty, words
from heatledger.llm.decontamination import find_contamination
from heatledger.llm.language_id import fit_language_parsers, identify_languages
from heatledger.llm.language_model import score_documents
from heatledger.llm.mixing import Margin, MixtureConfig, classify_topic, plan_mixture
from heatledger.llm.near_duplicates import find_near_duplicate_groups
from heatledger.llm.personal_data import SEED_REGEXES, find_personal_data
from heatledger.llm.quality import evaluate_quality
from heatledger.llm.sharding import assign_shards
from heatledger.llm.style_tree import extract_main_text
from heatledger.llm.substrings import remove_repeated_passages

N_SHARDS = 8


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def build_training_mixture() -> MixtureConfig:
    """Configure a 50% token sample that downweights large sources most, then large languages, then large topics."""
    margins = {
        "source": Margin("source", exponent=0.5),
        "lang": Margin("lang", exponent=0.7),
        "topic": Margin(classify_topic(), exponent=0.9),
    }
    return MixtureConfig(margins, token_share=0.5)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model trained on 90% of the documents."""
    return score_documents(
        read_table(spark, source, "documents"), held_out=_assign_fold(10) == 0
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, flagging the canonical document as ``kept``."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those matched by the seed regexes."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_seed_spans(kind: str) -> Column:
        return (
            size(F.filter(seed_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span.by_form)
    return find_personal_data(read_table(spark, source, "documents")).select(
        "doc_id",
        *map(count_seed_spans, SEED_REGEXES),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("long").alias("n_discovered"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and filter decision. ``base_failed`` flags short or repetitive texts."""
    return evaluate_quality(read_table(spark, source, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", lit(["too_short", "repeated_passages"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language after training on the labels of 75% of the documents."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", coalesce(_assign_fold(4) == 2, lit(True))
    )
    parsers = fit_language_parsers(docs.filter(~col("held_out")))
    return identify_languages(docs, parsers).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def mixture_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's calibrated probability in the training mixture and whether it is sampled."""
    plan = plan_mixture(
        read_table(spark, source, "documents"), build_training_mixture()
    )
    return plan.select("doc_id", "cell.*", "n_tokens", "probability", "kept")


def shard_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count and so cannot be added incrementally."""
    text_bytes = text_or_empty().cast("binary")
    return assign_shards(read_table(spark, source, "documents"), N_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    digest = sha2(concat_ws(" ", words(text_or_empty())), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
