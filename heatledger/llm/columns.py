"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build the key for joining results back to documents, from the id and a hash of the text.

    The key is never null, distinguishes different texts with the same id, and sorts by id with nulls last.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` with its columns nested in ``row``, avoiding name clashes with working columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Cast the key to its stored type first so that a join on it reuses this shuffle."""
    return df.withColumn(
        "key", col("key").cast(df.schema["key"].dataType.simpleString())
    ).dropDuplicates(["key"])


def hint_shuffle_hash(metadata_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for document metadata that will be joined to the document text.

    The metadata grows with the corpus, so it is never broadcast. Hashing each partition avoids sorting the text side.
    """
    return metadata_df.hint("shuffle_hash")


def select_without_inlining(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Select columns so that each expression is evaluated only once per row.

    Catalyst would inline a plain projection into later filters, and codegen would repeat it for each exploded element.
    """
    return input_df.select(
        inline(array(struct(*(value.alias(name) for name, value in columns.items()))))
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that uses it repeatedly, such as a higher-order function's lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniform number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
