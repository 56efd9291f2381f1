"""Helpers for building small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names of the operators' intermediate columns, used to test for name collisions.
CLASHING_NAMES = """
    key row words hash start end value kind form host cell lot weight rank size group node block bucket spans cut
    position stratum digest kept probability layout
""".split()


def random_text(seed: object, n_words: int) -> str:
    """Generate random words from a vocabulary large enough that different seeds share no passage."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def numbered(
    texts: Iterable[str | None], first_id: int = 0, **columns: object
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows with nulls in every column; empty, blank, unusual and long texts; and a duplicate row and ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ÀB ç 😀 x \x00 İ",
        "x" * 50_000,
        random_text("long", 40_000),
    ]
    duplicate_row = {
        "doc_id": 9100,
        "text": random_text("repeated", 60),
        "lang": "aa",
        "source": "odd",
    }
    return [
        *numbered(texts, 9000, lang="aa", source="odd"),
        duplicate_row,
        duplicate_row,
        {
            "doc_id": 9100,
            "text": random_text("same id", 60),
            "lang": "aa",
            "source": "odd",
        },
        {
            "doc_id": None,
            "text": random_text("no id", 60),
            "lang": "aa",
            "source": "odd",
        },
        {
            "doc_id": 9200,
            "text": random_text("no labels", 60),
            "lang": None,
            "source": None,
        },
        {"doc_id": None, "text": None, "lang": None, "source": None},
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def documents(
    spark: SparkSession, rows: list[dict], n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns that may collide with an operator's intermediate columns."""
    return with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)).repartition(
            n_partitions
        )
    )


def write_corpus(
    folder: Path, rows: list[dict], benchmark: Iterable[tuple] = ()
) -> str:
    """Write ``documents`` (two files, with clashing columns) and ``benchmark`` as Parquet and return the folder."""
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(2):
        table = pa.Table.from_pylist(rows[part::2], DOCUMENTS_SCHEMA)
        for name in CLASHING_NAMES:
            table = table.append_column(
                name, pa.array([name] * len(table), pa.string())
            )
        pq.write_table(table, folder / "documents.parquet" / f"{part}.parquet")
    items = [dict(zip(BENCHMARK_SCHEMA.names, item)) for item in benchmark]
    pq.write_table(
        pa.Table.from_pylist(items, BENCHMARK_SCHEMA), folder / "benchmark.parquet"
    )
    return str(folder)


def read_generated_rows(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
