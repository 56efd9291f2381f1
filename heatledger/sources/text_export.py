"""Load CSV exports of an inspection table into typed Parquet tables.

Exports are UTF-8 with a header row and RFC 4180 quoting. An empty field is null, and ``""`` is an empty
string. Fields may contain line breaks, so files are not splittable: large exports should use multiple files.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, map_filter, map_from_arrays, size, when

from heatledger.functions.typed_text import VALUE_TYPES
from heatledger.sources.scratch import write_by_outcome
from heatledger.sources.tables import column_types

# Spark CSV options that round-trip this dialect without altering any strings.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Corrupt-record column and ``failed_values`` key for records with the wrong number of fields.
RAW_RECORD_COLUMN = "_record"

_BY_SPARK_TYPE = {
    value_type.spark_type: value_type for value_type in VALUE_TYPES.values()
}


def load_export(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    table_name: str = "inspection_step",
    crlf: bool = False,
) -> DataFrame:
    """Load a directory of CSV files as a typed table, quarantining records that do not match its schema.

    A single pass writes each record to ``outcome=loaded`` or ``outcome=quarantined`` under ``output``, and the
    result includes both partitions. Quarantined records keep their valid values; ``failed_values`` maps each invalid
    column to its raw string. Set ``crlf`` for files with CRLF line endings.
    """
    columns = column_types(table_name)
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        source,
        schema=", ".join(f"{name} string" for name in [*columns, RAW_RECORD_COLUMN]),
        multiLine=True,
        lineSep="\r\n" if crlf else "\n",
        enforceSchema=False,
        columnNameOfCorruptRecord=RAW_RECORD_COLUMN,
        # Spark reads even quoted strings matching the null marker as null, so use a marker that never occurs.
        nullValue=uuid4().hex,
    )
    parsed_cols = {
        name: _BY_SPARK_TYPE[spark_type].parse(F.col(name))
        for name, spark_type in columns.items()
    }
    parse_failures = {
        name: when(col.isNull(), F.col(name)) for name, col in parsed_cols.items()
    }
    failed_values = _non_null_entries(
        {**parse_failures, RAW_RECORD_COLUMN: F.col(RAW_RECORD_COLUMN)}
    )
    df = raw_df.select(
        *[col.alias(name) for name, col in parsed_cols.items()],
        failed_values.alias("failed_values"),
    )
    df = df.withColumn(
        "outcome", when(size("failed_values") > 0, "quarantined").otherwise("loaded")
    )
    return write_by_outcome(df, output)


def _non_null_entries(values: dict[str, Column]) -> Column:
    entries = map_from_arrays(lit(list(values)), array(*values.values()))
    return map_filter(entries, lambda _, value: value.isNotNull())
