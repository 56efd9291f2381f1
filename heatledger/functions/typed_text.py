"""Strict parsing of strings into typed values. Invalid input yields null instead of raising an error."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, replace, when

from heatledger.functions.common import lookup_value

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
_NUMBER_PATTERN = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)|NaN"


class ValueType(NamedTuple):
    """A Spark type and a regex for its accepted formats. A plain cast would also accept ``2024-1`` as a date."""

    spark_type: str
    spelling: str | None

    def parse(self, text: Column) -> Column:
        if self.spelling is None:
            return text
        return when(
            text.rlike(rf"\A(?:{self.spelling})\z"), text.try_cast(self.spark_type)
        )


# Supported types for report parameters.
VALUE_TYPES = {
    "string": ValueType("string", None),
    "integer": ValueType("bigint", "[+-]?[0-9]+"),
    "float": ValueType("double", _NUMBER_PATTERN),
    "boolean": ValueType("boolean", "(?i)true|false"),
    "date": ValueType("date", _DATE_PATTERN),
    "datetime": ValueType("timestamp_ntz", f"{_DATE_PATTERN}([T ]{_TIME_PATTERN})?"),
}


def to_canonical_string(text: Column, type_name: Column) -> Column:
    """Format a value canonically for its per-row type: shortest plain notation for numbers, ISO for dates and times."""
    parsed = {name: value_type.parse(text) for name, value_type in VALUE_TYPES.items()}
    formatted = {name: value.cast("string") for name, value in parsed.items()}
    plain_decimal = call_function(
        "format_number", parsed["float"], lit("0." + "#" * 340)
    )
    formatted["float"] = when(
        F.abs(parsed["float"]) < float("inf"), plain_decimal
    ).otherwise(formatted["float"])
    formatted["datetime"] = replace(formatted["datetime"], lit(" "), lit("T"))
    return lookup_value(type_name, formatted)
