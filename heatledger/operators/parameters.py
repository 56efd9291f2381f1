"""Parse and validate report parameters, for a table of forms or for a single run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from heatledger.functions.common import first_match
from heatledger.functions.typed_text import VALUE_TYPES
from heatledger.operators.joins import as_skew_join_lookup


@dataclass(frozen=True)
class Parameter:
    """A report parameter definition.

    ``default`` and the ``enum`` values are raw strings, as a user would enter them. ``enum_query`` is the file
    name of a query that returns the allowed values.
    """

    name: str
    type: str
    required: bool = False
    default: str | None = None
    enum: Sequence[str] | None = None
    enum_query: str | None = None
    description: str | None = None

    @property
    def spark_type(self) -> str:
        return VALUE_TYPES[self.type].spark_type

    def parse(self, text: Column) -> Column:
        return VALUE_TYPES[self.type].parse(text)

    def or_default(self, text: Column) -> Column:
        return when(text != "", text).otherwise(self.default)

    def assess(
        self, text: Column, in_choices: Column | bool = True
    ) -> tuple[Column, Column]:
        """Return the parsed value (null if invalid) and the validation error (null if valid)."""
        value = self.parse(text)
        is_allowed = lit(in_choices)
        if self.enum is not None:
            is_allowed &= value.isin(
                [self.parse(lit(entry)) for entry in self.enum]
            ).eqNullSafe(True)
        error_cases = [
            (text.isNull(), f"{self.name}:missing" if self.required else None),
            (value.isNull(), f"{self.name}:bad_type"),
            (~is_allowed, f"{self.name}:not_allowed"),
        ]
        return when(is_allowed, value).alias(self.name), first_match(error_cases)

    def values_of(self, choices: DataFrame) -> DataFrame:
        """Select the first column of ``choices`` as ``value``, cast to this parameter's type."""
        return choices.select(choices[0].try_cast(self.spark_type).alias("value"))

    def is_among(self, value: object, choices: DataFrame) -> bool:
        """Return whether ``choices`` contains the parsed value."""
        return (
            not self.values_of(choices)
            .filter(col("value") == lit(str(value)).cast(self.spark_type))
            .isEmpty()
        )


class ParameterError(ValueError):
    """The parameters of a run were refused. ``problems`` has entries like ``period_end:bad_type``."""

    def __init__(self, problems: Sequence[str]):
        super().__init__(f"bad report parameters: {', '.join(problems)}")
        self.problems = list(problems)


def validate_forms(
    forms: DataFrame,
    parameters: Sequence[Parameter],
    choices: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate forms that have one string column per parameter. Nulls and empty strings are treated as missing.

    Adds ``typed``, a struct of the parsed values with defaults applied and invalid values set to null;
    ``problems``, the sorted validation errors; and ``accepted``. For parameters restricted by a query, ``choices``
    maps the parameter name to the query result, whose first column holds the allowed values.
    """
    input_cols = forms.columns
    results = []
    for parameter in parameters:
        text = parameter.or_default(col(parameter.name))
        in_choices = lit(True)
        if choices and parameter.name in choices:
            choice_col = f"_choice_{parameter.name}"
            allowed_values = (
                parameter.values_of(choices[parameter.name]).toDF(choice_col).distinct()
            )
            forms = forms.join(
                as_skew_join_lookup(allowed_values),
                parameter.parse(text) == col(choice_col),
                "left",
            )
            in_choices = isnotnull(choice_col)
        results.append(parameter.assess(text, in_choices))
    return forms.select(*input_cols, *_validation_columns(results))


def validate_values(
    spark: SparkSession,
    raw_values: Mapping[str, str | None],
    parameters: Sequence[Parameter],
) -> dict:
    """Validate one set of values by the same rules as ``validate_forms`` and return the parsed values.

    Raises ``ParameterError`` if validation fails. Values for undeclared parameters are ignored.
    """
    if not parameters:
        return {}
    results = [
        param.assess(param.or_default(lit(raw_values.get(param.name)).cast("string")))
        for param in parameters
    ]
    validated = spark.sql("VALUES (1)").select(*_validation_columns(results)).first()
    if validated.problems:
        raise ParameterError(validated.problems)
    return validated.typed.asDict()


def _validation_columns(results: Sequence[tuple[Column, Column]]) -> list[Column]:
    values, errors = zip(*results)
    return [
        struct(*values).alias("typed"),
        sort_array(array_compact(array(*errors))).alias("problems"),
        coalesce(*errors).isNull().alias("accepted"),
    ]
