"""Rules for grading the severity of a measurement.

Heating is proportional to the square of the current, so a temperature must be interpreted relative to the
load at measurement time. The load selects a thermal rule, the rule computes a margin (degrees above the
unit's limit), and the margin determines the grade. A heat-indicator sticker gives a second, independent grade.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    elt,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    when,
)

from heatledger.functions.common import first_match

# Severity grades, most severe first. A lower number is more severe.
CRITICAL, EMERGENCY, DEVELOPING = 1, 2, 3
GRADE_NAMES = ("CRITICAL", "EMERGENCY", "DEVELOPING")

# Load bands in ascending order. An unknown load falls into the last band.
LOAD_BANDS = ("LOW", "MEDIUM", "HIGH", "OVERLOAD")

# Grading constants. Load thresholds are fractions of the rated current; temperatures are in degrees Celsius.
MEDIUM_LOAD_THRESHOLD = 0.3
HIGH_LOAD_THRESHOLD = 0.6
RATED_LOAD = 1.0
ASSUMED_MEDIUM_LOAD_SQUARED = 0.36
LOW_LOAD_RISE_LIMIT = 10.0
HALF_LOAD_RISE_LIMIT = 30.0
CRITICAL_MARGIN = 30.0


class ThermalRule(NamedTuple):
    """A rule for grading a thermal camera reading. A threshold of ``None`` means that grade is never assigned."""

    name: str
    applies: Column
    margin: Column
    critical_above: float | None
    emergency_from: float | None

    def grade(self) -> Column:
        cases = []
        if self.critical_above is not None:
            cases.append((self.margin > self.critical_above, CRITICAL))
        if self.emergency_from is not None:
            cases.append((self.margin >= self.emergency_from, EMERGENCY))
        return first_match(cases).otherwise(DEVELOPING)


def load_factor() -> Column:
    """Return the ratio of measured to rated current. A zero in either means it was not recorded and yields null."""
    measured = col("measured_current")
    return when(measured != 0, try_divide(measured, "nominal_current"))


def build_load_metrics() -> dict[str, Column]:
    """Build columns for a step's load band and its temperature rise, as measured and scaled to reference loads."""
    load = col("load_factor")
    load_squared = F.pow(load, 2)
    rise = col("t_observed") - col("t_environment")
    rise_over_similar_unit = col("t_observed") - col("t_similar_unit")
    band_conditions = (
        load < MEDIUM_LOAD_THRESHOLD,
        load < HIGH_LOAD_THRESHOLD,
        load <= RATED_LOAD,
        lit(True),
    )
    return {
        "load_factor_range": first_match(zip(band_conditions, LOAD_BANDS)),
        "t_observed_excess": rise,
        "t_observed_excess_100": try_divide(rise, load_squared),
        "t_observed_excess_50": try_divide(rise_over_similar_unit, load_squared) / 4,
        "t_observed_excess_medium_fallback": rise / ASSUMED_MEDIUM_LOAD_SQUARED,
    }


def build_thermal_rules() -> list[ThermalRule]:
    """Build the rules from the load metrics and the allowed rise ``t_excess``. The first matching rule is used."""
    load = col("load_factor")
    allowed_rise = col("t_excess")
    rise = col("t_observed_excess")
    is_medium_load = load < HIGH_LOAD_THRESHOLD
    half_load_margin = col("t_observed_excess_50") - HALF_LOAD_RISE_LIMIT
    assumed_load_margin = col("t_observed_excess_medium_fallback") - allowed_rise
    rated_load_margin = col("t_observed_excess_100") - allowed_rise
    return [
        ThermalRule(
            "LOW", load < MEDIUM_LOAD_THRESHOLD, rise - LOW_LOAD_RISE_LIMIT, 0.0, None
        ),
        ThermalRule(
            "MEDIUM_SIMILAR",
            is_medium_load & isnotnull("t_similar_unit"),
            half_load_margin,
            None,
            0.0,
        ),
        ThermalRule("MEDIUM_FALLBACK", is_medium_load, assumed_load_margin, 0.0, None),
        ThermalRule(
            "HIGH", load <= RATED_LOAD, rated_load_margin, CRITICAL_MARGIN, 0.0
        ),
        ThermalRule(
            "OVERLOAD", load > RATED_LOAD, rise - allowed_rise, CRITICAL_MARGIN, 0.0
        ),
        ThermalRule(
            "UNKNOWN_LOAD", lit(True), rise - allowed_rise, CRITICAL_MARGIN, 0.0
        ),
    ]


def parse_sticker_reading(text: Column | str) -> Column:
    """Parse the first run of ASCII digits in a free-text reading such as ``>70`` or ``60-80``; null if none."""
    digits = regexp_extract(text, "[0-9]+", 0)
    return nullif(digits, lit("")).cast("double")


def excess(margin: Column) -> Column:
    """Return the margin if it is positive, otherwise 0."""
    return when(margin > 0, margin).otherwise(0.0)


def grade_name(grade: Column | str = "criticality_numeric") -> Column:
    """Map a grade number to its name, preserving nulls."""
    return elt(grade, *map(lit, GRADE_NAMES))


def grade_number(grade_name_col: str = "criticality") -> Column:
    """Map a grade name to its number."""
    return array_position(lit(list(GRADE_NAMES)), col(grade_name_col))


def has_grade(grade: int) -> Column:
    return col("criticality_numeric") == grade


def is_severe(grade_col: str = "criticality_numeric") -> Column:
    """Check whether the grade requires repair (critical or emergency)."""
    return col(grade_col) <= EMERGENCY


def is_reported_grade() -> Column:
    """Check whether the row's grade is included in its report, based on ``include_developing``."""
    return col("include_developing") | is_severe()
