"""Range join between timestamped plant records and report periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_date,
)

from heatledger.functions.times import PeriodRule, truncate_to_day
from heatledger.operators.joins import never_broadcast

# Date bins wrap around after roughly five years. This caps the number of bins a period explodes into,
# while still spreading a high-volume plant across all bins to reduce skew.
BIN_DAYS = 16
BIN_COUNT = 128


def _date_bin(day: Column) -> Column:
    return floor(unix_date(day) / BIN_DAYS)


def join_periods(
    df: DataFrame,
    periods: DataFrame,
    rule: PeriodRule,
    how: str = "inner",
    *,
    is_selective: bool = False
) -> DataFrame:
    """Join each row to the periods that match its ``plant_name`` and contain its ``started_at``.

    ``periods`` must have ``plant_name``, ``period_start`` and ``period_end``; other columns are passed through.
    Joining on the plant alone would compare each row with every period of that plant. Adding the date bin
    to the join key limits the comparison to nearby periods.

    Spark's size estimate for ``periods`` ignores the explode into bins, so broadcasting is allowed only when
    ``is_selective`` indicates that there are few periods.
    """
    start = col("period_start")
    end = col("period_end")
    first_bin = _date_bin(start)
    extra_bins = least(
        greatest(_date_bin(rule.closing_day(end)) - first_bin, lit(0)),
        lit(BIN_COUNT - 1),
    )
    binned = periods.withColumnRenamed("plant_name", "_plant").withColumn(
        "_bin", explode(sequence(first_bin, first_bin + extra_bins))
    )
    join_condition = (
        (col("plant_name") == col("_plant"))
        & (pmod(_date_bin(truncate_to_day()), BIN_COUNT) == pmod("_bin", BIN_COUNT))
        & rule.covers(col("started_at"), start, end)
    )
    return df.join(
        binned if is_selective else never_broadcast(binned), join_condition, how
    ).drop("_plant", "_bin")
