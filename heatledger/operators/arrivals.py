"""Point-in-time views of the tables for incremental jobs."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from heatledger.functions.times import timestamp_ntz_literal
from heatledger.sources.tables import Tables

# The column that records when a row reached the central store, for each table that has one.
ARRIVAL_TIME_COLUMNS = {
    "inspection": "synced_at",
    "inspection_step": "synced_at",
    "inspection_image_link": "synced_at",
    "report_request": "requested_at",
}


def filter_arrived_before(tables: Tables, cutoff: datetime) -> Tables:
    """Keep the rows that arrived strictly before ``cutoff``. Tables with no arrival time column are not filtered."""
    filtered = {
        name: tables[name].filter(col(column) < timestamp_ntz_literal(cutoff))
        for name, column in ARRIVAL_TIME_COLUMNS.items()
    }
    return tables.substitute(**filtered)


def get_high_watermark(
    tables: Tables, table_names: Iterable[str] = ARRIVAL_TIME_COLUMNS
) -> datetime:
    """Return the exclusive upper bound of the arrival times in the given tables."""
    arrival_times = reduce(
        DataFrame.union,
        [tables[name].select(ARRIVAL_TIME_COLUMNS[name]) for name in table_names],
    )
    latest = arrival_times.agg(F.max(arrival_times[0])).first()[0]
    return latest + timedelta(microseconds=1) if latest else datetime.min
