"""The inspection tables and their declared schemas.

The jobs assume only that a table's ``id`` (or ``path``) is unique and non-null, ``synced_at`` is
non-null, and request rows with the same ``report_id`` are duplicates. All other columns are nullable, and
any foreign key may reference a missing row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "plant": "id bigint, name string, is_deleted boolean",
    "equipment": """
        id bigint, name string, plant_name string, facility_name string, equipment_path string,
        equipment_type_name string, is_container boolean, total_point_count bigint,
        total_sticker_count bigint""",
    "inspector": "id bigint, full_name string",
    "inspection": """
        id bigint, equipment_id bigint, inspector_id bigint, started_at timestamp_ntz,
        synced_at timestamp_ntz""",
    "inspection_step": """
        id bigint, inspection_id bigint, defect_id bigint, defect_type_id bigint, sticker_type_id bigint,
        unit_name string, is_sticker_present boolean, is_test_ready boolean, is_attention_required boolean,
        t_sticker string, t_environment double, t_similar_unit double, t_observed double,
        measured_current double, nominal_current double, synced_at timestamp_ntz""",
    "equipment_defect": "id bigint, equipment_id bigint",
    "defect_type": "id bigint, name string, short_name string, t_max double, t_excess double",
    "sticker_type": "id bigint, name string",
    "inspection_image": "id bigint, image_type string, original_file_name string",
    "inspection_image_link": "inspection_step_id bigint, image_id bigint, synced_at timestamp_ntz",
    "report_request": """
        report_id bigint, requested_at timestamp_ntz, plant_name string, period_start string,
        period_end string, protocol_number string, include_developing string, debug string,
        thermal_device_type string, thermal_device_serial string, thermal_device_certificate string,
        thermal_device_certificate_valid_until string""",
    "report_file": "path string, content binary",
}


def column_types(name: str) -> dict[str, str]:
    """Return a mapping of a table's column names to Spark types, in schema order."""
    return dict(column.split() for column in SCHEMAS[name].split(","))


@dataclass(frozen=True)
class Tables:
    """A catalog of the tables in one directory, each a Parquet file or directory named ``<table>.parquet``.

    A table's files are listed once, on first access, so all stages of a job see the same snapshot.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        """Return a table's path. Raises ``ValueError`` if the name is not in ``SCHEMAS``."""
        if name not in SCHEMAS:
            raise ValueError(
                f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}"
            )
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        if name not in self._opened:
            path = self.path(name)
            self._opened[name] = (
                self.spark.read.schema(SCHEMAS[name])
                .parquet(path)
                .selectExpr(*column_types(name))
            )
        return self._opened[name]

    def substitute(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, e.g. by a stream or the rows of a single load."""
        return replace(self, substitutes={**self.substitutes, **overrides})
