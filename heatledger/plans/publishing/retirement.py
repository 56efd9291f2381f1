"""Archival of rows that belong only to deleted plants, without affecting protocols that can still be requested."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, isnotnull, lit, struct

from heatledger.functions.common import checksum
from heatledger.operators.joins import as_skew_join_lookup
from heatledger.sources.files import StoragePath
from heatledger.sources.scratch import new_scratch_path
from heatledger.sources.tables import Tables

# Tables to split, each mapped to the column reported as row_id in the list of archived rows.
SPLIT_TABLES = {
    "plant": "id",
    "equipment": "id",
    "inspection": "id",
    "inspection_step": "id",
    "equipment_defect": "id",
    "inspection_image": "id",
    "inspection_image_link": "inspection_step_id",
}


class ArchiveError(RuntimeError):
    """Raised when the archived and retained rows do not reconcile with the source. Nothing is published."""


def deleted_plant_archive(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Split seven tables into archived rows of retired plants and retained rows, and list the archived rows.

    A plant name is retired if every plant with that name is explicitly marked deleted. Archiving cascades to its
    equipment, inspections, steps and image links. An image or defect record is archived only if no retained row
    references it; null and dangling references archive nothing. The ``archive`` and ``kept`` folders are published
    together in the new ``output`` folder once their row counts and checksums reconcile with the source.
    The source is not modified.
    """
    output = (output or new_scratch_path(spark, "retired-plants")).rstrip("/")
    if StoragePath(spark, output).exists():
        raise FileExistsError(output)
    staging_dir = StoragePath(spark, f"{output}-draft-{uuid4().hex}")
    cleanup_staging_dir = staging_dir.create_temporary_folder()
    try:
        splitter = _ArchiveSplitter(Tables(spark, source), staging_dir.path)
        splitter.write_all()
        splitter.check()
        StoragePath(spark, f"{staging_dir.path}/result").move_to(output)
    finally:
        cleanup_staging_dir()

    archive = Tables(spark, f"{output}/archive")
    ids_per_table = [
        archive[name].select(lit(name), column) for name, column in SPLIT_TABLES.items()
    ]
    archived_ids = reduce(DataFrame.union, ids_per_table).toDF("table_name", "row_id")
    return archived_ids.groupBy(*archived_ids.columns).agg(
        count("*").alias("row_count")
    )


class _ArchiveSplitter:
    """Splits each table into archived and retained rows in one pass, using keys from the tables already written."""

    def __init__(self, source: Tables, staging_dir: str):
        self.source, self.draft = source, staging_dir
        self.archive, self.kept = (
            Tables(source.spark, f"{staging_dir}/result/{split}")
            for split in ("archive", "kept")
        )

    def write_all(self) -> None:
        archive, retained = self.archive, self.kept
        names = (
            self.source["plant"]
            .groupBy("name")
            .agg(bool_and(col("is_deleted").eqNullSafe(True)).alias("gone"))
        )
        self._write("plant", "name", names.filter("gone").select("name"))
        self._write(
            "equipment", "plant_name", archive["plant"].select("name").distinct()
        )
        self._write("inspection", "equipment_id", archive["equipment"].select("id"))
        self._write(
            "inspection_step", "inspection_id", archive["inspection"].select("id")
        )
        self._write(
            "inspection_image_link",
            "inspection_step_id",
            archive["inspection_step"].select("id"),
        )

        archived_image_refs, retained_image_refs = (
            split["inspection_image_link"].select("image_id").distinct()
            for split in (archive, retained)
        )
        self._write(
            "inspection_image",
            "id",
            archived_image_refs.join(retained_image_refs, "image_id", "left_anti"),
        )
        retired_equipment = archive["equipment"].select(col("id").alias("equipment_id"))
        candidate_defects = (
            self.source["equipment_defect"]
            .join(retired_equipment, "equipment_id")
            .select("id")
        )
        retained_defect_refs = (
            retained["inspection_step"].select(col("defect_id").alias("id")).distinct()
        )
        self._write(
            "equipment_defect",
            "id",
            candidate_defects.join(retained_defect_refs, "id", "left_anti"),
        )

    def check(self) -> None:
        def compute_fingerprint(name: str, df: DataFrame) -> DataFrame:
            return df.select(
                lit(name).alias("name"),
                struct(count("*"), checksum(*df.columns)).alias("sums"),
            )

        datasets = [(name, self.source[name]) for name in SPLIT_TABLES]
        datasets += [
            (name, self.archive[name].union(self.kept[name])) for name in SPLIT_TABLES
        ]
        fingerprints = reduce(
            DataFrame.union, [compute_fingerprint(*dataset) for dataset in datasets]
        ).collect()
        if mismatched_tables := sorted(
            {row.name for row in fingerprints if fingerprints.count(row) == 1}
        ):
            raise ArchiveError(
                f"the archived and kept rows of {', '.join(mismatched_tables)} do not add up"
            )

    def _write(self, name: str, join_key: str, archive_keys: DataFrame) -> None:
        """Archive the rows whose ``join_key`` is in ``archive_keys``, which must be distinct, and retain the rest."""
        spark = self.source.spark
        staging_path = f"{self.draft}/staged/{name}"
        flagged = self.source[name].join(
            as_skew_join_lookup(archive_keys.toDF("_leaves")),
            col(join_key) == col("_leaves"),
            "left",
        )
        flagged.withColumn("_leaves", isnotnull("_leaves")).write.partitionBy(
            "_leaves"
        ).parquet(staging_path)
        for split, partition_value in ((self.archive, "true"), (self.kept, "false")):
            partition_dir = StoragePath(
                spark, f"{staging_path}/_leaves={partition_value}"
            )
            if not partition_dir.exists():
                partition_dir.create_folder()
            partition_dir.move_to(split.path(name))
