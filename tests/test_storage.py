"""Tests for the store, the shared scratch directory, and the jobs that persist results."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from heatledger import crosscheck
from heatledger.operators import protocol
from heatledger.operators.requests import get_accepted_requests
from heatledger.plans.publishing import results
from heatledger.plans.publishing.graded_store import refresh_findings
from heatledger.plans.publishing.register import REGISTER, register_reports
from heatledger.sources import store as store_module
from heatledger.sources.files import StoragePath
from heatledger.sources.report_rows import fetch_report
from heatledger.sources.scratch import materialize, get_scratch_root
from heatledger.sources.store import Store, StoredTable
from heatledger.sources.tables import Tables
from tests.support import assert_matches_sql, create_df, collect_records

PRICES = StoredTable("prices", "item string, price bigint", key=("item",))


def upsert_prices(store, *rows):
    with store.load() as load:
        load.write(PRICES, create_df(store.spark, rows, PRICES.schema))


def prices(store):
    return sorted(
        (row["item"] or "", row["price"]) for row in collect_records(store.read(PRICES))
    )


def get_file_mtimes(directory: Path):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_loads_upsert_by_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AT_PARTS", 2)
    store = Store(spark, str(tmp_path))
    assert prices(store) == []
    upsert_prices(store, ("a", 1), ("b", 1), (None, 1))
    upsert_prices(store, ("b", 2), (None, 2))
    assert prices(store) == [("", 2), ("a", 1), ("b", 2)]
    upsert_prices(store, ("c", 3), ("b", 3))
    assert len(store.last_load().parts["prices"]) == 1
    upsert_prices(store, ("a", 4))
    assert prices(store) == [("", 2), ("a", 4), ("b", 3), ("c", 3)]


def test_compaction_skips_large_old_part_and_preserves_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AT_PARTS", 2)
    store = Store(spark, str(tmp_path))
    items_table = StoredTable(
        "items", "id bigint, gone boolean", ("id",), tombstone="gone"
    )
    for row_count, is_deleted in ((50_000, False), (1, True), (2, True)):
        with store.load() as load:
            load.write(
                items_table, spark.range(row_count).withColumn("gone", lit(is_deleted))
            )
    assert [part.split("/")[0] for part in store.last_load().parts["items"]] == [
        "load_no=0",
        "load_no=2",
    ]
    assert store.read(items_table).agg(F.min("id"), count("*")).first() == (2, 49_998)


def test_report_store_rejects_mixed_editions(spark, odd, tmp_path):
    results.publish_reports(
        spark, odd, output=str(tmp_path), edition=protocol.Edition.DOCX, stop_after=1
    )
    with pytest.raises(ValueError, match="docx edition"):
        results.publish_reports(spark, odd, output=str(tmp_path))
    results.publish_reports(
        spark, odd, output=str(tmp_path), edition=protocol.Edition.DOCX
    )
    columns = (
        "report_id, step_id, row_no, defect_type_short_name, is_attention_required"
    )
    stored_df = (
        Store(spark, str(tmp_path)).read(results.DOCX_DATA).select(columns.split(", "))
    )
    assert_matches_sql(
        stored_df,
        f"SELECT {columns} FROM ({crosscheck.build_sql_statement('batch_protocols_docx')})",
        odd,
    )


def test_compaction_preserves_appended_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AT_PARTS", 2)
    store = Store(spark, str(tmp_path))
    log_table = StoredTable("log", "id bigint")
    for _ in range(4):
        with store.load() as load:
            assert load.write(log_table, spark.range(2, numPartitions=1)).count() == 2
    assert (
        sorted(row["id"] for row in collect_records(store.read(log_table)))
        == [0] * 4 + [1] * 4
    )


def test_latest_load_is_found_for_any_load_count(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for load_no in range(20):
        assert store.last_load().load_no == load_no - 1
        with store.load():
            pass


def test_load_drops_only_its_own_intermediate_tables(spark, tmp_path):
    def exists(df):
        return StoragePath(spark, df.inputFiles()[0]).exists()

    pre_load_df = materialize(spark.range(1))
    with Store(spark, str(tmp_path)).load():
        in_load_df = materialize(spark.range(1))
        assert exists(in_load_df)
    assert exists(pre_load_df) and not exists(in_load_df)


def test_failed_load_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    upsert_prices(store, ("a", 1))
    with pytest.raises(KeyboardInterrupt), store.load() as load:
        load.write(PRICES, create_df(spark, [("a", 2)], PRICES.schema))
        raise KeyboardInterrupt
    assert prices(store) == [("a", 1)]
    upsert_prices(store, ("b", 3))
    assert prices(store) == [("a", 1), ("b", 3)]


def test_only_first_commit_succeeds_with_concurrent_writers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileExistsError), store.load() as slower_load:
        slower_load.write(PRICES, create_df(spark, [("a", 1)], PRICES.schema))
        upsert_prices(store, ("a", 2))
    assert prices(store) == [("a", 2)]


def test_intermediate_tables_are_written_under_scratch_root(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_publishing_resumes_after_mid_batch_interruption(
    spark, odd, tmp_path, monkeypatch
):
    output = str(tmp_path)
    store = Store(spark, str(tmp_path))
    first_run_rows = collect_records(
        results.publish_reports(spark, odd, output=output, stop_after=1).orderBy(
            "report_id"
        )
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(protocol, "summary_rows", raise_interrupt)
        results.publish_reports(spark, odd, output=output)
    assert list(
        tmp_path.glob("data/load_no=1/*/*/*.parquet")
    ), "the stop left half a wave behind"
    assert store.read(results.DATA).count() == sum(
        row["data_rows"] for row in first_run_rows
    )

    final_df = results.publish_reports(spark, odd, output=output)
    assert_matches_sql(
        final_df.drop("finished_in_run"),
        crosscheck.build_sql_statement("published_report_counts"),
        odd,
    )
    assert (
        collect_records(
            final_df.filter(col("finished_in_run") == 1).orderBy("report_id")
        )
        == first_run_rows
    )
    assert {row["finished_in_run"] for row in collect_records(final_df)} == {1, 2}
    assert store.read(results.REJECTED_REQUESTS).count() + final_df.count() == 70

    largest_report = max(collect_records(final_df), key=lambda row: row["summary_rows"])
    summary_df = fetch_report(store.read(results.SUMMARY), largest_report["report_id"])
    assert [row["row_no"] for row in collect_records(summary_df)] == list(
        range(1, largest_report["summary_rows"] + 1)
    )

    mtimes_before = get_file_mtimes(tmp_path)
    results.publish_reports(spark, odd, output=output)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_register_upsert_is_idempotent_and_independent_of_batching(
    spark, odd, tmp_path
):
    store = Store(spark, str(tmp_path))
    reports_df = materialize(get_accepted_requests(Tables(spark, odd)))
    for predicate in (
        "report_id > 40",
        "report_id BETWEEN 20 AND 50",
        "report_id < 30",
    ):
        register_reports(store, reports_df.filter(predicate))
    assert_matches_sql(
        store.read(REGISTER),
        crosscheck.build_sql_statement("protocol_register_upsert"),
        odd,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    register_reports(store, reports_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_refreshes_match_full_build(spark, odd, tmp_path):
    for until in (
        datetime(2024, 4, 4),
        datetime(2025, 4, 1),
        datetime(2025, 4, 1),
        datetime(2024, 1, 1),
        None,
    ):
        findings_df = refresh_findings(spark, odd, output=str(tmp_path), until=until)
    full_build_sql = f"SELECT * EXCLUDE (change_kind) FROM ({crosscheck.build_sql_statement('graded_store_refresh')})"
    assert_matches_sql(
        findings_df.drop("inserted_in", "changed_in"), full_build_sql, odd
    )
    mtimes_before = get_file_mtimes(tmp_path)
    refresh_findings(spark, odd, output=str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
