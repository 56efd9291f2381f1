"""Tests for validating and running report folders. The malformed and malicious files are synthetic test data."""

import base64
import json
import re
from datetime import date, datetime
from itertools import product

import pyarrow.parquet as pq
import pytest
import yaml
from heatledger.sources.report_metadata import parse_metadata
from heatledger.standing import PLANT_NAME, report_package_run
from tests.support import assert_same_rows, database, write_tables

PLACEHOLDER_CASES = {
    "a = :one AND b::text = :one || :_Two2": [":one", ":one", ":_Two2"],
    "(:schema || '.')::regclass, x:::y": [":schema", ":y"],
    "-- isn't :a\n:b /* :c \n $1 */ $2": [":b", "$2"],
    "'it''s :a', \"odd :b\", '--' || :c, '/*' || :d": [":c", ":d"],
    "/* outer /* :a */ :b */ :c": [":c"],
    "/* " * 5000 + "*/ " * 4999 + ":ghost */ :a, `a:b`": [":a"],
    r"'ends in \' || :a || E'\' :b'": [":a"],
    "$$ :a $1 $$ || $tag$ $$ :b $tag$ || price$1 || :имя || :9": [],
    "'" + "long '' " * 20_000 + "' /*" + "*/ /* * / " * 20_000 + "*/ :a": [":a"],
}
VALID_METADATA = """
name: Sound
version: 1.10
parameters:
  - {name: plant, type: string, required: yes, enum_query: plants.sql}
  - name: least
    type: integer
    default: 010  # a remark
    enum: [10, 20]
  - {name: least, type: float}
  - {name: remark, type: string, default: ~}
  - {name: day, type: date, default: 2025-01-31}
  - {name: moment, type: datetime}
"""
FILES = {
    "sound/metadata.yaml": VALID_METADATA,
    "sound/index.html.j2": "",
    "sound/plants.sql": 'WITH p AS (SELECT "name" FROM plant WHERE id < :least) SELECT * FROM p ORDER BY 1 DESC;\n',
    "sound/echo.sql": r"""SELECT :remark AS remark, :least + :least AS twice, :day AS day, :moment AS moment,
        :least::text AS spelled, 'it''s \d {x} ${y}' AS quoted -- :unused""",
    "bare/notes.SQL": "SELECT $1",
    "misnamed/Metadata.yaml": "name: Misnamed",
    "misnamed/q.sql": "SELECT :x, $1",
    "garbled/metadata.yaml": b"\xff\x00: [",
    "nested/metadata.yaml": "[" * 50_000,
    "listed/metadata.yaml": "- name: Listed",
    "sloppy/metadata.yaml": "name: ''\nparameters:\n  - {name: x, type: text}\n  - just a word",
    "sloppy/deeper/q.sql": "SELECT :x, :X",
    "untyped/metadata.yaml": "name: Untyped\nparameters: [{name: x}]",
    "positional/metadata.yaml": "name: Positional",
    "positional/q.sql": "SELECT * FROM plant WHERE id = $1",
    "dialect/metadata.yaml": "name: Dialect\nparameters: [{name: problems, type: date}, {name: Problems, type: date}]",
    "dialect/index.html.j2": "",
    "dialect/q.sql": r"""SELECT substring(p.name FROM '\w'), substring(name from '\d+'), CAST('2.5' AS numeric),
        CAST('2025-01-31' AS timestamp) + INTERVAL '1 day', $$it's$$, E'a\tb' FROM Field.Site p WHERE p."id" = 1""",
    "hostile/metadata.yaml": "name: Hostile",
    "hostile/q.sql": "DROP TABLE IF EXISTS plant",
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    files = [{"path": path, "content": content} for path, content in FILES.items()]
    plants = [{"id": 1, "name": "A"}, {"id": 2, "name": "B"}, {"id": 15, "name": "C"}]
    return write_tables(
        tmp_path_factory.mktemp("folders"), report_file=files, plant=plants
    )


@pytest.mark.parametrize(
    "padding", ["", "#" * 10_000, "deep: " + "[" * 900 + "]" * 900], ids=len
)
def test_metadata_parsing_is_independent_of_file_size(padding):
    metadata = parse_metadata(f"name:\t&n Report\ndescription: *n\n{padding}".encode())
    assert metadata == {
        "name": "Report",
        "version": "1.0",
        "description": "Report",
        "parameters": [],
    }


def test_report_package_run_matches_duckdb(spark, small):
    literals = {
        ":plant_name": f"'{PLANT_NAME}'",
        ":since": "DATE '2025-01-01'",
        ":synced_before": "TIMESTAMP '2026-07-01 12:00:00'",
        ":min_rise": "12.25",
        ":ready_only": "true",
        ":min_points": "10",
        ":picture_kind": "NULL",
    }
    expected = []
    with database(small) as connection:
        files_query = "SELECT path, decode(content) FROM report_file WHERE path ~ '^(site_activity|fleet_totals)/.*sql$'"
        for path, query in connection.sql(files_query).fetchall():
            for placeholder, literal in literals.items():
                query = query.replace(placeholder, literal)
            result = connection.sql(f"SELECT COLUMNS(*)::TEXT FROM ({query})")
            folder, query_name = path.removesuffix(".sql").split("/")
            for row in result.fetchall():
                expected += [
                    (folder, query_name, row[0], *cell)
                    for cell in zip(result.columns, row)
                ]
    assert len({cell[1] for cell in expected}) == 6
    assert_same_rows(report_package_run(spark, small).collect(), expected)
