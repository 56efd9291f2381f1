"""Parser for a report folder's ``metadata.yaml``. This is the only module that requires PyYAML."""

import sys
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

try:
    import yaml
except ImportError:
    yaml = None

# Pickle the UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_VERSION = "1.0"
METADATA_SCHEMA = """
    name string, version string, description string,
    parameters array<struct<
        name: string, type: string, required: boolean, default: string, enum: array<string>, enum_query: string,
        description: string>>"""

# Plain scalars that YAML treats as null.
_YAML_NULL_LITERALS = ("", "~", "null", "Null", "NULL")


def parse_metadata(content: bytes) -> dict | None:
    """Parse the ``METADATA_SCHEMA`` fields, or return ``None`` if the content is not a single YAML mapping.

    Scalars are read as strings, so version 1.10 does not become 1.1, and no objects are constructed from tags.
    """
    _require_yaml()
    try:
        documents = _build_documents(yaml.parse(content, yaml.CSafeLoader))
    except (yaml.YAMLError, ValueError, KeyError):
        return None
    if len(documents) != 1 or not isinstance(fields := documents[0], dict):
        return None
    version = _as_string(fields.get("version"))
    return {
        "name": _as_string(fields.get("name")),
        "version": DEFAULT_VERSION if version is None else version,
        "description": _as_string(fields.get("description")),
        "parameters": [
            _parse_parameter(entry) for entry in _as_list(fields.get("parameters"))
        ],
    }


def parse_metadata_column(content: Column) -> Column:
    """Apply ``parse_metadata`` to a binary column using an Arrow UDF."""
    _require_yaml()
    schema = StructType.fromDDL(METADATA_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def parse(contents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_metadata(raw_yaml) for raw_yaml in contents.to_pylist()], arrow_type
        )

    return parse(content)


def _require_yaml() -> None:
    if yaml is None or not yaml.__with_libyaml__:
        raise ImportError(
            "reading report folders needs PyYAML with libyaml; install heatledger[folders]"
        )


def _build_documents(events: Iterable) -> list:
    """Build dicts, lists and strings from parser events. Avoids recursion, so any nesting depth is safe."""
    anchors, stack = {}, [(None, [])]
    for event in events:
        if isinstance(event, yaml.CollectionStartEvent):
            stack.append((event.anchor, []))
            continue
        if isinstance(event, yaml.CollectionEndEvent):
            anchor, value = stack.pop()
            if isinstance(event, yaml.MappingEndEvent):
                value = dict(zip(map(_as_string, value[::2]), value[1::2]))
        elif isinstance(event, yaml.ScalarEvent):
            anchor = event.anchor
            value = (
                None
                if event.implicit[0] and event.value in _YAML_NULL_LITERALS
                else event.value
            )
        elif isinstance(event, yaml.AliasEvent):
            anchor = event.anchor
            value = anchors[event.anchor]
        else:
            continue
        anchors[anchor] = value
        stack[-1][1].append(value)
    return stack[0][1]


def _parse_parameter(entry: object) -> dict:
    fields = entry if isinstance(entry, dict) else {}
    strings = {
        name: _as_string(fields.get(name))
        for name in ("name", "type", "default", "enum_query", "description")
    }
    required = (_as_string(fields.get("required")) or "").lower() in (
        "true",
        "yes",
        "on",
    )
    return {
        **strings,
        "required": required,
        "enum": [_as_string(entry) for entry in _as_list(fields.get("enum"))] or None,
    }


def _as_list(value: object) -> list:
    return value if isinstance(value, list) else []


def _as_string(value: object) -> str | None:
    return value if isinstance(value, str) else None
