"""Nested records addressed by dotted paths.

Paths are checked against the column's type before any row is read, so a
misspelt path fails at plan time instead of yielding nulls.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def field_type(dtype: T.DataType, path: str) -> T.DataType:
    """Type of the field at ``path`` inside a struct type; error if absent."""
    current = dtype
    for part in path.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            raise ValueError(f"path {path!r} is not in {dtype.simpleString()}")
        current = current[part].dataType
    return current


def column_type(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def get_path(df: DataFrame, column: str, path: str) -> Column:
    """The leaf at ``path``; null when it, a parent or the record is null."""
    field_type(column_type(df, column), path)
    return F.col(f"{column}.{path}")


def set_path(df: DataFrame, column: str, path: str, value: Any) -> Column:
    """The record with the leaf at ``path`` replaced by ``value`` where its
    parent exists; a null parent (or record) stays null."""
    leaf = field_type(column_type(df, column), path)
    parent = path.rsplit(".", 1)[0] if "." in path else None
    record = F.col(column)
    updated = record.withField(path, F.lit(value).cast(leaf))
    exists = F.col(f"{column}.{parent}").isNotNull() if parent else record.isNotNull()
    return F.when(exists, updated).otherwise(record)


def drop_path(df: DataFrame, column: str, path: str) -> Column:
    """The record without the field at ``path``; null records stay null."""
    field_type(column_type(df, column), path)
    return F.col(column).dropFields(path)


def remap(df: DataFrame, column: str, copy_map: dict[str, str],
          template: dict[str, Any]) -> Column:
    """A fresh record built from ``template`` (dotted target path to default)
    with each ``copy_map`` target (source path to target path) set from the
    source record; a null source sets the target to null."""
    source_type = column_type(df, column)
    targets = {target: source for source, target in copy_map.items()}
    tree: dict = {}
    for path in list(template) + [t for t in targets if t not in template]:
        node = tree
        parts = path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        if path in targets:
            src = targets[path]
            field_type(source_type, src)
            node[parts[-1]] = F.col(f"{column}.{src}")
        else:
            node[parts[-1]] = F.lit(template[path])

    def build(node: dict) -> Column:
        return F.struct(*[(build(v) if isinstance(v, dict) else v).alias(k) for k, v in node.items()])

    return build(tree)


def json_fields(text: str | Column, fields: dict[str, tuple[str, str]]) -> dict[str, Column]:
    """Fields of JSON texts that follow no common schema, by name.

    ``fields`` maps each name to its dotted path and its type: 'string', or a whole-number type such
    as 'int'.  A field is null if its path is missing, a parent on it is no object, or its value
    doesn't fit the type; a whole number written as text counts as that number.
    """
    record = F.try_parse_json(text)
    out = {}
    for name, (path, kind) in fields.items():
        at = "$." + path
        found = F.schema_of_variant(F.try_variant_get(record, at, "variant"))
        value = F.try_variant_get(record, at, "string")
        fits = found == "STRING" if kind == "string" else value.rlike(r"\A-?[0-9]+\z") & found.isin("STRING", "BIGINT")
        out[name] = F.when(fits, value.try_cast(kind)).alias(name)
    return out
