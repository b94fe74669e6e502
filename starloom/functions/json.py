"""Nested-field and JSON-path column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field_or_empty(path: str) -> Column:
    """A nested struct field as text, with a NULL field or NULL parent giving ''."""
    return F.coalesce(F.col(path).cast("string"), F.lit(""))


def flatten_fields(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Lift nested fields into top-level columns: ``{"name": "a.b.c"}``."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def json_fields(c, dotted_paths: dict[str, str]) -> list[Column]:
    """Read ``a.b.c`` paths from a JSON text column as strings; null becomes ''."""
    c = F.col(c) if isinstance(c, str) else c
    return [F.coalesce(F.get_json_object(c, "$." + path), F.lit("")).alias(name) for name, path in dotted_paths.items()]
