"""Joins and set operations with the SQL semantics the loads depend on.

Joins carry no broadcast hints: adaptive execution broadcasts a side at run time
when its measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def anti_join_null_safe(batch: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Batch rows with no existing row equal on ``cols``, NULLs comparing equal."""
    right = existing.select(*cols).dropDuplicates()
    return batch.join(right, null_safe_condition(batch, right, cols), "left_anti")


def not_in(batch: DataFrame, batch_key: str, existing: DataFrame, existing_key: str) -> DataFrame:
    """``batch WHERE batch_key NOT IN (SELECT existing_key FROM existing)`` with
    three-valued logic: one NULL among existing keys empties the result, and a
    NULL batch key passes only when ``existing`` is empty.

    The NULL and emptiness facts are one scalar aggregate; the set difference is
    a shuffled anti join, so neither side is ever broadcast whole.
    """
    stats = existing.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(existing_key).isNull()).alias("nulls")).first()
    if stats["nulls"] > 0:
        return batch.limit(0)
    if stats["n"] == 0:
        return batch
    keys = existing.select(F.col(existing_key).alias("_k")).dropDuplicates()
    kept = batch.join(keys, batch[batch_key] == keys["_k"], "left_anti")
    return kept.filter(F.col(batch_key).isNotNull())


def values_not_seen(df: DataFrame, col: str, where) -> DataFrame:
    """Distinct values of ``col`` minus those that occur on rows matching ``where``."""
    all_values = df.select(col).distinct()
    seen = df.filter(where).select(col).distinct()
    return all_values.subtract(seen)


# --------------------------------------------------------------------------- projections and filters

def project(df: DataFrame, mapping: dict[str, object]) -> DataFrame:
    """Select, rename and derive: ``{"new_name": "old_name" | Column}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])


def filter_values(df: DataFrame, equals: dict[str, object] | None = None, not_equals: dict[str, object] | None = None,
                  any_of: dict[str, Sequence] | None = None) -> DataFrame:
    """AND of ``col = v``, ``col != v`` and ``col IN (...)`` conditions (pushed to the scan)."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, v in (not_equals or {}).items():
        cond = cond & (F.col(c) != F.lit(v))
    for c, vs in (any_of or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    return df.filter(cond)


def filter_range(df: DataFrame, col: str, low=None, high=None, closed: str = "both") -> DataFrame:
    """Bounds on a number or date; ``closed`` is 'both', 'left', 'right' or 'neither'."""
    c = F.col(col)
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((c >= F.lit(low)) if closed in ("both", "left") else (c > F.lit(low)))
    if high is not None:
        cond = cond & ((c <= F.lit(high)) if closed in ("both", "right") else (c < F.lit(high)))
    return df.filter(cond)


def drop_missing_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose key is NULL, or '' in string columns."""
    out = df.dropna(how="any", subset=list(cols))
    for c in cols:
        if df.schema[c].dataType.simpleString() == "string":
            out = out.filter(F.col(c) != F.lit(""))
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row DISTINCT over ``cols`` (all columns when None)."""
    return (df.select(*cols) if cols else df).distinct()


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """CAST columns; ``strict=False`` gives NULL where a value does not convert."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()})


def flag_rows(df: DataFrame, name: str, cases: Sequence[tuple], default=None) -> DataFrame:
    """Searched CASE: ``[(condition, value), ...]`` with a default."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return df.withColumn(name, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))


def sort_rows(df: DataFrame, keys: Sequence) -> DataFrame:
    """Multi-key sort; give ``F.col(c).desc_nulls_last()`` and the like to state NULL placement."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows."""
    return df.limit(n)


# --------------------------------------------------------------------------- joins

def join_chain(base: DataFrame, steps: Sequence[tuple[DataFrame, object]], how: str = "inner") -> DataFrame:
    """Join along foreign keys: ``[(table, on), ...]`` applied in order."""
    out = base
    for table, on in steps:
        out = out.join(table, on, how)
    return out


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, object]]) -> DataFrame:
    """Fact joined to each of its dimensions."""
    out = fact
    for dim, on in dims:
        out = out.join(dim, on, "inner")
    return out


def match_inner(events: DataFrame, catalog: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner join on a composite natural key: misses drop, duplicates multiply."""
    return events.join(catalog, _pairs(events, catalog, pairs), "inner")


def match_left(events: DataFrame, catalog: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left join on a composite natural key: misses keep NULL catalog columns."""
    return events.join(catalog, _pairs(events, catalog, pairs), "left")


def lookup_first(events: DataFrame, catalog: DataFrame, pairs: Sequence[tuple[str, str]], order_by: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """Exactly one output row per event: the catalog is reduced to its first row per key
    (by ``order_by``) before a left join, so no event multiplies."""
    keys = [r for _, r in pairs]
    best = catalog.groupBy(*keys).agg(F.min_by(F.struct(*values), F.struct(*order_by)).alias("_v"))
    best = best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    return events.join(best, _pairs(events, best, pairs), "left").drop(*[best[k] for k in keys])


def role_join(df: DataFrame, dim: DataFrame, dim_key: str, roles: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One dimension in several roles: ``[(fact_column, prefix, how), ...]``, e.g. a required
    language and an optional original language."""
    out = df
    for fact_col, prefix, how in roles:
        d = dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in dim.columns])
        out = out.join(d, out[fact_col] == d[f"{prefix}{dim_key}"], how)
    return out


def anti_join_new(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key the existing table lacks (correlated NOT IN = NOT EXISTS; NULL keys pass)."""
    return batch.join(existing.select(*keys).dropDuplicates(), list(keys), "left_anti")


def semi_join_loaded(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Existing rows that match some batch row on ``keys`` (existence only, no multiplication)."""
    return existing.join(batch.select(*keys), list(keys), "left_semi")


def resolve_labels(df: DataFrame, labels: DataFrame, col: str, normalizer, id_name: str, label_col: str = "label",
                   id_col: str = "label_id") -> DataFrame:
    """Swap a text label for its surrogate key by joining on the normalised text."""
    side = labels.select(F.col(label_col).alias("_label"), F.col(id_col).alias(id_name))
    keyed = df.withColumn("_label", normalizer(F.col(col)))
    return keyed.join(side, "_label", "inner").drop("_label")


def _pairs(left: DataFrame, right: DataFrame, pairs):
    cond = None
    for lc, rc in pairs:
        term = left[lc] == right[rc]
        cond = term if cond is None else cond & term
    return cond
