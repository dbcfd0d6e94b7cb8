"""Type 2 slowly changing dimensions as DataFrame transformations.

A dimension row is one *version* of an entity: the staged columns plus a
surrogate key, ``effective_from``, ``effective_to`` (NULL while open) and
``is_active`` (1 or 0). Validity is the half-open interval
``[effective_from, effective_to)``.

Two ways to compute the same history:

``merge_load``
    applies one load to a stored dimension, the monthly operation. It joins
    the load's rows to the active versions once (full outer join on the
    merge key) and emits, per joined row, the old version (closed if it
    changed) and the new version, without Delta's MERGE.

``rebuild_history``
    computes every version of every load in one pass from all staged
    extracts: with the complete semantics the active version of a key always
    carries the tracked values last delivered, so a load opens a version
    exactly when its row differs from the key's previous delivery. That is a
    ``lag`` over the key's deliveries and needs one shuffle by key. Facts and
    analytics use it; it is also the independent check of ``merge_load``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.columns import any_of, changed, load_time, surrogate_key
from martlake.operators.dedup import first_per_key
from martlake.specs import TableSpec

VERSION_COLUMNS = ("effective_from", "effective_to", "is_active")


def dedup_load(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """One incoming row per merge key: smallest by the tracked columns, then the rest."""
    return first_per_key(batch, list(spec.merge_key), list(spec.tracked))


def open_versions(rows: DataFrame, spec: TableSpec, as_of: Column) -> DataFrame:
    """Turn incoming rows into open versions starting at ``as_of``."""
    return rows.select(
        *rows.columns,
        surrogate_key(spec.merge_key, as_of).alias(spec.surrogate_key),
        as_of.alias("effective_from"),
        F.lit(None).cast("timestamp").alias("effective_to"),
        F.lit(1).alias("is_active"),
    )


def initial_load(batch: DataFrame, spec: TableSpec, as_of: Column) -> DataFrame:
    """The first version set of a dimension from its first load."""
    return open_versions(dedup_load(batch, spec), spec, as_of)


def merge_load(
    dim: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    as_of: Column,
    reopen: bool = True,
    null_safe: bool = True,
) -> DataFrame:
    """The dimension after one load.

    For each merge key (NULL included): no active version -> open one from
    the incoming row; tracked values equal -> nothing; a tracked value
    differs -> close the active version at ``as_of`` and, with ``reopen``,
    open the incoming row as the new version; absent from the load ->
    nothing. Expired versions pass through untouched.

    ``reopen=False, null_safe=False`` gives the as-written merge, which
    closes a changed version without opening its successor and compares
    with SQL ``<>``.
    """
    dim, batch = same_columns(dim, batch, spec)
    key_cols, with_keys = null_safe_key(batch, spec.merge_key)
    incoming = first_per_key(with_keys.drop(*spec.merge_key), key_cols, list(spec.tracked)).withColumns({
        k: F.when(~F.col(f"_null{i}"), F.col(f"_key{i}").cast(batch.schema[k].dataType)) for i, k in enumerate(spec.merge_key)
    })
    # Surrogate keys follow from key and start. They hardly compress, so they are made after the join, not shuffled.
    cols = [*batch.columns, *VERSION_COLUMNS]
    active = dim.filter(F.col("is_active") == 1).select(*cols, F.lit(True).alias("_old"))
    expired = dim.filter(F.col("is_active") != 1).select(*cols)
    new = incoming.withColumn("_new", F.lit(True))

    # Joining on the same non-NULL key columns the load was deduplicated on
    # lets the join reuse that aggregation's partitioning: the load's rows
    # are shuffled once, the active versions once.
    a, b = active.alias("a"), new.alias("b")
    parts = [part for k in spec.merge_key for part in _null_safe_parts(F.col(f"a.{k}"), batch.schema[k].dataType)]
    joined = a.join(b, [part == F.col(f"b.{k}") for part, k in zip(parts, key_cols)], "full_outer")

    has_old = F.col("a._old").isNotNull()
    has_new = F.col("b._new").isNotNull()
    is_changed = has_old & has_new & changed(a, b, spec.tracked, null_safe)

    old_row = F.when(
        has_old,
        F.struct(
            *[F.col(f"a.{c}").alias(c) for c in batch.columns],
            F.col("a.effective_from").alias("effective_from"),
            F.when(is_changed, as_of).otherwise(F.col("a.effective_to")).alias("effective_to"),
            F.when(is_changed, F.lit(0)).otherwise(F.col("a.is_active")).alias("is_active"),
        ),
    )
    opens = has_new & (~has_old | (is_changed if reopen else F.lit(False)))
    new_row = F.when(
        opens,
        F.struct(
            *[F.col(f"b.{c}").alias(c) for c in batch.columns],
            as_of.alias("effective_from"),
            F.lit(None).cast("timestamp").alias("effective_to"),
            F.lit(1).alias("is_active"),
        ),
    )
    versions = joined.select(
        F.inline(F.filter(F.array(old_row, new_row), lambda r: r.isNotNull()))
    ).select(*cols)
    return with_surrogate_key(expired.unionByName(versions), spec)


def with_surrogate_key(versions: DataFrame, spec: TableSpec) -> DataFrame:
    """Versions with the surrogate key that follows from their merge key and start, before the validity columns."""
    others = [c for c in versions.columns if c != spec.surrogate_key]
    at = others.index("effective_from")
    key = surrogate_key(spec.merge_key, "effective_from").alias(spec.surrogate_key)
    return versions.select(*others[:at], key, *others[at:])


def conformed(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """A delivery with the declared columns in their declared names, order and types.

    Names match in any case, a declared column that didn't come is NULL, and columns of the
    source's own follow in lower case. A value that doesn't fit its declared type fails the load.
    """
    found = {c.lower(): c for c in batch.columns}
    declared = [
        (F.col(f"`{found[f.name]}`") if f.name in found else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields
    ]
    return batch.select(*declared, *[F.col(f"`{c}`").alias(name) for name, c in found.items() if name not in spec.columns])


def same_columns(dim: DataFrame, batch: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Add to each side, as typed NULLs, source columns that only the other one has."""
    own = {spec.surrogate_key, *VERSION_COLUMNS}
    for c in [c for c in batch.columns if c not in dim.columns]:
        dim = dim.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
    for c in [c for c in dim.columns if c not in batch.columns and c not in own]:
        batch = batch.withColumn(c, F.lit(None).cast(dim.schema[c].dataType))
    return dim, batch


def _null_safe_parts(key: Column, kind: T.DataType) -> tuple[Column, Column]:
    default = F.lit("") if isinstance(kind, T.StringType) else F.lit(0).cast(kind) \
        if isinstance(kind, T.NumericType) else None
    value = F.coalesce(key, default) if default is not None else F.coalesce(key.cast("string"), F.lit(""))
    return value, key.isNull()


def null_safe_key(df: DataFrame, keys) -> tuple[list[str], DataFrame]:
    """Add, per key column, a non-NULL value column and an is-NULL flag.

    Equality on these pairs is NULL-safe equality on the key, and, unlike
    ``<=>``, they can serve as grouping and join keys alike, so a join can
    reuse the partitioning of an aggregation on them.
    """
    names, out = [], df
    for i, k in enumerate(keys):
        value, missing = _null_safe_parts(F.col(k), df.schema[k].dataType)
        out = out.withColumn(f"_key{i}", value).withColumn(f"_null{i}", missing)
        names += [f"_key{i}", f"_null{i}"]
    return names, out


def deliveries(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per merge key and extract, chosen as a load would choose it."""
    return first_per_key(staged, [*spec.merge_key, "extract_date"], list(spec.tracked))


def with_change_flags(deliveries_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark each delivery as the key's first (``_first``) and whether it differs
    null-safely from the key's previous delivery (``_changed``)."""
    w = Window.partitionBy(*spec.merge_key).orderBy("extract_date")
    prev = {c: F.lag(c).over(w) for c in spec.tracked}
    first = F.lag("extract_date").over(w).isNull()
    diff = any_of([~F.col(c).eqNullSafe(prev[c]) for c in spec.tracked])
    return deliveries_df.withColumn("_first", first).withColumn("_changed", ~first & diff)


def rebuild_history(staged: DataFrame, spec: TableSpec) -> DataFrame:
    """Every version of every load, as repeated ``merge_load`` calls with the
    complete semantics would leave it, computed in one pass."""
    flagged = with_change_flags(deliveries(staged, spec), spec)
    opened = flagged.filter(F.col("_first") | F.col("_changed")).drop("_first", "_changed")
    w = Window.partitionBy(*spec.merge_key).orderBy("extract_date")
    start = load_time("extract_date")
    return opened.select(
        *staged.columns,
        surrogate_key(spec.merge_key, start).alias(spec.surrogate_key),
        start.alias("effective_from"),
        F.lead(start).over(w).alias("effective_to"),
    ).withColumn("is_active", F.when(F.col("effective_to").isNull(), 1).otherwise(0))


def active_versions(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_active") == 1)
