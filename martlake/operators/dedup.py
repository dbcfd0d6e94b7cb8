"""Keep one row per key with a fixed tie-break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from martlake.functions.columns import nulls_last_struct


def _sortable(df: DataFrame, name: str) -> Column:
    """The column itself, or a map's entries in key order, since maps can't be compared."""
    return F.array_sort(F.map_entries(name)) if isinstance(df.schema[name].dataType, MapType) else F.col(name)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order``, then by every other column,
    ascending with NULLs last. NULL is a key value like any other.

    Written as a ``min`` aggregate over a packed struct instead of a
    ``row_number`` window: the aggregate combines rows on the map side before
    the shuffle, so a key that holds a large share of the rows (the NULL key
    of unparsed rows, a hot product) never lands whole in one task.
    """
    values = [*order, *[c for c in df.columns if c not in keys and c not in order]]
    packed = nulls_last_struct([_sortable(df, c) for c in values])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))

    def unpacked(i: int, name: str) -> Column:
        value = F.col(f"_first.o{i}v")  # the sort key is the only copy of the row that is shuffled
        return (F.map_from_entries(value) if isinstance(df.schema[name].dataType, MapType) else value).alias(name)

    return picked.select(*keys, *[unpacked(i, c) for i, c in enumerate(values)]).select(*df.columns)
