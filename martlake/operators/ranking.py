"""Global positions and running sums without a single-partition window.

A window with no ``partitionBy`` pulls every row into one task. Here the
rows are range-partitioned and sorted by the ordering instead; each range
partition is then numbered locally and shifted by the sizes of the partitions
before it. The only data brought to the driver is one count (and one sum)
per partition.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """Range-partition and sort by ``order``, then checkpoint, so the partition
    contents and their order are fixed for every later use."""
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return ranged.checkpoint(eager=True)


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append the 0-based position of each row in the total order ``order``.

    ``order`` must be a strict total order (end it with a unique column) for
    positions to be reproducible.
    """
    fixed = _sorted(df, order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = dict(fixed.groupBy("_pid").count().collect())
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    before = df.sparkSession.createDataFrame(list(offsets.items()), "_pid int, _before bigint")
    return fixed.join(F.broadcast(before), "_pid").withColumn(name, F.col("_before") + F.col("_local")).drop(
        "_pid", "_local", "_before"
    )


def with_running_sum(df: DataFrame, order: list[Column], value: str, name: str = "running") -> DataFrame:
    """Append the running sum of ``value`` over the total order ``order`` (NULLs count as 0).

    Each partition's rows are summed locally in Arrow batches; the partition
    totals before it are added as an offset. Decimal values stay exact.
    """
    fixed = _sorted(df, order).withColumn("_pid", F.spark_partition_id())
    totals = {
        r[0]: (r[1] if r[1] is not None else 0)
        for r in fixed.groupBy("_pid").agg(F.sum(value)).collect()
    }
    offsets, running = {}, 0
    for pid in sorted(totals):
        offsets[pid] = running
        running = running + totals[pid]

    value_type = fixed.schema[value].dataType
    out_schema = T.StructType(fixed.schema.fields + [T.StructField(name, value_type)])

    def local_running(batches):
        carried: dict[int, object] = {}
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{name: pd.Series(dtype=object)})
                continue
            vals = pdf[value].where(pdf[value].notna(), Decimal(0) if isinstance(value_type, T.DecimalType) else 0)
            pid = int(pdf["_pid"].iloc[0])
            base = carried.get(pid, offsets.get(pid, 0))
            cum = vals.cumsum() + base
            carried[pid] = cum.iloc[-1]
            yield pdf.assign(**{name: cum})

    return fixed.mapInPandas(local_running, out_schema).drop("_pid")


def ntile_of(position: Column, n: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based position among ``n`` rows: consecutive
    groups whose sizes differ by at most one, larger groups first (as ``ntile``)."""
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")
