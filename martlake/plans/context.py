"""The inputs every job starts from: staged extracts, dimension history and
priced sales lines, built lazily from one folder of raw extracts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.columns import load_time
from martlake.operators.dedup import first_per_key
from martlake.operators.scd2 import active_versions, rebuild_history
from martlake.session import configure
from martlake.sources.files import read_raw
from martlake.specs import ALL_SPECS, TableSpec


def stamp_ingested_at(df: DataFrame) -> DataFrame:
    """Append the load time of each row's extract (midnight UTC of ``extract_date``)."""
    return df.withColumn("ingested_at", load_time("extract_date"))


class Warehouse:
    """Lazily built views over one folder of raw extracts.

    By default nothing is written: dimension history comes from
    ``rebuild_history``, which equals the stored dimensions the load jobs
    write. Given ``store``, a table store the load jobs publish to, history
    is read from its newest dimension snapshots instead, which is how
    reports run once the warehouse is maintained load by load.
    """

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", store=None):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.fmt = fmt
        self.store = store
        self._cache: dict[tuple, DataFrame] = {}
        self._dates: dict[tuple, list] = {}

    def _memo(self, key: tuple, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def raw(self, spec: TableSpec) -> DataFrame:
        return self._memo(("raw", spec.name), lambda: read_raw(self.spark, self.source_dir, spec, self.fmt))

    def staged(self, spec: TableSpec) -> DataFrame:
        """All extracts as the ingest jobs stage them."""
        return self._memo(("staged", spec.name), lambda: stamp_ingested_at(self.raw(spec)))

    def history(self, spec: TableSpec) -> DataFrame:
        """Every version of the dimension after all loads."""
        return self._memo(("history", spec.name), lambda: self._history(spec))

    def _history(self, spec: TableSpec) -> DataFrame:
        if self.store is not None and self.store.slices(spec.dim_table):
            from martlake.plans.dimensions import read_dimension

            return read_dimension(self.store, spec.dim_table)
        return rebuild_history(self.staged(spec), spec)

    def current(self, spec: TableSpec) -> DataFrame:
        """Active versions after all loads."""
        return self._memo(("current", spec.name), lambda: active_versions(self.history(spec)))

    def current_values(self, spec: TableSpec) -> DataFrame:
        """Merge key and tracked columns of every active version.

        An active version always carries the tracked values of its key's
        latest delivery, so these columns need no history: one aggregation
        per key picks the latest extract's row (smallest by the tracked
        columns within it, as a load does) and combines map-side before the
        shuffle. Untracked columns and validity still come from ``current``.
        """
        return self._memo(("values", spec.name), lambda: self._current_values(spec))

    def _current_values(self, spec: TableSpec) -> DataFrame:
        cols = [*spec.merge_key, *spec.tracked]
        if self.store is not None and self.store.slices(spec.dim_table):
            return self.current(spec).select(*cols)
        latest_first = self.staged(spec).select(*cols, (-F.unix_date("extract_date")).alias("_age"))
        return first_per_key(latest_first, list(spec.merge_key), ["_age", *spec.tracked]).select(*cols)

    def extract_dates(self, spec: TableSpec | None = None) -> list:
        """Distinct extract dates, oldest first (one per monthly load, so a short list)."""
        specs = [spec] if spec else list(ALL_SPECS)
        key = ("dates", *[s.name for s in specs])
        if key not in self._dates:
            dates = self.raw(specs[0]).select("extract_date")
            for s in specs[1:]:
                dates = dates.unionByName(self.raw(s).select("extract_date"))
            self._dates[key] = sorted(r[0] for r in dates.distinct().collect())
        return self._dates[key]

    def loads(self) -> DataFrame:
        """One row per extract date of any table: every load, whichever tables it brought."""
        return self.spark.createDataFrame([(d,) for d in self.extract_dates()], "extract_date date")

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return {s.name: self.current(s) for s in ALL_SPECS}


def lit_date(d) -> F.Column:
    return F.lit(d).cast("date")
