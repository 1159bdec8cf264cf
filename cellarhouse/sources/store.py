"""Versioned Parquet tables with atomic commits and a load audit.

Every write lands in a fresh folder ``<root>/<layer>/<name>/v-<stamp>-<id>``
whose name sorts by write time. A version becomes visible only when an empty
``_COMMITTED`` marker is created in it after the data files are complete (and,
optionally, validated). Readers take the newest folder with a marker, so a job
stopped mid-write never exposes a half-written table: the previous committed
version stays current. Committed folders are never overwritten, which makes a
rerun after a stop safe.

Row counts are gathered with ``DataFrame.observe`` during the write itself,
so no second pass over the data is needed to report them. Audit rows are
appended to the ``load_audit`` table in one small write per job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarhouse.session import join_path, on_file_system

COMMIT_MARKER = "_COMMITTED"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])


def now() -> dt.datetime:
    """Current time in UTC, the warehouse's load clock. It carries its zone, so
    Spark stores the same instant whatever zone the driver's machine is in."""
    return dt.datetime.now(dt.timezone.utc)


class TableStore:
    """Warehouse tables under one root folder (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.audit_log = join_path(self.root, "load_audit")

    # -- file system -----------------------------------------------------

    def _fs(self, path: str):
        return on_file_system(self.spark, path)

    def exists(self, path: str) -> bool:
        """Whether ``path`` exists on its file system."""
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    # -- writing ---------------------------------------------------------

    def new_version(self, layer: str, name: str) -> str:
        """A fresh folder for the next version, which readers ignore until :meth:`commit`."""
        return join_path(self.root, layer, name, f"v-{now().strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}")

    def commit(self, path: str) -> None:
        """Make a completely written version the current one."""
        fs, hpath = self._fs(join_path(path, COMMIT_MARKER))
        fs.create(hpath, True).close()

    def discard(self, path: str) -> None:
        """Delete a version that the same run has begun and not committed."""
        if self.exists(join_path(path, COMMIT_MARKER)):
            raise ValueError(f"{path} is committed")
        fs, hpath = self._fs(path)
        fs.delete(hpath, True)

    def write(self, df: DataFrame, layer: str, name: str, run_id: str,
              partition_by: list[str] | None = None,
              counters: dict | None = None,
              validate=None) -> tuple[int, dict]:
        """Write ``df`` as a new version and commit it; returns (rows, counters).

        ``counters`` maps names to aggregate Columns observed during the write.
        ``validate``, if given, is called with the written (not yet committed)
        version as a DataFrame and must raise to refuse it; the current
        version then stays in place.
        """
        path = self.new_version(layer, name)
        obs = Observation(f"{layer}.{name}.{uuid.uuid4().hex[:6]}")
        metrics = {"rows": F.count(F.lit(1)), **(counters or {})}
        observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
        writer = observed.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        values = {k: (v if v is not None else 0) for k, v in obs.get.items()}
        rows = int(values.pop("rows"))
        if validate is not None:
            validate(self.spark.read.parquet(path))
        self.commit(path)
        return rows, values

    def record(self, rows: list[dict]) -> None:
        """Append rows to the load-audit table in one write."""
        if not rows:
            return
        data = [tuple(r.get(f.name) for f in AUDIT_SCHEMA.fields) for r in rows]
        self.spark.createDataFrame(data, AUDIT_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(self.audit_log)

    # -- reading ---------------------------------------------------------

    def _versions(self, layer: str, name: str) -> list[str]:
        """Version folder names of a table, newest first (committed or not)."""
        fs, table = self._fs(join_path(self.root, layer, name))
        if not fs.exists(table):
            return []
        return sorted((s.getPath().getName() for s in fs.listStatus(table)
                       if s.isDirectory() and s.getPath().getName().startswith("v-")),
                      reverse=True)

    def current(self, layer: str, name: str) -> str | None:
        """Folder of the newest committed version, or None."""
        for v in self._versions(layer, name):
            path = join_path(self.root, layer, name, v)
            if self.exists(join_path(path, COMMIT_MARKER)):
                return path
        return None

    def history(self, layer: str, name: str) -> list[str]:
        """Committed version folders of a table, newest first, for audits and
        for reading an earlier state with :meth:`read_version`."""
        return [join_path(self.root, layer, name, v) for v in self._versions(layer, name)
                if self.exists(join_path(self.root, layer, name, v, COMMIT_MARKER))]

    def read_version(self, path: str) -> DataFrame:
        """Rows of one committed version folder from :meth:`history`."""
        if not self.exists(join_path(path, COMMIT_MARKER)):
            raise FileNotFoundError(f"{path} is not a committed version")
        return self.spark.read.parquet(path)

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest committed version of a table."""
        path = self.current(layer, name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def audit(self) -> DataFrame:
        """The load-audit table (empty if nothing was recorded yet)."""
        if not self.exists(self.audit_log):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_log)

    def completed_steps(self, run_id: str) -> set[str]:
        """Steps of ``run_id`` recorded as finished."""
        done = (self.audit().where((F.col("run_id") == run_id) & (F.col("layer") == "step")
                                   & (F.col("status") == "succeeded"))
                .select("step").distinct().collect())
        return {r["step"] for r in done}
