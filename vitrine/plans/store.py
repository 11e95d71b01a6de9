"""A folder of named Parquet tables that are replaced together.

Jobs that write several tables (the raw-layer load, the mart rebuild, merges and deletions) must never leave a mix
of old and new tables behind, and must be restartable after a stop. Each run writes its tables into a folder of its
own; a table is finished when Spark's job commit has written its `_SUCCESS` file. A commit record, written last,
names the tables that are current. Readers only follow commit records, so a run that stops part-way changes nothing
visible, and a restarted run keeps the tables the stopped run finished and writes only the rest; a half-written
table folder has no `_SUCCESS` file and is never read.

Layout under `root`::

    data/<run>/<table>-<attempt>/   Parquet files of one table, written by one attempt of one run
    commits/<seq>-<run>/            JSON rows naming every current table, with path and row count

Tables and commit records are written and read with Spark, and finished tables are found with a Hadoop file system
glob, so the folder can live on any file system the cluster shares. Nothing is ever deleted: superseded runs stay
in place until an operator removes them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.functions.ids import long_ids, short_ids
from vitrine.session import glob_paths

_ENTRY = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)
_COMMIT = T.StructType([T.StructField("seq", T.LongType())] + list(_ENTRY.fields))


@dataclass(frozen=True)
class StoredTable:
    name: str
    path: str
    rows: int


class TableStore:
    """Named tables under `root`, made current together by commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read_json(self, pattern: str, schema: T.StructType) -> list:
        try:
            return self.spark.read.schema(schema).json(pattern).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _commits(self) -> list:
        return self._read_json(f"{self.root}/commits/*", _COMMIT)

    def current(self) -> dict[str, StoredTable]:
        """The tables named by the latest commit."""
        rows = self._commits()
        if not rows:
            return {}
        last = max(r.seq for r in rows)
        return {r.table: StoredTable(r.table, r.path, r.rows) for r in rows if r.seq == last}

    def read(self, name: str) -> DataFrame:
        """The current version of table `name`."""
        table = self.current().get(name)
        if table is None:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        return self.spark.read.parquet(table.path)

    def _finished_in(self, run_pattern: str) -> list[tuple[str, str, str]]:
        """(run, table, path) of every table folder with a `_SUCCESS` file under data/<run_pattern>/."""
        paths = glob_paths(self.spark, f"{self.root}/data/{run_pattern}/*/_SUCCESS")
        found = []
        for path in paths:
            folder = path.rsplit("/", 2)[-2]
            run = path.rsplit("/", 3)[-3]
            table = folder.rsplit("-", 1)[0]
            found.append((run, table, path[: -len("/_SUCCESS")]))
        return found

    def begin(self, inputs: str = "any", resume: bool = False) -> StoreRun:
        """A new run, or with `resume`, the latest run with the same `inputs` that wrote tables but never committed.

        `inputs` names the job and what it reads, in letters and digits: tables made from anything else must not become
        current. Runs older than the last commit are not resumed either, since their tables would replace newer ones.
        """
        if resume:
            committed = {r.run for r in self._commits()}
            started = {run for run, _, _ in self._finished_in("*") if run > max(committed, default="") and run.endswith(f"-{inputs}")}
            if started:
                return StoreRun(self, max(started), resumed=True)
        run_id = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}-{inputs}"
        return StoreRun(self, run_id)


class StoreRun:
    """One run writing tables into a store; nothing it writes is visible before `commit`."""

    def __init__(self, store: TableStore, run_id: str, resumed: bool = False):
        self.store = store
        self.run_id = run_id
        self._done: dict[str, StoredTable] = {}
        if resumed:
            for _, table, path in store._finished_in(run_id):
                rows = store.spark.read.parquet(path).count()
                self._done[table] = StoredTable(table, path, rows)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def finished(self) -> dict[str, StoredTable]:
        """Tables this run has completely written, including those of the stopped run it resumes."""
        return dict(self._done)

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> StoredTable:
        """Write `df` as table `name` of this run; returns what was stored.

        `sort_by` gives each file a range of these columns and sorts its rows, so readers that look a value up skip most
        files. End it with a column of many values, or a frequent value makes one large file.
        """
        path = f"{self.store.root}/data/{self.run_id}/{name}-{uuid.uuid4().hex[:8]}"
        if sort_by:
            df = long_ids(short_ids(df).repartitionByRange(*sort_by)).sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        table = StoredTable(name, path, self.spark.read.parquet(path).count())
        self._done[name] = table
        return table

    def read(self, name: str) -> DataFrame:
        table = self._done.get(name)
        if table is None:
            raise KeyError(f"table {name!r} not written by run {self.run_id}")
        return self.spark.read.parquet(table.path)

    def commit(self, names: list[str]) -> dict[str, StoredTable]:
        """Make the named finished tables current, keeping the other current tables; returns the new set."""
        missing = [n for n in names if n not in self._done]
        if missing:
            raise RuntimeError(f"cannot commit unfinished tables: {missing}")
        commits = self.store._commits()
        seq = max((r.seq for r in commits), default=0) + 1
        tables = dict(self.store.current())
        tables.update({n: self._done[n] for n in names})
        rows = [(seq, self.run_id, t.name, t.path, t.rows) for t in tables.values()]
        record = self.spark.createDataFrame(rows, _COMMIT).coalesce(1)
        record.write.mode("errorifexists").json(f"{self.store.root}/commits/{seq:08d}-{self.run_id}")
        return tables


def table_counts(tables: dict[str, StoredTable], names: list[str]) -> list[tuple[str, int]]:
    """(name, rows) for the given tables, in the given order."""
    return [(n, tables[n].rows) for n in names]
