"""Versioned table storage on any Hadoop-compatible file system.

Each write goes to a new version directory; a table's current version is the
newest directory whose write completed (Spark's committer leaves ``_SUCCESS``).
Readers therefore never see a partly written table, a failed write leaves the
previous version readable, and a plan may read a table while replacing it. Old
versions are kept until :meth:`TableStore.drop_superseded`; those of earlier runs
are left to the storage's own retention.

A partitioned table keeps its rows in part folders, one for each append or
replacement, and a version is just the list of the folders that count. So a write
leaves the files of all partitions alone that it doesn't replace.

Tables live under a root folder that every executor can reach. By default that
is a folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v"
#: The folder that Spark gives to rows whose partition column is null.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: How many partitions a task writes side by side when rows stay where they are. With
#: more in one task, Spark sorts the rest of its rows.
_OPEN_PARTITIONS = 100


def shared_root(spark: SparkSession, name: str = "clickstar") -> str:
    """A fresh folder for stored tables under the cluster's shared checkpoint
    folder. When the session names none (a local test session), a scratch folder
    is created and set as the checkpoint folder; a cluster must set
    ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint = spark.sparkContext.getCheckpointDir()
        base = checkpoint
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="clickstar-")
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named tables under one root, each a sequence of immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._written: set[str] = set()
        self._made_parts: set[tuple[str, str]] = set()

    # -- file system -----------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    # -- versions --------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        """The newest complete version. Versions are tried from the newest on, so a long
        history costs nothing."""
        base = self.table_path(name)
        versions = (f"{base}/{d}" for d in reversed(self._list_dirs(base)) if d.startswith(_VERSION_PREFIX))
        return next((v for v in versions if self._exists(f"{v}/_COMMITTED")), None)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def metadata(self, name: str) -> dict:
        path = self.current_path(name)
        if path is None:
            return {}
        return json.loads(self._read_text(f"{path}/_COMMITTED") or "{}")

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        metadata = self.metadata(name)
        if "folders" in metadata:
            return self._read_folders(name, metadata["schema"], metadata["folders"])
        return self.spark.read.parquet(path)

    def _read_folders(self, name: str, schema: dict, folders: dict[str, list[str] | None]) -> DataFrame:
        """One scan over the given folders of a partitioned table; filters on the
        partition column prune. A folder counts with the partitions listed for it,
        or with all it has."""
        fields = T.StructType.fromJson(schema)
        base = f"{self.table_path(name)}/parts"
        paths = [p for f, inside in folders.items() for p in ([f"{base}/{f}"] if inside is None else [f"{base}/{f}/{d}" for d in inside])]
        if not paths:
            return self.spark.createDataFrame([], fields)
        return self.spark.read.schema(fields.add("part", "string")).option("basePath", base).parquet(*paths).drop("part")

    def read_part(self, name: str, part: str) -> DataFrame:
        """The rows that one :meth:`append` added, without those replaced since."""
        metadata = self.metadata(name)
        folder = metadata["parts"][part]
        return self._read_folders(name, metadata["schema"], {f: d for f, d in metadata["folders"].items() if f == folder})

    def is_partitioned(self, name: str) -> bool:
        return "folders" in self.metadata(name)

    def write_many(self, tables: dict[str, DataFrame], parallelism: int = 4) -> None:
        """Store several independent tables, submitting their jobs from a few
        threads so the scheduler can overlap their stages; each table still
        becomes current only once its own write completes. The first failure
        is raised after the other writes finish."""
        if parallelism <= 1 or len(tables) <= 1:
            for name, df in tables.items():
                self.write(df, name)
            return
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = [pool.submit(self.write, df, name) for name, df in tables.items()]
        for f in futures:
            f.result()

    def write_partitions(
        self,
        df: DataFrame,
        name: str,
        column: str,
        sort_within: Sequence[str] = (),
        metadata: dict | None = None,
    ) -> list[str]:
        """Store ``df`` partitioned by ``column``, writing only the partitions
        whose rows changed since the current version. Unchanged partitions stay
        where they are; partitions that lost every row are left out of the new
        version. A partition's rows are compared by count and two independent
        hash sums, computed in one aggregation per side. Returns the values that
        were rewritten. Partition values (days, say) are few, so the lists of
        values come to the driver."""
        if not self.is_partitioned(name):
            self.replace_partitions(df, name, column, None, sort_within, metadata)
            return self._values(name, column)
        cols = [c for c in df.columns if c != column]

        def fingerprints(rows: DataFrame) -> DataFrame:
            return rows.groupBy(_folder_value(column).alias("value")).agg(F.struct(
                F.count(F.lit(1)),
                F.sum(F.pmod(F.xxhash64(*cols), F.lit(2_147_483_647))),
                F.sum(F.hash(*cols).cast("long"))).alias("rows"))

        new, old = fingerprints(df), fingerprints(self.read(name)).withColumnRenamed("rows", "before")
        differ = new.join(old, "value", "full_outer").where(~F.col("rows").eqNullSafe(F.col("before")))
        rows = differ.select("value", F.col("rows").isNotNull().alias("present")).collect()
        self.replace_partitions(df, name, column, [r["value"] for r in rows], sort_within, metadata)
        return sorted(r["value"] for r in rows if r["present"])

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        column: str,
        values: Sequence | None,
        sort_within: Sequence[str] = (),
        metadata: dict | None = None,
        in_place: bool = False,
    ) -> None:
        """Make the rows that ``df`` has for the partitions ``values`` (those whose text
        needs no escaping in a path, such as days, or null) the only ones there; None in
        place of the list replaces the whole table. Files of all other partitions stay
        where they are.

        Rows are gathered by partition first, which gives few files. ``in_place`` leaves
        that shuffle, and the sort, out: each task writes its own rows. It suits wide
        rows."""
        if values is not None:
            values = [_NULL_FOLDER if v is None else str(v) for v in values]
        current = self.metadata(name) if self.is_partitioned(name) else {}
        folders = {} if values is None else self._folders_without(name, {f"{column}={v}" for v in values})
        if values is None or values:
            part = f"part=r-{uuid.uuid4().hex[:8]}"
            rows = df if values is None else df.where(_folder_value(column).isin(values))
            if in_place:
                self._write_in_place(rows, name, part, column)
            else:
                # Rebalance rather than repartition: adaptive execution splits a day
                # that holds a large share of rows over several writers.
                rows = rows.hint("rebalance", column)
                if sort_within:
                    rows = rows.sortWithinPartitions(column, *sort_within)
                self._made_parts.add((name, part))
                rows.write.partitionBy(column).parquet(f"{self.table_path(name)}/parts/{part}")
            folders[part] = None
        kept = {"parts": current["parts"]} if "parts" in current else {}
        self._commit(name, {**(metadata or {}), **kept, "schema": df.schema.jsonValue(), "folders": folders})

    def _write_in_place(self, rows: DataFrame, name: str, folder: str, column: str) -> None:
        """Write ``rows`` as a part folder of ``name`` without moving them. Tasks that hold
        several partitions write them side by side, which spares sorting whole rows."""
        self._made_parts.add((name, folder))
        option = "spark.sql.maxConcurrentOutputFileWriters"
        before = self.spark.conf.get(option)
        self.spark.conf.set(option, str(_OPEN_PARTITIONS))
        try:
            rows.write.partitionBy(column).parquet(f"{self.table_path(name)}/parts/{folder}")
        finally:
            self.spark.conf.set(option, before)

    def _folders_without(self, name: str, gone: set[str]) -> dict[str, list[str] | None]:
        """The current folders of a partitioned table, less the partitions ``gone``."""
        out: dict[str, list[str] | None] = {}
        for folder, listed in self.metadata(name).get("folders", {}).items():
            inside = self._list_dirs(f"{self.table_path(name)}/parts/{folder}") if listed is None else listed
            left = [d for d in inside if d not in gone]
            if left:
                out[folder] = listed if len(left) == len(inside) else left
        return out

    def _values(self, name: str, column: str) -> list[str]:
        base = f"{self.table_path(name)}/parts"
        return sorted({d.removeprefix(f"{column}=") for f, inside in self.metadata(name)["folders"].items()
                       for d in (self._list_dirs(f"{base}/{f}") if inside is None else inside)})

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
        metadata: dict | None = None,
    ) -> str:
        """Store ``df`` as the next version of ``name`` and make it current only
        once every file is written. ``partition_by`` lays out one folder per value;
        ``sort_within`` orders rows inside each file."""
        path = self._next_version(name)
        out = df
        if partition_by:
            # One shuffle by the partition columns so each date folder is written
            # by few tasks, then a local sort for clustered reads. A rebalance
            # lets adaptive execution split a value holding a large share of the
            # rows over several tasks (several files in its folder).
            out = out.hint("rebalance", *partition_by)
        if sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._write_text(f"{path}/_COMMITTED", json.dumps(metadata or {}))
        self._written.add(path)
        return path

    def _next_version(self, name: str) -> str:
        versions = [v for v in self._list_dirs(self.table_path(name)) if v.startswith(_VERSION_PREFIX)]
        seq = 1 + max((int(v[1:].split("-")[0]) for v in versions), default=0)
        return f"{self.table_path(name)}/{_VERSION_PREFIX}{seq:06d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, name: str, metadata: dict) -> None:
        """Make a partitioned table's new list of folders current."""
        version = self._next_version(name)
        self._write_text(f"{version}/_COMMITTED", json.dumps(metadata))
        self._written.add(version)

    def append(self, df: DataFrame, name: str, part: str, partition_by: str) -> bool:
        """Add ``df`` to ``name`` as the part named ``part``, in folders by
        ``partition_by``. Each task writes its own rows, so they aren't shuffled. Files of
        earlier parts stay as they are. A part that the
        table has is not added again (returns False). The part belongs to the table
        only once its last file and the new list of parts are written, so an append
        that was stopped can simply be repeated."""
        metadata = self.metadata(name)
        parts = metadata.get("parts", {})
        if part in parts:
            return False
        folder = f"part={part}-{uuid.uuid4().hex[:8]}"
        self._write_in_place(df, name, folder, partition_by)
        self._commit(name, {"parts": {**parts, part: folder}, "schema": df.schema.jsonValue(),
                            "folders": {**metadata.get("folders", {}), folder: None}})
        return True

    def superseded(self, name: str) -> list[str]:
        """All paths under ``name`` that hold older rows or lists of folders, whoever
        wrote them. Those of a stopped write are among them."""
        base, current = self.table_path(name), self.current_path(name)
        old = [f"{base}/{v}" for v in self._list_dirs(base) if v.startswith(_VERSION_PREFIX) and f"{base}/{v}" != current]
        live = self.metadata(name).get("folders", {})
        for folder in self._list_dirs(f"{base}/parts"):
            path = f"{base}/parts/{folder}"
            if folder not in live:
                old.append(path)
            elif live[folder] is not None:
                old += [f"{path}/{d}" for d in self._list_dirs(path) if d not in live[folder]]
        return old

    def drop_superseded(self, name: str) -> list[str]:
        """Delete what :meth:`superseded` lists, as far as this store object wrote it.
        What earlier runs wrote is left to the storage's own retention."""
        made = self._written | {f"{self.table_path(n)}/parts/{folder}" for n, folder in self._made_parts}
        old = [p for p in self.superseded(name) if p in made or p.rpartition("/")[0] in made]
        for path in old:
            self._fs.delete(self._Path(path), True)
        self._written -= set(old)
        return old


def _folder_value(column: str) -> Column:
    """A partition value as the name of its folder shows it."""
    return F.coalesce(F.col(column).cast("string"), F.lit(_NULL_FOLDER))
