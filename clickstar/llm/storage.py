"""Intermediate results on shared storage, and small driver-made tables."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickstar.sources.tables import shared_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where this process wrote the tables that it still holds.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and return
    it reread. This cuts the lineage, gives later joins a known size, and lets
    Spark drop the shuffle files that the write needed."""
    spark = df.sparkSession
    path = shared_root(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_table(spark: SparkSession, columns: dict[str, Sequence], types: dict[str, pa.DataType]) -> DataFrame:
    """A DataFrame of driver-side values whose size Spark knows, so that it can
    choose between a broadcast and a shuffled join by itself."""
    return spark.createDataFrame(pa.table({c: pa.array(list(v), types[c]) for c, v in columns.items()}))
