"""Intermediate tables of one run, in the shared checkpoint folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from playlog.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows may hold megabytes each, and Parquet only looks at the size of a row group
# after 100 rows. Whoever writes or reads a row group holds it in memory.
ROW_GROUPS = {"parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1}
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    Its shuffle files go as soon as it is written; a job of many steps would
    otherwise hold those of all its steps until it ends.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**ROW_GROUPS).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that `stored` wrote in this run, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
