"""The play store: four Parquet tables written batch by batch.

Layout under a store folder::

    band/batch_id=N/            song/batch_id=N/
    broadcast/batch_id=N/       song_broadcast/batch_id=N/
    _commits/batch_id=N/        one row per finished batch

Batch N is always computed against batches below N only, each of its four
folders is overwritten as a whole, the link table is written after the
three tables it refers to, and the batch is committed last. Readers see only
committed batches, so a batch that failed part way is simply redone: its
folders are overwritten with the same rows and nothing is lost or repeated.
A batch may withdraw earlier ones: from the moment it is committed, readers
leave their rows out. This assumes one writer per store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from playlog import schemas
from playlog.sources.tables import empty_table, read_table, table_path

COMMITS = StructType(
    [StructField("batch_id", LongType(), True), StructField("rows", LongType(), True), StructField("withdraws", ArrayType(LongType()), True)]
)


@dataclass
class Store:
    """The four store tables as DataFrames."""

    band: DataFrame
    song: DataFrame
    broadcast: DataFrame
    song_broadcast: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.STORE_TABLES}

    def register_views(self) -> None:
        """Open the four tables to SQL under their own names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def read_flat_store(spark: SparkSession, tables_dir: str) -> Store:
    """A store kept as four single Parquet tables `<name>.parquet` in one folder."""
    return Store(*(read_table(spark, tables_dir, name) for name in schemas.STORE_TABLES))


def empty_store(spark: SparkSession) -> Store:
    return Store(*(empty_table(spark, name) for name in schemas.STORE_TABLES))


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])


def _read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    return _read_if_there(spark, path, _with_batch(schema))


def _read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def last_committed_batch(spark: SparkSession, store_dir: str) -> int:
    """The highest committed batch id, 0 when nothing is committed."""
    commits = _read_partitioned(spark, f"{store_dir}/_commits", COMMITS)
    if commits is None:
        return 0
    value = commits.agg(F.max("batch_id")).first()[0]
    return int(value) if value is not None else 0


def withdrawals(spark: SparkSession, store_dir: str) -> dict[int, list[int]]:
    """The batches that each withdrawing batch has withdrawn."""
    commits = _read_partitioned(spark, f"{store_dir}/_commits", COMMITS)
    if commits is None:
        return {}
    return {r["batch_id"]: r["withdraws"] for r in commits.where("withdraws is not null").select("batch_id", "withdraws").collect()}


def existing_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Those of the four tables that a folder holds as `<name>.parquet`."""
    found = {name: _read_if_there(spark, table_path(tables_dir, name), schemas.TABLES[name]) for name in schemas.STORE_TABLES}
    return {name: df for name, df in found.items() if df is not None}


def create_store(spark: SparkSession, store_dir: str, existing: dict[str, DataFrame] | None = None) -> DataFrame:
    """Create the four tables where missing, keeping existing ones untouched.

    `existing` names tables kept elsewhere, which need no new one. Returns one row
    per table and column with its type and the table's row count after the call.
    """
    existing, rows = existing or {}, []
    for name in schemas.STORE_TABLES:
        path = f"{store_dir}/{name}"
        if name not in existing and _read_partitioned(spark, path, schemas.TABLES[name]) is None:
            empty_table(spark, name).write.mode("errorifexists").parquet(f"{path}/batch_id=0")
    store = open_store(spark, store_dir)
    for name, df in (store.tables() | existing).items():
        count = df.count()
        for field in schemas.TABLES[name].fields:
            rows.append((name, field.name, field.dataType.simpleString(), count))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, rows bigint"
    )


def open_store(
    spark: SparkSession, store_dir: str, keep_batch: bool = False, base: Store | None = None
) -> Store:
    """The committed state of a store folder; missing tables read as empty.

    With `keep_batch`, each table keeps the `batch_id` that added its rows.
    A `base` store (such as tables loaded elsewhere, read-only here) is read
    as batch 0 underneath the folder's own batches.
    """
    last = last_committed_batch(spark, store_dir)
    withdrawn = [batch for batches in withdrawals(spark, store_dir).values() for batch in batches]
    frames = []
    for name in schemas.STORE_TABLES:
        schema = schemas.TABLES[name]
        df = _read_partitioned(spark, f"{store_dir}/{name}", schema)
        columns = schema.fieldNames() + (["batch_id"] if keep_batch else [])
        if df is None:
            df = empty_table(spark, name).withColumn("batch_id", F.lit(None).cast("long"))
        df = df.where((F.col("batch_id") <= last) & ~F.col("batch_id").isin(withdrawn))
        if base is not None:
            df = getattr(base, name).withColumn("batch_id", F.lit(0).cast("long")).unionByName(df)
        frames.append(df.select(*columns))
    return Store(*frames)


def append_batch(
    spark: SparkSession, store_dir: str, batch_id: int, rows: dict[str, DataFrame]
) -> None:
    """Write one batch's new rows, links after the rows they refer to, then commit it."""
    ordered = {name: rows[name].select(*schemas.TABLES[name].fieldNames()) for name in schemas.STORE_TABLES}
    write_batch(spark, store_dir, batch_id, ordered)


def read_committed(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Rows of table `name` under `root` from committed batches, with their batch_id."""
    last = last_committed_batch(spark, root)
    df = _read_partitioned(spark, f"{root}/{name}", schema)
    if df is None:
        return spark.createDataFrame([], _with_batch(schema))
    return df.where(F.col("batch_id") <= last)


def write_part(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Overwrite one table's folder for `batch_id`, which does not commit the batch, and read it back."""
    path = f"{root}/{name}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch(
    spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame], withdraws: list[int] | None = None
) -> None:
    """Overwrite each table's folder for `batch_id`, in the given order, then commit the batch.

    With the commit, the batches in `withdraws` stop counting.
    """
    for name, df in tables.items():
        write_part(df, root, name, batch_id)
    spark.createDataFrame([(batch_id, None, withdraws)], COMMITS).drop("batch_id").write.mode(
        "overwrite"
    ).parquet(f"{root}/_commits/batch_id={batch_id}")
