"""Scans, staged tables and partitioned writes.

Inputs are read with explicit schemas so that `pt` stays text; the period
and snapshot filters are on the bare `pt` column, which Spark turns into
partition pruning for day-partitioned folders and into pushed row-group
filters for single Parquet files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens import schemas


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one input (a file or a day-partitioned folder) with a fixed schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def scan_partition_range(df: DataFrame, start_day: str, end_day: str) -> DataFrame:
    """Rows whose day partition lies in [start_day, end_day], both inclusive."""
    return df.where(F.col("pt").between(F.lit(start_day), F.lit(end_day)))


def scan_snapshot(df: DataFrame, day: str) -> DataFrame:
    """One day of a daily snapshot."""
    return df.where(F.col("pt") == F.lit(day))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """`name.parquet` under data_dir when it exists, else a folder called `name`."""
    p = f"{data_dir.rstrip('/')}/{name}.parquet"
    return p if path_exists(spark, p) else f"{data_dir.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Inputs:
    """The five inputs of a run, each a lazily read DataFrame."""

    submissions: DataFrame
    mall_flags: DataFrame
    mall_profile: DataFrame
    goods_sales: DataFrame
    goods_catalog: DataFrame


def catalog_inputs(spark: SparkSession, database: str, names: dict[str, str] | None = None) -> Inputs:
    """The five inputs as tables of a catalog database, in whatever format they are stored.

    `names` gives the table of each input that is not called like it.
    Columns are cast to the fixed schemas, so `pt` stays text.
    """
    names = names or {}
    return Inputs(**{name: spark.table(f"{database}.{names.get(name, name)}").select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        for name, schema in schemas.BY_TABLE.items()})


def register_tables(spark: SparkSession, data_dir: str, database: str, fmt: str = "parquet") -> None:
    """Make the five inputs stored under data_dir tables of a catalog database; their files stay where they are."""
    for name, schema in schemas.BY_TABLE.items():
        spark.catalog.createTable(f"{database}.{name}", table_path(spark, data_dir, name), fmt, schema)


def load_inputs(spark: SparkSession, data_dir: str | Inputs, fmt: str = "parquet") -> Inputs:
    """Lazily read the five inputs stored under data_dir; inputs already loaded come back as they are."""
    if isinstance(data_dir, Inputs):
        return data_dir
    return Inputs(**{name: read_table(spark, table_path(spark, data_dir, name), schema, fmt)
                     for name, schema in schemas.BY_TABLE.items()})


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Staged tables and streaming progress live under it, so that every
    executor sees them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint dir at the configured shared folder."""
    root = scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


class StagedTable:
    """A run's scratch table: stored once under a dated name, read by every report.

    `stage` overwrites any leftover of the same run date, so a rerun after a
    stop yields the same table; `drop` removes the table and the files this
    object wrote.  Reports must be materialised before `drop`.
    """

    def __init__(self, spark: SparkSession, name: str, run_tag: str, root: str | None = None):
        self.spark = spark
        self.table_name = f"{name}_{run_tag}"
        self.path = f"{root or scratch_root(spark)}/staged/{self.table_name}"
        self._written = False

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name}")
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.table_name)
        self._written = True
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.table(self.table_name)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name}")
        if self._written:
            remove_own_path(self.spark, self.path)
            self._written = False


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet",
                      partition_col: str = "pt") -> None:
    """Write df partitioned by day, replacing only the days present in df.

    Dynamic partition overwrite makes a rerun over the same days idempotent:
    a stopped job rewritten from the start leaves neither gaps nor copies.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .format(fmt)
       .save(path))


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
