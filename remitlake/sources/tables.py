"""Reading delivered tables and the layered table store.

Delivered tables are Parquet files named ``<folder>/<name>.parquet``.  The
store keeps the five layers of the platform -- ``staging``, ``dwh``, ``dm``,
``mdm`` and ``audit`` -- as Parquet folders under one root.  A store table may
also have a *base*: an existing, read-only table that the store's own
appends extend (the ledger and audit history delivered with the data).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.sources import schemas as S

LAYERS = ("staging", "dwh", "dm", "mdm", "audit")

# Logical table -> (layer folder, schema).
TABLES: dict[str, tuple[str, T.StructType]] = {
    "ledger": ("staging/transactions", S.LEDGER),
    "app_users": ("staging/users", S.USERS),
    "currencies": ("staging/currencies", S.CURRENCIES),
    "tx_statuses": ("staging/transaction_statuses", S.STATUSES),
    "validation_rules": ("mdm/transaction_validation_rules", S.RULES),
    "source_systems": ("mdm/source_systems", S.SOURCE_SYSTEMS),
    "load_audit": ("audit/loading_processes", S.LOAD_AUDIT),
    "load_errors": ("audit/transaction_errors", S.LOAD_ERRORS),
    "flagged_payments": ("audit/suspicious_transactions", S.FLAGGED),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read delivered table ``name`` from ``folder``, conformed to its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    schema = S.INPUTS.get(name)
    return conform(df, schema) if schema is not None else df


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class Store:
    """The platform's tables under one root folder.

    ``base`` maps logical table names to existing tables that are read
    together with what the store itself writes.  The store never writes to a
    base path.
    """

    def __init__(self, spark: SparkSession, root: str, base: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    def path(self, table: str) -> str:
        folder = TABLES[table][0] if table in TABLES else table
        return f"{self.root}/{folder}"

    def schema(self, table: str) -> T.StructType | None:
        return TABLES[table][1] if table in TABLES else None

    def written(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read_written(self, table: str) -> DataFrame | None:
        """Only the rows this store wrote, or None when it wrote none."""
        if not self.written(table):
            return None
        schema = self.schema(table)
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        # A declared schema also reads folders holding no data files yet.
        return conform(self.spark.read.schema(schema).parquet(self.path(table)), schema)

    def read(self, table: str) -> DataFrame:
        """Base rows plus written rows, conformed to the table's schema."""
        schema = self.schema(table)
        parts = []
        if table in self.base:
            df = self.spark.read.parquet(self.base[table])
            parts.append(conform(df, schema) if schema is not None else df)
        own = self.read_written(table)
        if own is not None:
            parts.append(own)
        if not parts:
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                  dynamic: bool = False, cluster_by: list[str] | None = None) -> None:
        """Replace the table (or, with ``dynamic``, only the partitions present in ``df``).

        ``cluster_by`` range-partitions the rows first (partition columns, then
        these), so each output partition is written by few tasks in few files
        while a large partition still spreads over several tasks."""
        if partition_by and cluster_by:
            df = df.repartitionByRange(*partition_by, *cluster_by)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
            if dynamic:
                w = w.option("partitionOverwriteMode", "dynamic")
        w.parquet(self.path(table))

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table))

    def create_layers(self) -> list[str]:
        """Create the five layer folders; returns their paths."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        made = []
        for layer in LAYERS:
            p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{layer}")
            p.getFileSystem(conf).mkdirs(p)
            made.append(f"{self.root}/{layer}")
        return made


def input_store(spark: SparkSession, folder: str, root: str,
                tables: tuple[str, ...] = ("ledger", "load_audit", "load_errors", "flagged_payments")) -> Store:
    """A store whose history tables start from the delivered tables in ``folder``."""
    base = {t: f"{folder.rstrip('/')}/{t}.parquet" for t in tables}
    return Store(spark, root, base)
