"""Sinks: stored tables, views, typed loads and the published style table.

Every table is written whole with ``mode("overwrite")``, so a rerun after a
failure recomputes from its inputs and replaces what a stopped run left
behind; no table ever holds rows twice because of a rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from matchlake.functions.columns import strict_date


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made in this run, on whatever storage it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass(frozen=True)
class TableStore:
    """A folder of Parquet tables, one sub-folder per table name.

    ``root`` should be shared storage that every executor can reach (for
    example the folder named by ``spark.checkpoint.dir`` or a warehouse
    bucket), never a machine-local temporary folder.
    """

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def write_and_read(self, spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` and return the stored rows, cutting the lineage behind them."""
        self.write(df, name)
        return spark.read.schema(df.schema).parquet(self.path(name))  # an empty table may have no file


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view named ``name`` (staging models are views)."""
    df.createOrReplaceTempView(name)
    return df


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema`` by column name.

    Each target column is cast from the column of the same name; a value that
    does not convert becomes NULL instead of failing the load, date text must
    be exactly 'YYYY-MM-DD', and a column missing from ``df`` loads as NULL.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = F.col(field.name)
        source_type = df.schema[field.name].dataType
        if isinstance(field.dataType, DateType) and isinstance(source_type, StringType):
            value = strict_date(source)
        elif source_type == field.dataType:
            value = source
        else:
            value = source.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def publish_upper_case(
    spark: SparkSession, df: DataFrame, store: TableStore, name: str = "team_styles"
) -> DataFrame:
    """Store ``df`` with every column name upper-cased, replacing the old table.

    Returns the stored rows as read back.
    """
    upper = df.toDF(*[c.upper() for c in df.columns])
    return store.write_and_read(spark, upper, name)
