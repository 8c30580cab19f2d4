"""Writing results as tables and delimited text."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_text(c) -> Column:
    """A value as text for export: arrays comma-joined, null as ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def delimited_lines(df: DataFrame, sep: str, columns: list | None = None) -> DataFrame:
    """One text line per row: the columns as text joined by ``sep``, no quoting."""
    cols = columns or df.columns
    return df.select(F.concat_ws(sep, *[as_text(c) for c in cols]).alias("line"))


def export_text(df: DataFrame, path: str, sep: str = ";", columns: list | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text lines (no header, no quoting).

    An existing ``path`` is an error unless the caller passes another mode.
    """
    delimited_lines(df, sep, columns).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; an existing ``path`` is an error unless the
    caller passes another mode."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (repeat-safe appends)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def create_table(spark: SparkSession, name: str, ddl: str, partition_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    """Create a catalog table from a DDL column list if it is absent."""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{part}")


def create_like(spark: SparkSession, source: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create table ``name`` with the schema of ``source``; an existing table of that name is an error."""
    spark.createDataFrame([], source.schema).write.format(fmt).mode("errorifexists").saveAsTable(name)


def replace_table(source: DataFrame, name: str, path: str | None = None) -> str | None:
    """Give ``name`` the rows and schema of ``source``, whether or not there is such a table.

    The new table is written in full under a name of its own, in the folder
    ``path`` if given, and then takes over ``name``.  If writing fails, the old
    table is as it was.  It is never dropped: the name under which it stays
    is returned, None if there was none.
    """
    spark, version = source.sparkSession, uuid.uuid4().hex
    writer = source.write.mode("errorifexists").format("parquet")
    if path:
        writer = writer.option("path", f"{path}/{version}")
    writer.saveAsTable(f"{name}_{version}")
    old = f"{name}_before_{version}" if spark.catalog.tableExists(name) else None
    if old:
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {name}_{version} RENAME TO {name}")
    return old


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table by column name."""
    target = df.sparkSession.table(name)
    df.select(*target.columns).write.insertInto(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)
