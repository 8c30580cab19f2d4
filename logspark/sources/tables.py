"""Reading the log store's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               spread: bool = False) -> DataFrame:
    """Scan one Parquet table; selecting ``columns`` prunes the scan.

    ``spread``: when the scan yields fewer partitions than the cluster has
    cores (a small table in one file), round-robin the rows over the cores
    so per-row work such as regex tokenizing runs in parallel.  Large tables
    already scan into many splits and are left alone.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_catalog_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a catalog (metastore) table by name."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
