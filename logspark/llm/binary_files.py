"""Files of any bytes, written and read by Spark on any file system it knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_blocks(df: DataFrame, block: Column, path: str, end: str = "\n", compression: str = "none") -> None:
    """Write one file per partition: each row's ``block`` bytes followed by ``end``, in row order."""
    df.select(block.cast("string").alias("value")).write.option("lineSep", end).option("compression", compression).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) per data file."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
