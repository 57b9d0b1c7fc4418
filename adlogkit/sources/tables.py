"""Loading the stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one stored table; naming columns lets the scan read only those."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_in_file_order(spark: SparkSession, path: str, order_col: str = "_pos") -> DataFrame:
    """Read a Parquet table and add a column that sorts rows in stored order.

    The order is (file path, row index within the file), taken from the file
    metadata, so it does not depend on how the scan is split into tasks.
    """
    df = spark.read.parquet(path)
    return df.select(
        *df.columns,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(order_col),
    )
