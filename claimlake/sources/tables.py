"""Reading the delivered tables.

Claims carry their delivery order: "first in file order" decides which copy
of a repeated claim is kept, and Spark rows have no order of their own.  The
reader therefore records each row's file and row position at the scan, as two
columns that the operators order by and drop from their results.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.sources.schemas import check_schema

FILE_COL = "_source_file"
ROW_COL = "_source_row"
ORDER_COLS = (FILE_COL, ROW_COL)


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when it exists, else ``<root>/<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the row's file path and position in that file (from the scan)."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(ROW_COL),
    )


def ensure_file_order(df: DataFrame) -> DataFrame:
    """Keep order columns a layer already stored, else take them from the scan."""
    if all(c in df.columns for c in ORDER_COLS):
        return df
    return with_file_order(df)


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Scan delivered claims with their file order columns."""
    df = spark.read.parquet(path)
    check_schema(df, "claims")
    return with_file_order(df)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    df = spark.read.parquet(path)
    return check_schema(df, name)


def strip_order(df: DataFrame) -> DataFrame:
    return df.drop(*ORDER_COLS)


@dataclass
class Delivery:
    """The delivered tables of a claims feed, as one set of DataFrames."""

    claims: DataFrame
    patients: DataFrame
    providers: DataFrame
    manifests: DataFrame | None = None


def load_delivery(spark: SparkSession, root: str, manifests: bool = True) -> Delivery:
    """Read claims (with file order), patients, providers and manifests."""
    return Delivery(
        claims=read_claims(spark, table_path(root, "claims")),
        patients=read_table(spark, table_path(root, "patients"), "patients"),
        providers=read_table(spark, table_path(root, "providers"), "providers"),
        manifests=read_table(spark, table_path(root, "batch_manifests"), "batch_manifests") if manifests else None,
    )
