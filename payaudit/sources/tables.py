"""Readers for orders and payments already stored as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payaudit.schemas import ORDERS, PAYMENTS


def _read_declared(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    # Given the whole schema, Spark would fill a column that the files lack with
    # NULL. Left out, it makes every query that needs it fail.
    stored = set(spark.read.parquet(path).columns)
    return spark.read.schema(StructType([f for f in declared if f.name in stored])).parquet(path)


def read_orders_table(spark: SparkSession, path: str) -> DataFrame:
    """Orders from Parquet, held to the declared order schema.

    Parquet is columnar: the report's filters reach the scan as pushed
    filters and only the columns it uses are read.
    """
    return _read_declared(spark, path, ORDERS)


def read_payments_table(spark: SparkSession, path: str) -> DataFrame:
    """Payments from Parquet, held to the declared payment schema."""
    return _read_declared(spark, path, PAYMENTS)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The ``pedidos`` (orders) and ``pagamentos`` (payments) tables under ``root``."""
    return (
        read_orders_table(spark, table_path(root, "pedidos")),
        read_payments_table(spark, table_path(root, "pagamentos")),
    )
