"""Read stored tables with their declared schemas.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reading never infers a schema: the declared one from
:mod:`botica.schemas` is applied, so a column that drifts in type fails fast
instead of silently changing results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from botica import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Every row of a stored table, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders exactly as they are, repeated rows included."""
    return read_table(spark, data_dir, "order_headers")


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines exactly as they are, repeated rows included."""
    return read_table(spark, data_dir, "order_lines")


class Tables:
    """Lazy access to the tables of one data folder, plus their cleaned views.

    Each attribute is a DataFrame definition; nothing is read until an action
    runs. Cleaned views (valid orders and lines, pricing rates) are defined
    once here so every job uses the same rules.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            df = read_table(self.spark, self.data_dir, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def valid_orders(self) -> DataFrame:
        from botica.functions.rows import single_version_rows

        return single_version_rows(self.order_headers, "order_id")

    @cached_property
    def valid_lines(self) -> DataFrame:
        from botica.functions.rows import single_version_rows

        return single_version_rows(self.order_lines, "line_id")

    @cached_property
    def rates(self) -> DataFrame:
        from botica.operators.pricing import product_rates

        return product_rates(self.products, self.product_families, self.families)

    @cached_property
    def changes(self) -> DataFrame:
        from botica.functions.rows import one_row_per

        return one_row_per(self.change_feed, "seq")
