"""Reading the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regloom import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """The tables of one folder, read lazily with explicit schemas. Tables given
    by name take the place of the folder's."""

    def __init__(self, spark: SparkSession, folder: str, **given: DataFrame):
        self.spark = spark
        self.folder = folder
        self.__dict__.update(given)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
