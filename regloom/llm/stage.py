"""Tables and files written between the steps of a job.

They lie in a new folder of their own under `spark.checkpoint.dir`, which all
executors share, so a lost executor costs its running tasks only and no step is
computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regloom.session import fresh_work_dir


class Stage:
    """One job's folder of intermediate tables."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = fresh_work_dir(spark, name)

    def keep(self, name: str, table: DataFrame) -> DataFrame:
        """Writes a table and returns it as read back; its lineage ends there."""
        path = f"{self.path}/{name}"
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
