"""The store rebuilt from its two CSV exports, to move it or to bring it back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regloom import schemas
from regloom.plans.reports import EXPORT_COLUMNS, NO_LINK, NO_SUMMARY, write_components_csv, write_regulations_csv
from regloom.session import fresh_work_dir
from regloom.sources.csv import read_csv
from regloom.sources.store import CHILD_COLUMNS, PARENT_COLUMNS, Store
from regloom.tables import Tables

COMPONENT_COLUMNS = ["component_id", "regulations_id", "components_id", "regulation_title", "entity", "regulation_date"]
# An export shows a missing text of these columns as a placeholder, so an empty field is an empty text.
PLACEHOLDERS = {"summary": NO_SUMMARY, "external_link": NO_LINK}


def _exported(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    try:
        return read_csv(spark, path, columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))  # an empty export writes no file


def restored_parents(exported: DataFrame) -> DataFrame:
    """Typed parents from the export's text columns. Booleans may be written true, True or TRUE."""
    types = {f.name: f.dataType.simpleString() for f in schemas.REGULATIONS.fields}
    columns = {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    columns |= {name: F.nullif(F.coalesce(name, F.lit("")), F.lit(mark)) for name, mark in PLACEHOLDERS.items()}
    return exported.select(*[columns[name].alias(name) for name in PARENT_COLUMNS])


def restored_children(exported: DataFrame) -> DataFrame:
    return exported.select(F.col("component_id").cast("bigint").alias("id"), F.col("regulations_id").cast("bigint"),
                           F.col("components_id").cast("int")).select(*CHILD_COLUMNS)


def restore(spark: SparkSession, regulations_csv: str, components_csv: str, store: Store, version: str = "restored") -> Store:
    """Writes both tables from their exports as a new version of ``store`` and returns the store that reads it.

    An export in parts is read in parallel; a single file has quoted line
    breaks and is read by one task.
    """
    return store.rewrite(restored_parents(_exported(spark, regulations_csv, EXPORT_COLUMNS)),
                         restored_children(_exported(spark, components_csv, COMPONENT_COLUMNS)), version)


def restore_from_exports(spark: SparkSession, folder: str, regulations_csv: str | None = None,
                         components_csv: str | None = None) -> DataFrame:
    """Export both tables to the given paths and rebuild them from there; every
    restored parent with the number of its restored children."""
    t = Tables(spark, folder)
    work = fresh_work_dir(spark, "restore")
    regulations_csv, components_csv = regulations_csv or f"{work}/regulations_csv", components_csv or f"{work}/components_csv"
    write_regulations_csv(t.regulations, t.regulations_component, regulations_csv, f"{work}/parents", single_file=False)
    write_components_csv(t.regulations, t.regulations_component, components_csv, f"{work}/children", single_file=False)
    store = restore(spark, regulations_csv, components_csv, Store(spark, f"{work}/store"))
    children = store.children().groupBy(F.col("regulations_id").alias("id")).agg(F.count(F.lit(1)).alias("children"))
    return store.parents().join(children, "id", "left").select(
        *PARENT_COLUMNS, F.coalesce("children", F.lit(0)).cast("bigint").alias("children"))
