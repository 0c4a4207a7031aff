"""The parent and child tables, kept as Parquet folders.

A store can start from a read-only snapshot (``base``), such as a nightly
export of the tables: reads see the snapshot plus everything appended under
``root``, and appends only ever write under ``root``. A store without a base
is simply the two folders under ``root``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regloom import schemas
from regloom.tables import table_path

PARENTS, CHILDREN = "regulations", "regulations_component"

# Declared text lengths of the parent table, enforced on every append.
VARCHAR_LIMITS = {"title": 255, "gtype": 50, "entity": 255}

PARENT_COLUMNS = [f.name for f in schemas.REGULATIONS.fields]
CHILD_COLUMNS = [f.name for f in schemas.REGULATIONS_COMPONENT.fields]


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise


def with_checked_id(rows: DataFrame) -> DataFrame:
    """Rows whose write fails where an id is NULL."""
    return rows.withColumn("id", F.coalesce("id", F.raise_error(F.lit("id must not be NULL")).cast("bigint")))


def with_checked_lengths(rows: DataFrame) -> DataFrame:
    """Parent rows whose write fails where a text is longer than declared."""
    return rows.withColumns({col: F.when(
        F.length(col) > limit, F.raise_error(F.lit(f"{col} exceeds varchar({limit})")).cast("string")).otherwise(F.col(col))
        for col, limit in VARCHAR_LIMITS.items()})


def append_counted(rows: DataFrame, path: str) -> int:
    """Append rows to a Parquet table; they are counted as they are written."""
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return written.get["rows"]


class Store:
    """Parent table ``regulations`` and child table ``regulations_component``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _table(self, name: str, schema) -> DataFrame | None:
        parts = []
        if self.base is not None:
            base = _read_or_none(self.spark, table_path(self.base, name), schema)
            if base is not None:
                parts.append(base)
        own = _read_or_none(self.spark, self.path(name), schema)
        if own is not None:
            parts.append(own)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def exists(self, name: str) -> bool:
        return self._table(name, schemas.TABLES[name]) is not None

    def parents(self) -> DataFrame:
        return self._table(PARENTS, schemas.REGULATIONS) or self._empty(schemas.REGULATIONS)

    def children(self) -> DataFrame:
        return self._table(CHILDREN, schemas.REGULATIONS_COMPONENT) or self._empty(schemas.REGULATIONS_COMPONENT)

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def create_missing(self) -> list[tuple[str, bool]]:
        """Create either table when absent, empty with its declared schema."""
        out = []
        for name in (PARENTS, CHILDREN):
            if self.exists(name):
                out.append((name, False))
            else:
                self._empty(schemas.TABLES[name]).write.mode("append").parquet(self.path(name))
                out.append((name, True))
        return out

    def append_parents(self, rows: DataFrame) -> int:
        """Append parent rows and return their number; a text longer than its
        declared length fails the write instead of being stored."""
        return append_counted(with_checked_lengths(with_checked_id(rows.select(*PARENT_COLUMNS))), self.path(PARENTS))

    def append_children(self, rows: DataFrame) -> int:
        """Append child rows and return their number."""
        return append_counted(with_checked_id(rows.select(*CHILD_COLUMNS)), self.path(CHILDREN))

    def rewrite(self, parents: DataFrame, children: DataFrame, version: str) -> "Store":
        """Write a new version of both tables under ``root/<version>`` and
        return the store that reads it; the current version is untouched."""
        target = Store(self.spark, f"{self.root}/{version}")
        parents.select(*PARENT_COLUMNS).write.mode("errorifexists").parquet(target.path(PARENTS))
        children.select(*CHILD_COLUMNS).write.mode("errorifexists").parquet(target.path(CHILDREN))
        return target


OTHERS = 0  # folder of the parents whose entity is no agency's name


class AgencyStore(Store):
    """A store whose parents lie in one folder for each agency.

    A load of one agency lists and reads that agency's folder only. Parents
    whose entity equals no agency's name lie in a folder of their own; agencies
    of one name share that of the smallest id.
    """

    def __init__(self, spark: SparkSession, root: str, agencies: DataFrame):
        super().__init__(spark, root)
        names = agencies.select("entity_id", "entity_name").orderBy(F.desc("entity_id")).collect()  # configuration
        self.folders = {row.entity_name: row.entity_id for row in names}

    def lay_out(self, parents: DataFrame, children: DataFrame) -> None:
        """Writes the tables of another store into this empty one. Large agencies get several files."""
        folder = F.lit(OTHERS).cast("bigint")
        if self.folders:
            known = F.create_map(*[F.lit(x) for pair in self.folders.items() for x in pair])
            folder = F.coalesce(known[F.col("entity")], folder)
        parents.select(*PARENT_COLUMNS, folder.alias("agency_id")).hint("rebalance", "agency_id").write.partitionBy(
            "agency_id").parquet(self.path(PARENTS))
        children.select(*CHILD_COLUMNS).write.parquet(self.path(CHILDREN))
        parents.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last_id")).write.parquet(f"{self.root}/laid_out")

    def given_id(self) -> int:
        """The largest parent id that the store was laid out with."""
        return self.spark.read.parquet(f"{self.root}/laid_out").first().last_id

    def parents(self, entity: str | None = None) -> DataFrame:
        """All parents, or those with exactly this agency's name, read from its folder."""
        if entity is None:
            found = _read_or_none(self.spark, self.path(PARENTS), schemas.REGULATIONS)
        else:
            found = _read_or_none(self.spark, self._folder(entity), schemas.REGULATIONS)
        rows = self._empty(schemas.REGULATIONS) if found is None else found.select(*PARENT_COLUMNS)
        return rows if entity is None else rows.where(F.col("entity") == entity)

    def _folder(self, entity: str) -> str:
        return f"{self.path(PARENTS)}/agency_id={self.folders[entity]}"

    def append_agency(self, entity: str, rows: DataFrame) -> int:
        """Append parents of one agency and return their number."""
        return append_counted(with_checked_lengths(with_checked_id(rows.select(*PARENT_COLUMNS))), self._folder(entity))
