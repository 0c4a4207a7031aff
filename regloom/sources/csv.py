"""CSV sink for exports, and the way back.

Values are written as they are: NULL and '' both as empty fields, fields
holding a comma, quote or line break quoted with '"' and inner quotes doubled,
no trimming, booleans as true/false and zone-less timestamps to the second.
An empty result writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(ordered: DataFrame, path: str, single_file: bool = True) -> bool:
    """Write ``ordered`` (already sorted) as CSV with a header. Returns False,
    writing nothing, when there are no rows.

    Every sorted range is written in parallel as its own part file, numbered in
    row order. With ``single_file`` the finished parts are joined byte by byte
    into one file; without it they stay, each with a header.
    """
    if ordered.isEmpty():
        return False
    spark = ordered.sparkSession
    files, target = _file_system(spark, path)
    if files.exists(target):
        raise FileExistsError(path)
    parts = f"{path}/_parts" if single_file else path
    writer = ordered.write.mode("errorifexists")
    for key, value in {**CSV_OPTIONS, "header": str(not single_file).lower()}.items():
        writer = writer.option(key, value)
    writer.csv(parts)
    if single_file:
        _join(spark, parts, f"{path}/part-00000.csv", ",".join(ordered.columns) + "\n")
    return True


def _file_system(spark: SparkSession, path: str):
    """The file system of a path and the path on it, whatever store Spark writes to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _join(spark: SparkSession, parts: str, path: str, header: str) -> None:
    """Copies the part files behind each other, some kilobytes at a time, and removes them."""
    files, folder = _file_system(spark, parts)
    names = sorted(s.getPath().getName() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-"))
    out = files.create(_file_system(spark, path)[1], False)
    out.write(bytearray(header.encode()))
    for name in names:
        part = files.open(_file_system(spark, f"{parts}/{name}")[1])
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, 1 << 16, False)
        part.close()
    out.close()
    files.delete(folder, True)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The text columns of a CSV written by ``write_csv``, one file or parts; an empty field is NULL.

    Quoted line breaks are kept as they are. A field too many or too few fails the job.
    """
    reader = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("multiLine", "true").option("lineSep", "\n")
    for key in ("header", "encoding", "quote", "escape", "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"):
        reader = reader.option(key, CSV_OPTIONS[key])
    return reader.option("mode", "FAILFAST").csv(path)
