"""Writers for staging tables and exported results.

* :func:`write_if_rows` writes a table only when it has rows, so an extraction
  that found nothing leaves no empty table behind.
* :func:`write_csv_text` writes headed CSV text that reads back byte for byte:
  quotes doubled inside quoted fields, no trimming, null as an empty field.
* :func:`export_single_csv` writes a small result as one headed CSV file in
  result order, for download.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV settings that round-trip text exactly: RFC 4180 quoting ('"' doubled), no
# trimming of white space, empty field for null and '""' for the empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A quoted empty field ('""') is read as this marker and then turned back into '',
# so the empty string and null (an empty unquoted field) stay apart.
_EMPTY_MARK = "\u0000empty\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


# A CSV file whose fields may hold line breaks is read by one task, so no file gets more rows.
CSV_ROWS_PER_FILE = 250_000


def write_if_rows(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> bool:
    """Write ``df`` to ``path`` only when it has rows; True when written.

    The frame is persisted so the emptiness check and the write compute it once.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if df.isEmpty():
            return False
        df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
        return True
    finally:
        df.unpersist()


def write_csv_text(df: DataFrame, path: str) -> bool:
    """Headed CSV that reads back unchanged with :func:`read_csv_text`; nothing when empty."""
    return write_if_rows(df, path, "csv", CSV_WRITE_OPTIONS | {"maxRecordsPerFile": str(CSV_ROWS_PER_FILE)})


def read_csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV read with an explicit schema (no inference); the header must match it."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def read_staging_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Staging rows from headed CSV written by another tool, matched to ``schema`` by name.

    Every field is read as text (no inference); header names lose surrounding white
    space (' Nation ' is Nation); columns are matched by exact name, a schema column
    missing from the file is null, extra file columns are ignored; non-text columns
    are then cast (a malformed value fails the read under ANSI casting).
    """
    raw = spark.read.options(**{**CSV_READ_OPTIONS, "enforceSchema": "true"}).option("inferSchema", "false").csv(path)
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
            cols.append((c if isinstance(f.dataType, StringType) else c.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def export_single_csv(df: DataFrame, folder: str, file_name: str = "result.csv") -> str:
    """Write a result as one CSV file in its row order and return the file's path.

    One task writes the file, after sorting the rows by their place in the sorted result;
    meant for dashboard-sized outputs.
    """
    part_dir = os.path.join(folder, "_parts")
    placed = df.select("*", F.monotonically_increasing_id().alias("_place"))
    placed.repartition(1).sortWithinPartitions("_place").drop("_place").write.mode("overwrite").option("maxRecordsPerFile", 0).options(**CSV_WRITE_OPTIONS).csv(part_dir)
    spark = df.sparkSession
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(part_dir)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"{part_dir} holds {len(parts)} files instead of one")
    target = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, file_name))
    if not parts:
        out = fs.create(target, True)
        out.write(bytearray(",".join(df.columns) + "\n", "utf-8"))
        out.close()
    else:
        fs.rename(parts[0], target)
    return os.path.join(folder, file_name)


def export_csv_files(results: dict[tuple[str, str], DataFrame], folder: str) -> DataFrame:
    """Write sorted results as one headed CSV file each, all in one job.

    The file of key (a, c) lies in ``folder/files/analysis=a/choice=c``.  Returns the records
    of all files: analysis, choice, record_no (0 for the header) and record.  A file is
    written by one task, so this is meant for results a person downloads.
    """
    parts = []
    for (analysis, choice), df in results.items():
        key = [F.lit(analysis).alias("analysis"), F.lit(choice).alias("choice")]
        header = df.sparkSession.range(1).select(*key, F.lit(-1).cast("long").alias("place"), F.lit(",".join(df.columns)).alias("record"))
        # Ids grow with the order of a sorted result, across its partitions too.
        rows = df.select(*key, F.monotonically_increasing_id().alias("place"),
                         F.to_csv(F.struct(*df.columns), CSV_WRITE_OPTIONS).alias("record"))
        parts += [header, rows]
    number = F.row_number().over(Window.partitionBy("analysis", "choice").orderBy("place")) - 1
    records_path = os.path.join(folder, "records")
    reduce(DataFrame.unionByName, parts).select(
        "analysis", "choice", number.cast("long").alias("record_no"), "record").write.parquet(records_path)
    records = parts[0].sparkSession.read.parquet(records_path)
    (records.repartition("analysis", "choice").sortWithinPartitions("analysis", "choice", "record_no").drop("record_no")
     .write.option("maxRecordsPerFile", 0).partitionBy("analysis", "choice").text(os.path.join(folder, "files")))
    return records
