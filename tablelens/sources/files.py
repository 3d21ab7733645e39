"""File sources and sinks: CSV, JSON Lines, Parquet, Avro and text.

Readers return lazy DataFrames (no caching on load, so later filters and projections still reach
the file scan); the reader is chosen from the lower-cased file extension. Sinks overwrite their
target folder and write from the executors.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's Avro source is addressed by its class name; the short name needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = ("csv", "json", "parquet", "avro", "txt")
# Text formats write instants with microseconds and an offset; Spark's default keeps milliseconds.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def format_of(path: str) -> str:
    """The format named by a path's lower-cased extension (``.jsonl`` and ``.txt`` included)."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower().lstrip(".")
    ext = {"jsonl": "json", "ndjson": "json", "text": "txt"}.get(ext, ext)
    if ext not in FORMATS:
        raise ValueError(f"unsupported file type {ext!r} for {path}")
    return ext


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, header: bool = True,
             multi_line: bool = True, options: Mapping[str, str] | None = None) -> DataFrame:
    """CSV with a header row; types are inferred unless a schema is given. Quoted fields may hold
    newlines, for which each file is read by one task; files known to hold none can be split with
    ``multi_line=False``. An unquoted empty
    field is null and a quoted empty field ``""`` is the empty string, as the writer produces them;
    outer spaces are kept. ``options`` overrule any of this."""
    reader = (spark.read.option("header", header).option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", "\u0000").option("emptyValue", "")
              .options(**(options or {})))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multi_line: bool = False) -> DataFrame:
    """JSON Lines by default (splittable); ``multi_line=True`` for whole-file documents or arrays."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def load_by_extension(spark: SparkSession, path: str, schema: StructType | str | None = None,
                      require_rows: bool = True, fmt: str | None = None,
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table with the reader its extension names, or with ``fmt`` whatever the name says. Reader
    ``options`` (a separator, an encoding) go to Spark's reader of that format, over the defaults here. An unknown
    format is a ``ValueError``, and so is an empty table when ``require_rows`` (decided from at most
    one row)."""
    fmt = fmt or format_of(path)
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    if fmt == "csv":
        df = scan_csv(spark, path, schema, options=options)
    elif options:
        reader = spark.read.format({"txt": "text", "avro": AVRO_FORMAT}.get(fmt, fmt)).options(**options)
        df = (reader.schema(schema) if schema is not None else reader).load(path)
    elif fmt == "json":
        df = scan_json(spark, path, schema)
    elif fmt == "parquet":
        df = scan_parquet(spark, path)
    elif fmt == "avro":
        df = scan_avro(spark, path)
    else:
        df = scan_text(spark, path)
    if require_rows and df.isEmpty():
        raise ValueError(f"no rows in {path}")
    return df


def write_table(df: DataFrame, path: str, fmt: str | None = None, partition_by: list[str] | None = None,
                options: Mapping[str, str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` in ``fmt`` (default: from the extension). CSV gets a header;
    JSON is JSON Lines; text needs a single string column. ``options`` go to Spark's writer."""
    fmt = fmt or format_of(path)
    writer = df.write.mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Keep outer spaces: Spark's CSV writer trims them unless told not to.
        (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", TIMESTAMP_TEXT_FORMAT).csv(path))
    elif fmt == "json":
        writer.option("timestampFormat", TIMESTAMP_TEXT_FORMAT).option("ignoreNullFields", False).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    elif fmt == "avro":
        writer.format(AVRO_FORMAT).save(path)
    elif fmt == "txt":
        writer.text(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def sink_csv(df: DataFrame, path: str) -> str:
    return write_table(df, path, "csv")


def sink_json(df: DataFrame, path: str) -> str:
    return write_table(df, path, "json")


def sink_parquet(df: DataFrame, path: str) -> str:
    return write_table(df, path, "parquet")


def printed_size_mb(df: DataFrame) -> DataFrame:
    """One row ``size_mb``: total characters of every row printed as a JSON object (null fields
    included, so every column counts), in MiB."""
    printed = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    chars = F.sum(F.length(printed))
    return df.agg((F.coalesce(chars, F.lit(0)) / F.lit(1048576.0)).alias("size_mb"))


def repartition_by_size(df: DataFrame, path: str, target_mb: float = 128.0, fmt: str = "parquet") -> DataFrame:
    """Rewrite ``df`` at ``path`` as max(1, floor(size_mb / target_mb)) files and return one row with
    ``size_mb`` and ``partitions``. The size is one aggregation pass; the count it yields decides
    the number of output files (a round-robin repartition, so every file gets an equal share)."""
    size_mb = printed_size_mb(df).collect()[0]["size_mb"]
    partitions = max(1, int(size_mb // target_mb))
    write_table(df.repartition(partitions), path, fmt)
    return df.sparkSession.createDataFrame([(float(size_mb), partitions)], "size_mb double, partitions int")


def convert_table_format(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read ``source`` with the reader named by its extension (an unknown extension or an empty table
    is an error), write it to ``target`` in the format named by that extension, and return the
    rows read back from the target. CSV is read back with the source's schema, so types survive."""
    df = load_by_extension(spark, source)
    fmt = format_of(target)
    write_table(df, target, fmt)
    if fmt == "csv":
        return scan_csv(spark, target, schema=df.schema)
    if fmt == "json":
        return scan_json(spark, target, schema=df.schema)
    return load_by_extension(spark, target, require_rows=False)
