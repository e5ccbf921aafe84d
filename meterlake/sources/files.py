"""Readers and writers of the lake's zones.

Landing data is row text (CSV masters, JSON Lines events); every later zone is Parquet, partitioned
by one date column. Every reader applies a declared schema, so nothing is inferred and an empty zone
still reads back with its columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import utc_date
from ..schemas import EVENT_FIELDS, USAGE_EVENT_SCHEMA
from ..workspace import list_in_few_tasks

LINEAGE = ["ingest_ts", "source_file", "ingest_date"]


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV extract with a header, read under its declared schema.

    The header must name the schema's columns in the schema's order; any other header is an error
    instead of a silent bind by position. A cell that does not parse as its column's type, and an
    empty cell, read as NULL.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "PERMISSIVE")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write an extract as CSV with a header, as :func:`read_csv_typed` reads it.

    NULL and empty text are empty cells, text keeps its outer spaces and is quoted where needed, and
    times keep their microseconds.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("emptyValue", "")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_zone(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a (partitioned) Parquet zone. Pass the schema when the zone may be empty."""
    list_in_few_tasks(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_zone(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None,
               mode: str = "overwrite", max_records_per_file: int | None = None) -> None:
    """Write a Parquet zone, by default replacing it whole.

    Rows are rebalanced on the partition columns before the write, so each task writes few files
    instead of one file per (task, date) pair, while adaptive execution splits a partition value
    that holds too many rows across several tasks and merges small ones.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    out = df.hint("rebalance", *cols) if cols else df
    writer = out.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str | Sequence[str]) -> None:
    """Replace only the partitions that ``df`` holds rows for; other partitions stay as they are."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (df.hint("rebalance", *cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_by: str, values: Sequence) -> None:
    """Make ``df`` the whole content of the partitions ``values``; one that ``df`` has no rows for is left without rows."""
    overwrite_partitions(df, path, partition_by)
    filled = {r[0] for r in df.select(partition_by).distinct().collect()}  # some of ``values``
    empty = df.limit(0).drop(partition_by)
    for value in values:
        if value not in filled:
            empty.write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def add_lineage(df: DataFrame, clock: Column | None = None, source: Column | None = None) -> DataFrame:
    """Add ``ingest_ts``, ``source_file`` and ``ingest_date`` (UTC day of ``ingest_ts``).

    ``clock`` defaults to the batch's ``current_timestamp()``; ``source`` to the scanned file's
    path from the file metadata column.
    """
    clock = F.current_timestamp() if clock is None else clock
    source = F.col("_metadata.file_path") if source is None else source
    return (df.withColumn("ingest_ts", clock)
            .withColumn("source_file", source)
            .withColumn("ingest_date", utc_date("ingest_ts")))


def compact_zone(spark: SparkSession, src: str, dst: str, partition_by: str = "ingest_date",
                 max_records_per_file: int = 1_000_000, schema: T.StructType | None = None) -> DataFrame:
    """Rewrite a zone into fewer, larger files at a new location; rows are unchanged.

    One shuffle clusters each date's rows into as few tasks as the data needs (adaptive execution
    coalesces small dates and splits a large one); ``maxRecordsPerFile`` caps file size. The source
    is never written, so a reader of it, or a stream's ``_spark_metadata`` there, is unaffected.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction writes to a new location, never in place")
    zone = read_zone(spark, src, schema)
    write_zone(zone, dst, partition_by, max_records_per_file=max_records_per_file)
    return read_zone(spark, dst, zone.schema)


# --- JSON Lines events --------------------------------------------------------------------------

# The superset event schema as parsed from text: event_ts stays text here and is read as an
# ISO-8601 instant afterwards, so any offset and 0 to 9 fraction digits are accepted.
_LINE_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "event_ts" else f.dataType, True)
    for f in USAGE_EVENT_SCHEMA.fields
])


def is_json_object(text: Column) -> Column:
    """Whether a line is one complete JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def parse_event_lines(lines: DataFrame, line: str = "line", renames: Mapping[str, str] | None = None,
                      keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Parse JSON Lines text under the fixed 15-field event schema.

    Empty and all-blank lines produce nothing. A line that is not a complete JSON object keeps all
    15 fields NULL and is returned whole in ``corrupt_record``. Keys are matched by exact name;
    unknown keys are ignored, and a quoted number in a numeric field reads as NULL.
    ``renames`` maps an old key to its field (``{"cost_usd": "cost_usd_increment"}``); the field's
    own key wins when a line has both, even if it is null there.
    """
    renames = dict(renames or {})
    text = F.col(line)
    kept = lines.filter(text.isNotNull() & (text.rlike(r"\S")))
    complete = is_json_object(text)
    schema = _LINE_SCHEMA
    extra = [T.StructField(old, dict((f.name, f.dataType) for f in _LINE_SCHEMA.fields)[new], True)
             for old, new in renames.items()]
    if extra:
        schema = T.StructType(_LINE_SCHEMA.fields + extra)
    parsed = kept.select(*keep, text.alias("_line"), complete.alias("_complete"),
                         F.from_json(text, schema).alias("_j"))
    fields = []
    for name in EVENT_FIELDS:
        value = F.col(f"_j.{name}")
        for old, new in renames.items():
            if new == name:
                value = F.when(F.array_contains(F.json_object_keys("_line"), name), value).otherwise(F.col(f"_j.{old}"))
        if name == "event_ts":
            value = value.try_cast("timestamp")
        fields.append(F.when(F.col("_complete"), value).alias(name))
    return parsed.select(*keep, *fields, F.when(~F.col("_complete"), F.col("_line")).alias("corrupt_record"))


def detect_schema_drift(lines: DataFrame, known: Sequence[str] = tuple(EVENT_FIELDS), line: str = "line",
                        file_col: str = "file_name") -> DataFrame:
    """Count complete JSON lines per unknown top-level key (exact, case-sensitive names).

    One row per unknown key: lines holding it, the smallest file holding it and the smallest
    parseable ``event_ts`` among those lines. Empty when every key is known.
    """
    text = F.col(line)
    keys = lines.where(is_json_object(text)).select(
        file_col,
        F.get_json_object(text, "$.event_ts").try_cast("timestamp").alias("event_ts"),
        F.explode(F.array_except(F.json_object_keys(text), F.array(*[F.lit(k) for k in known]))).alias("field"),
    )
    return keys.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(file_col).alias("first_file"),
        F.min("event_ts").alias("first_seen"),
    )
