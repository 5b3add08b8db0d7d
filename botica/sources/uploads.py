"""Parse uploaded customer files: ``;``-separated lines with a header.

Each file's line 1 is the header ``identificacion;nombre;apellido;telefono;
correo;estado`` and is skipped. A later line holds the six customer fields in
that order. Fields may be double-quoted, and a quoted field may contain ``;``.
Parsing uses built-in expressions only: the line is cut at its quotes, the
separators outside quoted parts become newlines, which no line can hold, and
the line is split on those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPLOAD_FIELDS = ["national_id", "first_name", "last_name", "phone", "email", "standing"]


def split_fields(line: Column) -> Column:
    """Fields of a line: split on ';' outside double quotes, quotes removed, empty as null."""
    pieces = F.split(line, '"', -1)
    marked = F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ";", "\n")).otherwise(piece)
    )
    return F.transform(F.split(F.array_join(marked, ""), "\n", -1), lambda f: F.nullif(f, F.lit("")))


def upload_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of whole upload files: ``file_name, line_no, line``.

    ``files`` holds one row per file with its text in ``value`` and its path
    in ``path`` (as read with ``wholetext``). Lines are split on newlines and
    numbered from 1; a carriage return before a newline stays on its line and
    is stripped by the parser. A final newline does not add an empty line.
    Works on batch and streaming DataFrames alike.
    """
    text = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        F.regexp_extract(F.col("path"), r"([^/]*)\z", 1).alias("file_name"),
        F.posexplode(F.split(text, r"\n", -1)).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def read_upload_files(spark, path: str) -> DataFrame:
    """Customer upload files in a folder, as numbered lines.

    Spark reads a large file in several pieces. Within a piece lines keep their order, and the
    line counts of the pieces before it tell where its numbers start, so a file is numbered
    alike however it is cut. A byte-order mark at its start is dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    pieces = lines.groupBy("path", "piece").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return lines.join(starts, ["path", "piece"]).select(
        F.regexp_extract("path", r"([^/]*)\z", 1).alias("file_name"),
        (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_upload_files_stream(spark, path: str, max_files: int | None = None) -> DataFrame:
    """Customer upload files as they land in a folder, as numbered lines."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(path).select("value", F.col("_metadata.file_path").alias("path"))
    return upload_lines(files)


def parse_customer_uploads(uploads: DataFrame) -> DataFrame:
    """One row per distinct (file, line number) after the header, with typed fields.

    One trailing carriage return is stripped. A line with exactly six fields
    fills them and has no reject reason; an empty line is ``blank`` and any
    other field count is ``field_count``, with all fields null.
    """
    lines = uploads.where(F.col("line_no") > 1).dropDuplicates(["file_name", "line_no"])
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parsed = lines.select("file_name", "line_no", text.alias("_text")).withColumn(
        "_fields", split_fields(F.col("_text"))
    )
    six = F.size("_fields") == len(UPLOAD_FIELDS)
    reason = F.when(F.col("_text") == "", F.lit("blank")).when(~six, F.lit("field_count"))
    return parsed.select(
        "file_name",
        "line_no",
        *[F.when(six & (F.col("_text") != ""), F.col("_fields")[i]).alias(n) for i, n in enumerate(UPLOAD_FIELDS)],
        reason.alias("reject_reason"),
    )


PARSE_CUSTOMER_UPLOADS_SQL = """
WITH lines AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '\\r$', '') AS t
  FROM customer_uploads WHERE line_no > 1
),
masked AS (
  SELECT file_name, line_no, t,
         string_split(array_to_string(list_transform(string_split(t, '"'),
           lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ';', chr(1)) ELSE p END), ''), ';') AS raw
  FROM lines
),
fields AS (
  SELECT file_name, line_no, t,
         list_transform(raw, lambda f: nullif(replace(f, chr(1), ';'), '')) AS f
  FROM masked
)
SELECT file_name, line_no,
       CASE WHEN len(f) = 6 AND t <> '' THEN f[1] END AS national_id,
       CASE WHEN len(f) = 6 AND t <> '' THEN f[2] END AS first_name,
       CASE WHEN len(f) = 6 AND t <> '' THEN f[3] END AS last_name,
       CASE WHEN len(f) = 6 AND t <> '' THEN f[4] END AS phone,
       CASE WHEN len(f) = 6 AND t <> '' THEN f[5] END AS email,
       CASE WHEN len(f) = 6 AND t <> '' THEN f[6] END AS standing,
       CASE WHEN t = '' THEN 'blank' WHEN len(f) <> 6 THEN 'field_count' END AS reject_reason
FROM fields"""
