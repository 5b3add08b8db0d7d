"""Customer import: validate parsed upload lines, number new customers, find duplicates.

Rules of the import: a line is rejected when it is blank, does not hold six
fields, has a field over 50 characters, has a standing other than exactly
BUEN COMPORTAMIENTO, NORMAL or EN MORA (null passes), or repeats the national
id of a stored customer or of an earlier accepted line (earlier by file name,
then line number). Accepted lines are numbered after the highest stored
customer id, in the order of their fields, so ids do not depend on how the
upload was split into files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botica import schemas
from botica.sources.uploads import UPLOAD_FIELDS, PARSE_CUSTOMER_UPLOADS_SQL

FIELD_WIDTH = 50
REASONS = ["blank", "field_count", "length", "domain", "duplicate_national_id"]
ID_ORDER = UPLOAD_FIELDS + ["file_name", "line_no"]


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def check_fields(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``reject_reason`` also set for overlong fields and unknown standings."""
    too_long = _any([F.coalesce(F.char_length(F.col(c)) > FIELD_WIDTH, F.lit(False)) for c in UPLOAD_FIELDS])
    bad_domain = F.col("standing").isNotNull() & ~F.col("standing").isin(*schemas.STANDINGS)
    return parsed.withColumn(
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(too_long, F.lit("length"))
        .when(bad_domain, F.lit("domain")),
    )


def validate_upload_lines(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Parsed lines with ``reject_reason`` set to the first failing rule, null if accepted.

    Among otherwise valid lines sharing a national id, the earliest by file
    name and line number is accepted and the later ones are duplicates.
    """
    stored_ids = customers.where(F.col("national_id").isNotNull()).select("national_id").distinct()
    checked = check_fields(parsed).join(stored_ids.withColumn("_stored", F.lit(True)), "national_id", "left")
    candidates = checked.where(
        F.col("reject_reason").isNull() & F.col("national_id").isNotNull() & F.col("_stored").isNull()
    )
    firsts = candidates.groupBy("national_id").agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    checked = checked.join(firsts, "national_id", "left")
    is_first = F.struct("file_name", "line_no") == F.col("_first")
    duplicate = F.col("national_id").isNotNull() & (F.col("_stored") | ~F.coalesce(is_first, F.lit(False)))
    return checked.select(
        "file_name",
        "line_no",
        *UPLOAD_FIELDS,
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.coalesce(duplicate, F.lit(False)), F.lit("duplicate_national_id"))
        .alias("reject_reason"),
    )


def consecutive_ids(df: DataFrame, order: list[Column], start: Column | int, id_col: str) -> DataFrame:
    """Number rows start + 1, start + 2, ... with no gaps, in ``order``.

    The rows are range-partitioned on the order and checkpointed, so the
    partition layout is fixed once; each partition counts its rows, a running
    sum over the (few) partitions gives each partition's offset, and rows are
    numbered within their partition. No step gathers all rows in one task.
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        id_col,
        (start_col + F.col("_offset") + F.row_number().over(Window.partitionBy("_part").orderBy(*order))).cast(
            "bigint"
        ),
    )
    return numbered.drop("_part", "_offset")


def id_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ID_ORDER]


def max_customer_id(customers: DataFrame) -> DataFrame:
    return customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_max"))


def number_new_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines with ``customer_id`` after the highest stored id, in field order."""
    top = max_customer_id(customers).first()["_max"]
    return consecutive_ids(lines, id_order(), int(top), "customer_id")


def import_customers(parsed: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted customers with new ids, rejected lines with reasons)."""
    checked = validate_upload_lines(parsed, customers)
    accepted = checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.where(F.col("reject_reason").isNotNull())
    numbered = number_new_customers(accepted, customers)
    return numbered.select("customer_id", *UPLOAD_FIELDS), rejected


def assign_customer_ids(parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Ids for every upload line with six fields, after the highest stored id."""
    six = parsed.where(F.col("reject_reason").isNull())
    return number_new_customers(six, customers).select("file_name", "line_no", "customer_id")


def upload_rejects_by_file(checked: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with the first such line number."""
    return (
        checked.where(F.col("reject_reason").isNotNull())
        .groupBy("file_name", F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def national_key(national_id: Column) -> Column:
    """A national id without spaces and leading zeros; null when nothing is left."""
    key = F.regexp_replace(F.regexp_replace(national_id, " ", ""), "^0+", "")
    return F.nullif(key, F.lit(""))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Groups of customers whose national ids match once formatting is ignored."""
    keyed = customers.select(
        "customer_id", "national_id", national_key(F.col("national_id")).alias("national_key")
    ).where(F.col("national_key").isNotNull())
    repeated = keyed.groupBy("national_key").agg(F.count(F.lit(1)).alias("customer_count")).where("customer_count > 1")
    return (
        keyed.join(repeated, "national_key")
        .groupBy("national_key", "customer_count")
        .agg(
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
            F.array_sort(F.collect_set("national_id")).alias("variants"),
        )
    )


_VALIDATED_SQL = (
    "WITH parsed AS (" + PARSE_CUSTOMER_UPLOADS_SQL + """),
checked AS (
  SELECT p.*,
         CASE WHEN reject_reason IS NOT NULL THEN reject_reason
              WHEN greatest(length(national_id), length(first_name), length(last_name), length(phone),
                            length(email), length(standing)) > 50 THEN 'length'
              WHEN standing IS NOT NULL AND standing NOT IN ('BUEN COMPORTAMIENTO', 'NORMAL', 'EN MORA') THEN 'domain'
         END AS r1
  FROM parsed p
),
candidates AS (
  SELECT * FROM checked
  WHERE r1 IS NULL AND national_id IS NOT NULL
    AND national_id NOT IN (SELECT national_id FROM customers WHERE national_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY national_id ORDER BY file_name, line_no) = 1
),
validated AS (
  SELECT c.file_name, c.line_no, c.national_id, c.first_name, c.last_name, c.phone, c.email, c.standing,
         CASE WHEN c.r1 IS NOT NULL THEN c.r1
              WHEN c.national_id IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM candidates k WHERE k.file_name = c.file_name AND k.line_no = c.line_no)
              THEN 'duplicate_national_id' END AS reason
  FROM checked c
)
"""
)

IMPORT_CUSTOMERS_SQL = (
    _VALIDATED_SQL
    + """
SELECT (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (
         ORDER BY national_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, phone NULLS FIRST,
                  email NULLS FIRST, standing NULLS FIRST, file_name, line_no) AS customer_id,
       national_id, first_name, last_name, phone, email, standing
FROM validated WHERE reason IS NULL"""
)

UPLOAD_REJECTS_BY_FILE_SQL = (
    _VALIDATED_SQL
    + """
SELECT file_name, reason, count(*) AS line_count, min(line_no) AS first_line_no
FROM validated WHERE reason IS NOT NULL GROUP BY file_name, reason"""
)

ASSIGN_CUSTOMER_IDS_SQL = (
    "WITH parsed AS ("
    + PARSE_CUSTOMER_UPLOADS_SQL
    + """)
SELECT file_name, line_no,
       (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (
         ORDER BY national_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, phone NULLS FIRST,
                  email NULLS FIRST, standing NULLS FIRST, file_name, line_no) AS customer_id
FROM parsed WHERE reject_reason IS NULL"""
)

DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (
  SELECT customer_id, national_id, nullif(regexp_replace(replace(national_id, ' ', ''), '^0+', ''), '') AS national_key
  FROM customers
)
SELECT national_key, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids,
       list_sort(list(DISTINCT national_id)) AS variants
FROM k WHERE national_key IS NOT NULL
GROUP BY national_key HAVING count(*) >= 2"""
