"""Read text tables and keep intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botica.session import new_work_dir


#: Folders made since the innermost call of :func:`stored_alone` began.
_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df to a fresh folder that all executors share and reads it back.

    Later steps start from the files: lost executors cost no earlier work, and
    a result that is used twice is computed once.
    """
    folder = new_work_dir(df.sparkSession, "llm")
    if _folders.get() is not None:
        _folders.get().append(folder)
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def stored_alone(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Stores what ``make`` returns, then removes the tables that were stored on the way to it."""
    outer = _folders.set([])
    try:
        result = make()
        passed = _folders.get()
    finally:
        _folders.reset(outer)
    result = stored(result, name)
    for folder in passed:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def most_frequent(counted: DataFrame, column: str, rows: int) -> DataFrame:
    """The rows with the highest counts, ``rows`` at most, in no order.

    Counts are taken in steps of a twelfth, and a step that no longer fits is left out
    whole. So no more than the result ever has to leave the executors.
    """
    step = F.floor(8 * F.log2(column))
    least, total = None, 0
    for found in sorted(counted.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += found["count"]
        if total > rows:
            break
        least = found["step"]
    return counted.where(F.lit(False) if least is None else step >= least)
