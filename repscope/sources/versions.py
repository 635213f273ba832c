"""Tables of which every write makes a new complete version, switched to last.

A version's files lie in a folder of their own. When all are there, one small file with the
version's number and the folder's name is created; it alone decides what readers see. So
a write that fails at any point leaves the table as it was, readers never see half a
version, and of two writers of the same number only one succeeds. Nothing is ever
overwritten or removed: old versions stay until their owner deletes them.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from repscope.session import file_names, read_text, write_new_text


def latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the newest complete version; 0 and None if there is none."""
    for number in sorted(map(int, file_names(spark, f"{root}/heads")), reverse=True):
        # A writer that stopped between creating and filling the file has published nothing.
        if name := read_text(spark, f"{root}/heads/{number:012d}"):
            return number, f"{root}/data/{name}"
    return 0, None


def next_number(spark: SparkSession, root: str) -> int:
    return max(map(int, file_names(spark, f"{root}/heads")), default=0) + 1


def publish(df: DataFrame, root: str, number: int | None = None) -> bool:
    """Write ``df`` as version ``number``, by default the next; False if another writer was first."""
    spark = df.sparkSession
    number = number or next_number(spark, root)
    name = f"{number:012d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{root}/data/{name}")
    return _switch(spark, root, number, name)


def _switch(spark: SparkSession, root: str, number: int, name: str) -> bool:
    try:
        write_new_text(spark, f"{root}/heads/{number:012d}", name)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def read_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version, or an empty table."""
    folder = latest(spark, root)[1]
    return spark.read.schema(schema).parquet(folder) if folder else spark.createDataFrame([], schema)
