"""Reading documents and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlytics.session import scratch_path
from pathlytics.sources.tables import table_path

# Folders that ``keep`` has made in this process and nobody has removed yet.
_made: list[str] = []


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def keep(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The table outlives lost executors and cuts the lineage, so that later steps
    read it as often as they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    writer = df.write.option("compression", "zstd")
    writer = writer.partitionBy(*partition_by) if partition_by else writer
    _made.append(path)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name), F.lit(""))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents as written rows ``_row, _doc``: a number that tells repeated rows apart, and all columns."""
    return keep(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_doc")), "rows")


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """What ``numbered`` was given, less the rows whose ``_row`` is in ``dropped``."""
    return rows.join(keep(dropped.select("_row"), "dropped"), "_row", "left_anti").select("_doc.*")


class StageTables:
    """Removes the working tables of one pipeline stage when the next one starts.

    By then the stage's result is written, and nothing reads them any more. Only
    folders that ``keep`` made for a stage in this process are touched.
    """

    def __init__(self):
        self.done: list[str] = []

    def __call__(self, stage):
        @wraps(stage)
        def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
            for path in self.done:
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
                _made.remove(path)
            before = len(_made)
            result = stage(spark, docs, root)
            self.done = _made[before:]
            return result

        return run
