"""Season statistics CSV files read straight from a folder.

Produces the ``archive_files`` layout (path, file_name, saved_at, content)
from files on any Spark-readable storage: each file is read whole
(``wholetext``), with its path, name and modification time from the file
source's metadata. The archive operators then run unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_archive_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    files = spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
    meta = F.col("_metadata")
    return files.select(
        meta.getField("file_path").alias("path"),
        F.url_decode(F.substring_index(meta.getField("file_path"), "/", -1)).alias("file_name"),
        meta.getField("file_modification_time").cast("timestamp_ntz").alias("saved_at"),
        F.col("value").alias("content"),
    )
