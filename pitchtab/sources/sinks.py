"""Writers for job outputs.

CSV output keeps text exactly: no trimming, ``"`` doubled inside quoted
fields, '' written as an empty field, LF line ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_partitioned_csv(df: DataFrame, path: str, partition_col: str, replace_partitions: bool = False) -> None:
    """Write ``df`` as CSV under ``path/<partition_col>=<value>/``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); otherwise rows are appended.
    """
    writer = df.write.options(**CSV_OPTIONS).partitionBy(partition_col)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.csv(path)
