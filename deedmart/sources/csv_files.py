"""CSV reader and writer with lossless round trips.

Every file has a header. Nulls are written as empty fields and empty strings as ``""``. Embedded quotes are
escaped by doubling. Backslashes and leading or trailing whitespace are preserved.
"""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedmart.storage import files

# Matches Spark's export output: part files, output committer files and their checksums.
_EXPORT_FILE = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``rows`` as a folder of CSV files, replacing an earlier export.

    Raises:
        FileExistsError: If the folder holds anything but an export, which replacing it would destroy.
    """
    spark = df.sparkSession
    if files.is_file(spark, output_dir):
        raise FileExistsError(f"{output_dir} is a file, not an earlier export")
    if unexpected_files := [
        name
        for name in files.find_paths(spark, output_dir, "*")
        if not _EXPORT_FILE.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{output_dir} is not an earlier export: it holds {unexpected_files[0]}"
        )
    df.write.options(**_DIALECT).csv(
        output_dir, mode="overwrite", nullValue="", emptyValue='""', lineSep="\n"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read a CSV file or directory, mapping columns by position. A row that doesn't match the schema fails the job.

    Pass ``line_end=None`` to auto-detect the line separator in files written by other tools.
    """
    # Spark replaces an empty field with nullValue, then converts every string equal to nullValue to null.
    # A random sentinel that appears in no file keeps quoted empty strings distinct from nulls.
    reader = spark.read.options(
        **_DIALECT,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid4().hex,
        emptyValue="",
    )
    return reader.csv(path, schema, lineSep=line_end)
