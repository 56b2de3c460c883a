"""The shared Parquet writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite all of ``folder`` with ``rows``, regardless of the session's partition overwrite mode.

    Dictionary encoding is disabled for bigint columns, which hold high-cardinality keys and positions. Parquet
    would build a dictionary for each only to fall back to plain encoding, costing about half the write time.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in rows.dtypes
        if dtype == "bigint"
    }
    writer = rows.write.options(**encoding_options, partitionOverwriteMode="static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by) or None)
