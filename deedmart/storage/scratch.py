"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from deedmart.storage.files import ManagedFolder
from deedmart.storage.parquet import write_parquet

_to_release: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "to_release", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedmart-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under this application's subfolder of the shared folder."""
    folder = ManagedFolder(
        spark,
        f"{shared_folder(spark)}/deedmart-{spark.sparkContext.applicationId}",
        label,
    )
    if (scratch_folders := _to_release.get()) is not None:
        scratch_folders.append(folder)
    return folder.path


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. DataFrames backed by them become unreadable."""
    scratch_folders: list[ManagedFolder] = []
    token = _to_release.set(scratch_folders)
    try:
        yield
    finally:
        _to_release.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch folders it created."""
    folder = new_folder(spark, "step")
    with releasing_scratch():
        df = build_df()
        write_parquet(df, folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once and read them back from Parquet.

    This truncates the lineage like a checkpoint, and also gives downstream reads column pruning and accurate sizes.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "step")
    write_parquet(rows, folder, partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, which only requires reading the Parquet footers."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in a row-based format, which suits values too large for columnar batches."""
    folder = shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
