"""Intermediate results on shared storage."""

from __future__ import annotations

import re
from functools import lru_cache
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.store import shared_folder

_MADE: set[str] = set()


def written(df: DataFrame, name: str, by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to a new folder on the cluster's shared storage, with a subfolder for each value
    of the columns ``by``, and return its path."""
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid4().hex}/{name}"
    df.write.partitionBy(*by).parquet(path)
    _MADE.add(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a new folder and read back.

    This cuts the lineage: after a lost executor, later steps read the files again and
    never repeat the work behind them, and every reader sees the same rows. The folder can
    be deleted once the results that read it have been written.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``written`` made in this process, once nothing reads it any more."""
    if path not in _MADE:
        raise ValueError(f"not written here: {path}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _MADE.remove(path)


@lru_cache(maxsize=4)
def open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system of a shared ``folder``, and the folder's path there, for tasks that read or
    write files themselves."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", folder)))
