"""Intermediate tables written to the shared checkpoint folder.

A written table cuts the lineage, so a lost executor costs only a reread, and
a costly step runs once however many later steps read it.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from diarylake.session import work_folder
from diarylake.sources.files import Files

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` below the checkpoint folder and return the table read back."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    table = df.sparkSession.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` returned and that nothing still to be computed reads."""
    for table in tables:
        Files(table.sparkSession).delete_own(_folders.pop(table))
