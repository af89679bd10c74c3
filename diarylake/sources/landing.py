"""Readers for data as it lands: nested documents and flat store snapshots."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from diarylake.schema import ARRIVED_DOC_SCHEMA, BASE_SCHEMAS, STORE_FILE_NAMES, Tables


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types; absent ones are NULL."""
    have = {c.lower() for c in df.columns}
    return df.select(
        *[
            (F.col(f.name) if f.name.lower() in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_documents_table(spark: SparkSession, path: str) -> DataFrame:
    """Nested diary documents stored as a Parquet table (one document per row)."""
    return conform(spark.read.parquet(path), ARRIVED_DOC_SCHEMA)


def read_documents_json(spark: SparkSession, path: str, multiline: bool = False,
                        user_id: str | None = None) -> DataFrame:
    """Nested diary documents stored as JSON, one per line (or one per file).

    ``user_id`` names the account of documents that don't name their own.

    The fixed schema keeps open-ended parts as maps; malformed documents are
    flagged in ``_corrupt_record`` rather than failing the scan.
    """
    schema = StructType([*ARRIVED_DOC_SCHEMA.fields, StructField("_corrupt_record", StringType())])
    docs = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("multiLine", multiline)
        .json(path)
    )
    return docs if user_id is None else docs.withColumn("user_id", F.coalesce("user_id", F.lit(user_id)))


def read_flat_tables(spark: SparkSession, folder: str) -> Tables:
    """The five store tables from flat Parquet files named ``stored_<table>.parquet``."""
    parts = {}
    for member, file_name in STORE_FILE_NAMES.items():
        df = spark.read.parquet(os.path.join(folder, f"{file_name}.parquet"))
        fixed = [f.name for f in BASE_SCHEMAS[member].fields]
        extra = [c for c in df.columns if c not in fixed]
        parts[member] = df.select(*[c for c in fixed if c in df.columns], *extra)
    return Tables(**parts)


def read_doc_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw landing lines: ``source_file, line_no, received_at, body``."""
    return spark.read.parquet(path).select("source_file", "line_no", "received_at", "body")
