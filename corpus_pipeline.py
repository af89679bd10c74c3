"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and returns those
that it keeps, with all their columns; the last returns the packed pieces.
Whatever the columns are called, they keep their values.  NULL texts count as empty,
texts of any length are read whole, repeated rows are documents of their own
unless a stage says otherwise, and an empty table stays one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diarylake.llm.jobs import table, word_tokenizer
from diarylake.llm.language_id import fit_languages, identify_languages
from diarylake.llm.mixing import mix_sources
from diarylake.llm.near_duplicates import near_duplicates
from diarylake.llm.packing import pack_documents
from diarylake.llm.quality import keep_good
from diarylake.llm.storage import written


def _aside(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns within ``others``, where they clash with none that a stage adds."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def _back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents as they were before :func:`_aside`."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in columns])


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """Documents, columns set aside, with a ``row`` number each, as ids may be missing or repeat.

    They are written with their numbers, which would otherwise change with the
    splits of the files whenever executors come or go between two jobs.
    """
    return written(_aside(docs).withColumn("row", F.monotonically_increasing_id()), name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that read like none of the languages in ``lang``.

    If no document names its language, nothing can be judged and all are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    return _back(identify_languages(_aside(docs), model).where("lang_fits"), docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules, weighed by their accuracy, find bad."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles, repeated rows included."""
    rows = _numbered(docs, "numbered-near-duplicates")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), width=5, percent=80)
    # Written first, so that Spark knows its size when it plans the join.
    dropped = written(found.where("not kept").select(F.col("doc_id").alias("row")), "dropped-near-duplicates")
    return _back(rows.join(dropped, "row", "left_anti"), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares of words follow their weights."""
    rows = _numbered(docs, "numbered-mixing")
    copies = mix_sources(rows.select(F.col("row").alias("doc_id"), "text", F.col("others.source").alias("source")))
    copies = copies.where("copies > 0").select(F.col("doc_id").alias("row"), "copies")
    repeated = rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return _back(repeated, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids at most."""
    return pack_documents(docs, word_tokenizer(), end_id=1)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing what each one keeps."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
