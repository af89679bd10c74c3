"""Ready-to-run jobs over a folder of corpus tables, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diarylake.llm.fill_in_middle import fill_in_middle, restore_texts
from diarylake.llm.language_id import fit_languages, identify_languages
from diarylake.llm.language_model import score_texts
from diarylake.llm.mixing import mix_sources
from diarylake.llm.near_duplicates import near_duplicates
from diarylake.llm.neighbours import nearest_neighbours
from diarylake.llm.packing import pack_documents
from diarylake.llm.quality import judge_quality
from diarylake.llm.resampling import resample
from diarylake.llm.sampling import fold
from diarylake.llm.token_counts import count_tokens
from diarylake.llm.token_store import read_token_store, write_token_store
from diarylake.llm.toxicity import fit_toxicity, score_toxicity
from diarylake.llm.warc import read_pages, write_warc
from diarylake.session import work_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a keyed binary store and check-sum what it gives back."""
    folder = work_folder(spark, "token-store")
    write_token_store(table(spark, data_dir, "documents"), folder, word_tokenizer(), end_id=2)
    return read_token_store(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens at most."""
    packed = pack_documents(table(spark, data_dir, "documents"), word_tokenizer(), end_id=1, context=2048)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a weighted mix of the sources takes each document."""
    mixed = mix_sources(table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality facts of every document, a plain rule of thumb, and the voted verdict."""
    judged = judge_quality(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("good")).drop("good")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), width=4, percent=80)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a public 32,000-piece vocabulary."""
    return count_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models fitted on three quarters of them."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    found = identify_languages(docs.select("doc_id", "held_out", "text"), fit_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_fits")


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit_toxicity(labels, docs))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document under a hidden Markov model of nine tenths of them."""
    return score_texts(table(spark, data_dir, "documents"), held_out=fold(F.col("doc_id"), 10) == 0)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archive files and report what these hold."""
    folder = work_folder(spark, "archive")
    write_warc(table(spark, data_dir, "pages"), folder)
    return read_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that read like the benchmark."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=25)


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for filling in a missing middle, and check-sum the texts restored from that."""
    rearranged = restore_texts(fill_in_middle(table(spark, data_dir, "documents")))
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"),
    )
