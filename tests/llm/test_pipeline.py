"""The pipeline's stages on documents with odd rows and columns named like their own."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from diarylake.llm.storage import written
from diarylake.session import work_folder

CLASHING = {"copies": "int", "row": "string", "others": "double", "copy": "string", "lang_fits": "string", "set": "int", "quality": "int", "doc": "int"}


def _documents(spark):
    # Made-up prose in two languages, with copies and odd texts.
    draw = random.Random(5)
    words = {"en": "the weather was nice and all birds were singing in old trees near our house by the river".split(),
             "de": "das wetter war schön und alle vögel sangen in alten bäumen nahe unserem haus an dem fluss".split()}
    texts = [(" ".join(draw.choices(words[lang], k=60)) + ".", lang) for lang in words for _ in range(60)]
    texts += [texts[0]] * 3 + [("", "en"), (None, "en"), ("12 34", None), (texts[1][0], None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, text, lang, "ab"[i % 2] if i % 5 else None, None) for i, (text, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, schema)
    return docs.select("*", *[F.col("doc_id").cast(kind).alias(name) for name, kind in CLASHING.items()])


def test_extra_columns_keep_their_values(spark):
    docs = _documents(spark)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, ""), "test-stage")
        assert docs.columns == columns, name
        rows = docs.collect()
        assert len(rows) > 20, name
        assert all(float(r[c]) == r.doc_id for r in rows for c in CLASHING), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in rows}


def test_run_over_a_folder_and_over_nothing(spark):
    folder = work_folder(spark, "test-pipeline")
    docs = _documents(spark).drop(*CLASHING)
    docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 20
    nothing = work_folder(spark, "test-pipeline")
    docs.limit(0).write.parquet(f"{nothing}/documents.parquet")
    assert corpus_pipeline.run(spark, nothing).count() == 0
