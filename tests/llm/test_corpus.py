"""Corpus operators on small tables built here, odd rows included."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, mix_to_weights
from diarylake.llm import encoding
from diarylake.llm.components import connected_components
from diarylake.llm.jobs import word_tokenizer
from diarylake.llm.language_id import fit_languages, identify_languages
from diarylake.llm.language_model import score_texts
from diarylake.llm.mixing import mix_sources
from diarylake.llm.near_duplicates import near_duplicates
from diarylake.llm.neighbours import nearest_neighbours
from diarylake.llm.packing import pack_documents
from diarylake.llm.quality import judge_quality
from diarylake.llm.sampling import bounded_sample
from diarylake.llm.token_counts import count_tokens
from diarylake.llm.token_store import read_token_store, write_token_store
from diarylake.llm.toxicity import fit_toxicity, score_toxicity
from diarylake.session import work_folder

# Made-up texts: plain, repeated, shouted, without letters, very long, empty and missing.
WORDS = [f"word{i % 97} item{i % 89}" for i in range(40)]
TEXTS = [
    " ".join(WORDS), " ".join(WORDS[:39] + ["changed"]), " ".join(WORDS), "Ünïcode <|endoftext|> don't STOP", "12 34 !!",
    "spam spam " * 200, "a b\x0b\x0cc\n\n a b", "x" * 5_000, "", None, "the cat sat on the mat " * 3_000,
]
SCHEMA = "doc_id long, text string, lang string, source string, score double, kept boolean"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], None, None) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id here", "en", "a", 1.0, True), (3, TEXTS[3], "de", "a", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _encoded(text, end):
    return Tokenizer.from_file(word_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]


def test_token_store_round_trip(spark, docs, empty):
    folder = work_folder(spark, "test-store")
    write_token_store(docs, folder, word_tokenizer(), end_id=2)
    rows = read_token_store(spark, folder).sort("start").collect()
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in rows], key=lambda i: (i is not None, i))
    assert len(rows) == docs.count() and rows[0].start == 0
    assert all(b.start == a.start + a.n_tokens for a, b in zip(rows, rows[1:]))
    for r in rows[1:]:
        assert np.frombuffer(r["ids"], "<u4").tolist() == _encoded(TEXTS[r.doc_id], 2)
    found = read_token_store(spark, folder, keys=[3, 9, 12345]).collect()
    assert sorted(r.doc_id for r in found) == [3, 3, 9]
    nothing = work_folder(spark, "test-store")
    write_token_store(empty, nothing, word_tokenizer(), end_id=2)
    assert read_token_store(spark, nothing).count() == 0


def _ids(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    encoder, asked = encoding.WordEncoder(word_tokenizer()), []
    ask = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: asked.append(text) or ask(text))
    _ids(encoder, ["harbour lantern."])
    assert "harbour" in "".join(asked)
    asked.clear()
    texts = ["harbour. lantern", "harbour, lantern!?", "lantern... harbour)"]
    assert _ids(encoder, texts) == [_encoded(t, 2)[:-1] for t in texts]
    assert not any("harbour" in t or "lantern" in t for t in asked)


def test_words_in_use_are_remembered_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 20)
    encoder, asked = encoding.WordEncoder(word_tokenizer()), []
    ask = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: asked.append(text) or ask(text))
    for i in range(12):
        text = "harbour " + " ".join(f"item{i}x{j}" for j in range(8))
        assert _ids(encoder, [text]) == [_encoded(text, 2)[:-1]]
    assert sum("harbour" in t for t in asked) == 1
    assert len(encoder._known) + len(encoder._older) < 60


def test_ids_of_odd_characters_before_punctuation():
    # Made-up words: letters, marks, signs and digits of several scripts before all kinds of endings.
    stems = ["a", "É", "e\u0301", "\u0301", "İ", "ß", "€", "²", "7", "中", "ไม้", "\U0001f600", "\x01", "x\x01", "don't", "<|endoftext|>"]
    texts = [f"{stem}{end} {end}{stem}" for stem in stems for end in (".", "'", "'s", "|>", "!?", "_", "...", "\u0338", "=\u0338")]
    assert _ids(encoding.WordEncoder(word_tokenizer()), texts) == [_encoded(t, 2)[:-1] for t in texts]


def test_packing_places_every_id_once(docs, empty):
    pieces = pack_documents(docs.where("doc_id <> 3"), word_tokenizer(), end_id=1).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for doc_id, own in by_doc.items():
        ids = [i for p in sorted(own, key=lambda p: p.start) for i in np.frombuffer(p["ids"], "<u4").tolist()]
        assert ids == _encoded(TEXTS[doc_id], 1) and own[0].doc_tokens == len(ids)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        total = sum(p.length for p in own)
        assert total <= 2048 and total & (total - 1) == 0 and total == own[0].window
    assert pack_documents(empty, word_tokenizer(), end_id=1).count() == 0


def test_mix_comes_near_its_targets(spark, docs, empty):
    many = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 50))").alias("text"), F.expr("if(id % 3 = 0, 'a', 'b')").alias("source")
    )
    for row in mix_sources(many).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")
    ).collect():
        assert abs(row.taken - row.target) < 0.01 * row.target and row.most <= 2
    assert mix_sources(docs).count() == docs.count() and mix_sources(empty).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    expected = {i: min([i] + [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]) for i in sets}
    found = near_duplicates(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == expected and expected[1] == expected[2] == 0
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_rows_that_share_an_id_each_add_their_links(spark):
    # Made-up texts: each id below 20 has two, and another document is close to each.
    text = lambda n, last: " ".join([f"w{n}x{k}" for k in range(40)] + [last])
    rows = [(i, text(2 * i + side, "one")) for i in range(20) for side in (0, 1)]
    rows += [(100 + n, text(n, "two")) for n in range(40)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 80 and all(r.component_id == (r.doc_id if r.doc_id < 20 else (r.doc_id - 100) // 2) for r in found)


@pytest.mark.parametrize("stage", [drop_near_duplicates, mix_to_weights])
def test_stages_keep_their_rows_when_files_are_split_anew(spark, stage):
    folder = work_folder(spark, "test-splits")
    # Made-up texts; every fourth is the same.
    text = F.expr("if(id % 4 = 0, 'the same few words once more', concat_ws(' ', transform(sequence(1, 9), k -> hash(id, k))))")
    docs = spark.range(0, 80, 1, 8).select(F.col("id").alias("doc_id"), text.alias("text"), F.expr("if(id % 3 = 0, 'a', 'b')").alias("source"))
    docs.write.parquet(folder)
    splits = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(splits, 1)
        kept = stage(spark, spark.read.parquet(folder), folder)
        before = sorted(r.doc_id for r in kept.select("doc_id").collect())
        spark.conf.set(splits, 100)
        after = sorted(r.doc_id for r in kept.select("doc_id").collect())
    finally:
        spark.conf.unset(splits)
    assert before == after
    if stage is drop_near_duplicates:
        assert len(after) == 61 and sum(i % 4 == 0 for i in after) == 1


def test_components_reach_the_smallest_node(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 8)], "a long, b long")
    assert dict(connected_components(edges).collect()) == {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7}


def test_neighbours_with_ties_and_unusable_vectors(spark):
    random = np.random.default_rng(1)
    rows = [(i, random.normal(size=8).tolist()) for i in range(300)]
    rows[7] = (7, rows[6][1])
    rows += [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [1.0, None] * 4), (480, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5, recall=1)
    got = {}
    for r in found.sort("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    vectors = {i: np.array(v) for i, v in rows[:300]}
    assert got == {
        q: sorted((i for i in vectors if i != q), key=lambda i: (-(vectors[i] * vectors[q]).sum(), i))[:5] for q in range(0, 300, 20)
    }


def test_quality_facts_match_brute_force(docs, empty):
    for r in judge_quality(docs).where("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        words = text.encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = {w: windows.count(w) if len(windows) < 1_000 else 2 for w in set(windows)}
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.word_chars == sum(len(w.decode()) for w in words) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
    assert judge_quality(empty).count() == 0


def test_likelihood_baseline_and_unseen_words(docs, empty):
    rows = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    held = {r.doc_id: r.held_out for r in rows if r.doc_id is not None}
    assert held == {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in held}
    assert score_texts(empty, F.lit(False)).count() == 0


def test_first_words_are_learned_where_texts_begin(spark):
    # Made-up texts of one opening word and many others.
    rows = [(i, "opening" + " filler" * 35) for i in range(300)] + [(1_000, "opening filler filler"), (1_001, "filler filler filler")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 1_000, turns=15).collect()}
    assert score[1_000] > score[1_001] + 1


def test_languages(spark, docs, empty):
    # Made-up training lines in two languages.
    lines = {"en": "the weather is nice and the birds are singing", "de": "das wetter ist schön und die vögel singen heute"}
    labelled = spark.createDataFrame([(i, lines[k], k) for i in range(40) for k in lines], "doc_id long, text string, lang string")
    model = fit_languages(labelled)
    asked = spark.createDataFrame([("the singing birds",), ("die schönen vögel",), ("12 !",), (None,)], "text string")
    assert [r.lang_pred for r in identify_languages(asked, model).collect()] == ["en", "de", "und", "und"]
    assert identify_languages(docs, model).count() == docs.count() and identify_languages(empty, fit_languages(empty)).count() == 0


def test_languages_are_learned_from_rows_without_ids(spark):
    # Made-up training lines in two languages, more than the sample takes.
    lines = {"en": "the weather is nice and the birds are singing", "de": "das wetter ist schön und die vögel singen heute"}
    rows = [(None, line, lang) for lang, line in lines.items() for _ in range(2_000)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sampled_texts=200)
    assert model.languages == ["de", "en"] and model.limit < 100


def test_samples_are_bounded_whatever_rows_share(spark):
    # Made-up rows that are all alike.
    rows = spark.range(0, 20_000, 1, 4).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a").alias("text"), F.lit("en").alias("lang"))
    sample = bounded_sample(rows, "lang", 1_000)
    assert 850 < sample.count() < 1_150 and 50 < sample.where("held").count() < 150


def test_toxicity_learns_words_and_beginnings(spark, docs, empty):
    # Made-up insults stand for toxic text, one in each.
    insults = {0: "idiot", 4: "grobian"}
    rows = [(i, f"some plain text number{i} " + insults.get(i % 8, "") + ("heit" if i % 16 == 4 else ""), int(i % 4 == 0)) for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, "what an Idiot!"), (2, "grobianisch"), (3, "plain text"), (4, None)], "doc_id long, text string")
    assert [r.score >= 0.5 for r in score_toxicity(asked, model).sort("doc_id").collect()] == [True, True, False, False]
    assert score_toxicity(docs, model).count() == docs.count()
    assert score_toxicity(empty, fit_toxicity(empty.withColumn("toxic", F.lit(1)))).count() == 0


def test_toxicity_follows_the_true_share_in_a_sample(spark):
    # Made-up texts: one in twenty is toxic, and half of those hold the made-up insult, as do a few clean ones.
    insult = lambda i: "grobian" if i % 40 == 0 or i % 1_000 == 1 else ""
    rows = [(i, f"plain text number{i} {insult(i)}", int(i % 20 == 0)) for i in range(8_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    whole, sampled = (fit_toxicity(labelled, sampled_texts=most).score(pa.array(["plain text"]))[0] for most in (8_000, 400))
    assert whole < 0.1 and abs(sampled - whole) < 0.02


def test_token_counts_of_odd_texts(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert found[8] == found[9] == 0 and found[5] == 400 * (found[5] // 400) > 0
    assert count_tokens(empty, path).count() == 0
