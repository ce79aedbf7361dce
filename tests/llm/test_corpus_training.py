"""Chat windows, source mixing, vector search, graph components and the whole pipeline."""

import random
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from cohortlab.llm.chat_format import chat_digests, chat_windows, escape, read_window, unescape
from cohortlab.llm.components import connected_components
from cohortlab.llm.mixing import repeat_documents, training_blocks
from cohortlab.llm.vector_search import nearest_vectors


def test_escaping_is_reversible_and_leaves_no_marks():
    picks = random.Random(1)
    for _ in range(300):
        text = "".join(picks.choices(["<", "|", "\\", "<|end|>", "a", "\n", ">"], k=12))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_windows_keep_every_turn_and_learn_each_answer_once(spark):
    # Made-up conversations.
    turns = [(1, 0, "system", "Be kind. <|end|>")]
    turns += [(1, i, ["assistant", "user"][i % 2], f"turn {i} " + "word " * (5 * i % 60)) for i in range(1, 60)]
    turns += [(2, 0, None, None), (2, None, "assistant", "long " * 500), (2, 0, None, None), (3, 1, "user", "")]
    windows = defaultdict(list)
    for r in sorted(chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 200, 60).collect()):
        windows[r.conv_id].append(r)
    read = [turn[:2] for w in windows[1] for turn in read_window(w.text, w.n_repeated)]
    assert read == [t[2:] for t in turns[:60]]
    learnt = [unescape(w.text[s.start : s.end]) for w in windows[1] for s in w.loss]
    assert learnt == [t[3] for t in turns[:60] if t[2] == "assistant"]
    assert len(windows[1]) > 5 and all(w.text.startswith(windows[1][0].text[:20]) for w in windows[1])
    assert len(windows[2]) == 2 and len(windows[3]) == 1
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_sources_are_repeated_within_the_limit_and_blocks_are_even(spark):
    rows = [(i, "a b c d e", None if i % 50 == 0 else "big" if i % 5 else "small", 3) for i in range(5000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    copies = repeat_documents(documents)
    found = copies.select("document.doc_id", "document.source", F.col("copy"), F.lit(5).cast("long").alias("tokens")).collect()
    assert {r.doc_id for r in found} == set(range(5000))
    passes = {s: n / Counter(r[2] for r in rows)[s] for s, n in Counter(r.source for r in found).items()}
    assert passes["big"] == 1 and 1 < passes["small"] < passes[None] <= 2.01
    blocks = defaultdict(Counter)
    for r in training_blocks(spark.createDataFrame(found, "doc_id long, source string, copy long, tokens long"), 3000).collect():
        blocks[r.block][r.source] += r.tokens
    for source in passes:
        assert max(b[source] for b in blocks.values()) - min(b[source] for b in blocks.values()) <= 10
    assert repeat_documents(documents.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    draws = np.random.default_rng(3)
    vectors = [[float(x) for x in row] for row in draws.normal(0, 0.3, (300, 8))] + [[0.5] * 8] * 40
    odd = [None, [float("nan")] * 8, [None] * 8, [float("inf")] * 8]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 256)
    found = defaultdict(list)
    for r in sorted(nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()):
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, len(vectors), 20):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in scores]
    assert len(found) == len(range(0, len(vectors), 20))
    assert nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    repeated = nearest_vectors(table.unionByName(table.where("vec_id = 0")), F.col("vec_id") == 0).orderBy("rank")
    assert [(r.vec_id, r.score) for r in repeated.collect()] == found[0]
    with pytest.raises(ValueError):
        nearest_vectors(table.selectExpr("vec_id", "transform(embedding, x -> double(x) * 1e9) AS embedding"), F.lit(True))
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("pairs", [[], [(5, 5)], [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95)], [(7, i) for i in range(200, 240)]])
def test_components(spark, pairs):
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    root = {n: n for pair in pairs for n in pair if pair[0] != pair[1]}
    for a, b in pairs * len(root):
        if a != b:
            root[a] = root[b] = min(root[a], root[b])
    assert found == root


def test_pipeline_judges_documents_without_an_id_and_repeated_ones(spark, scratch):
    picks = random.Random(4)
    prose = lambda: " ".join(f"{a}{b}" for a, b in zip(picks.choices("abcdefgh", k=90), picks.choices(range(100), k=90)))
    long, other = prose(), prose()
    rows = [(None, "too short"), (None, None), (None, long), (None, other), (3, long), (4, "short"), (4, other + " more"), (5, prose()), (5, "short again")]
    docs = spark.createDataFrame([(i, text, "en") for i, text in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    good = corpus_pipeline.drop_low_quality(spark, docs, scratch)
    assert sorted(good.collect(), key=repr) == sorted([(None, long, "en"), (None, other, "en"), (3, long, "en")], key=repr)
    kept = corpus_pipeline.drop_near_duplicates(spark, good, scratch).collect()
    assert len(kept) == 2 and {r.text for r in kept} == {long, other}


def test_pipeline_packs_what_its_stages_keep(spark):
    folder = data_dir("sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}
    assert 0 < docs.select("doc_id").distinct().count() < documents.count()
