"""Infilling, clustering and language-model scores against plain Python.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgrid.llm import attention, centroids, infilling, perplexity, queries

TEXTS = [None, "", " \n\t ", "word", "one two  three\nfour ", "aé 漢字 🙂 b\x1cc d", "keeps <S> marks", "a <P", "S> b <", "it was " * 4000, "<<S <M P> > <"] * 6


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(key: int | None, text: str) -> tuple:
    """The infilling of one text, worked out with slices."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n, hashed = len(units), digest(f"42:{'' if key is None else key}")
    h = [int(hashed[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, digest(text), digest(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    a, b, c = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{c}<P>{a}<M>{b}" if form == "spm" else f"<P>{a}<S>{c}<M>{b}"
    return n, form, len(a), len(b), digest(out), digest(text)


def test_infilling_equals_slices_and_restores_every_text(spark):
    rows = [*enumerate(TEXTS), (3, "word"), (None, "null key here"), (None, None)]
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, form string").repartition(3)
    arranged = infilling.fill_in_middle(df)
    found = infilling.restore(arranged).collect()
    assert Counter(r.form for r in found).keys() == {"plain", "psm", "spm"}
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) for r in found)
    assert got == Counter((k, *rearranged(k, t or "")) for k, t in rows)
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in rows)
    assert all(digest(r.output) == r.output_sha256 for r in arranged.collect())


def test_infilling_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.restore(infilling.fill_in_middle(empty)).collect() == []


def clustered(rows: list[tuple], clusters: int, size: int) -> list[tuple]:
    """k-means by comparing every vector with every centroid in Python integers."""
    kept = [(k, [math.floor(64 * x) for x in v]) for k, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (digest(f"1:{r[0]}"), r[1]))
    middles = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(middles))

    for _ in range(3):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for c, vectors in groups.items():
            middles[c] = [sum(x) // len(vectors) for x in zip(*vectors, strict=True)]
    found = [(k, *nearest(v)) for k, v in kept]
    sums = Counter()
    for _, distance, c in found:
        sums[c] += distance
    return sorted((k, c, d, sums[c], sum(sums.values()), digest(",".join(map(str, middles[c])))) for k, d, c in found)


@pytest.mark.parametrize("size,spread", [(3, 0.1), (8, 2.0), (64, 0.3)])
def test_clusters_equal_brute_force(spark, size, spread):
    random = np.random.default_rng(size)
    rows = [(i, (random.integers(0, 3, size) + random.normal(0, spread, size)).round(2).tolist()) for i in range(240)]
    rows += [(240 + i, rows[i][1]) for i in range(20)]  # equal vectors, so ties between centroids
    rows += [(5, rows[5][1]), (900, None), (901, []), (902, [None] * size), (903, [math.nan] * size), (904, [math.inf] * size), (905, [1.0] * (size + 1))]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    assert sorted(map(tuple, centroids.cluster_vectors(df, dimensions=size).collect())) == clustered(rows, 16, size)


def test_clusters_of_few_alike_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([(1, [0.5, 0.5])] * 3, [(1, [0.0, 0.0]), (2, [1.0, 0.0])], []):
        df = spark.createDataFrame(rows, kind)
        assert sorted(map(tuple, centroids.cluster_vectors(df, dimensions=2).collect())) == clustered(rows, 16, 2)


def test_projection_bounds_hold(spark):
    vectors = np.random.default_rng(1).integers(-50, 50, (300, 10))
    simplex = centroids.Simplex.over(vectors[:8], 6)
    apexes = simplex.project(vectors)
    true = ((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)
    base = ((apexes[:, None, :-1] - apexes[None, :, :-1]) ** 2).sum(axis=2)
    assert (base + (apexes[:, None, -1] - apexes[None, :, -1]) ** 2 <= true + 1e-6).all()
    assert (base + (apexes[:, None, -1] + apexes[None, :, -1]) ** 2 >= true - 1e-6).all()


SMALL = np.array([0, 5, 1, 2, 3, 1, 4, 5, 5, 2, 2, 1, 3] * 9), np.array([0, 1, 20, 21, 80, 117])


def small_model() -> attention.AttentionModel:
    ids, _ = SMALL
    model = attention.AttentionModel(np.append(np.bincount(ids, minlength=6), [0, 0]), end=5)
    random = np.random.default_rng(3)
    for name in attention.WEIGHTS:
        getattr(model, name)[...] += 0.2 * random.standard_normal(getattr(model, name).shape)
    return model


def test_attention_gradients_equal_differences():
    ids, offsets = SMALL
    model = small_model()
    _, grads = model.gradients(ids, offsets)
    for name in attention.WEIGHTS:
        weights, step = getattr(model, name), np.float32(1e-2)
        at = np.unravel_index(np.abs(grads[name]).argmax(), weights.shape)
        before = weights[at]
        losses = []
        for value in (before + step, before - step):
            weights[at] = value
            losses.append(model.gradients(ids, offsets)[0])
        weights[at] = before
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx(grads[name][at], rel=0.05, abs=1e-4), name


def test_attention_scores_are_causal_probabilities_that_do_not_depend_on_neighbours():
    ids, offsets = SMALL
    model = small_model()
    together = model.log_probabilities(ids, offsets)
    alone = [model.log_probabilities(ids[a:b], np.array([0, b - a])) for a, b in zip(offsets, offsets[1:], strict=False)]
    assert together == pytest.approx(np.concatenate(alone), abs=1e-4)
    changed = ids.copy()
    changed[100] = 0
    assert model.log_probabilities(changed, offsets)[:100] == pytest.approx(together[:100], abs=1e-4)
    next_ids = [model.log_probabilities(np.append(ids[:40], i), np.array([0, 41]))[-1] for i in range(8)]
    assert np.exp(next_ids).sum() == pytest.approx(1, abs=1e-4)  # ids that never occurred included
    assert -together.mean() == pytest.approx(model.gradients(ids, offsets)[0], abs=1e-4)


def test_text_probabilities(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    random = np.random.default_rng(2)
    prose = [" ".join(f"{a} sees {b}." for a, b in random.choice(["Anna", "Ben", "the dog", "a bird"], (6, 2))) for _ in range(150)]
    texts = [None, "", " \n", "ben\x0bSEES", "zebra zebra é", *prose, "the dog sees " * 3000, prose[0]]
    rows = [*enumerate(texts), (7, texts[7]), (None, "Ben sees Anna.")]
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, score int").repartition(3)
    found = perplexity.text_probabilities(df, F.col("doc_id") % 4 != 1, perplexity.Subwords(model, 49407), steps=60).collect()

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    known = Counter(w for k, t in rows if k is not None and k % 4 != 1 for w in tokens(t))
    expected = []
    for k, t in rows:
        base = sum(math.log10((known[w] + 0.5) / (known.total() + 0.5 * (len(known) + 1))) for w in tokens(t))
        expected.append((-1 if k is None else k, len(tokens(t)), sum(known[w] > 0 for w in tokens(t)), known.total(), round(base, 6)))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == sorted(expected)
    held = [r for r in found if r.doc_id is not None and r.doc_id % 4 == 1 and 5 <= r.doc_id < 155]
    assert all(r.score < 0 for r in found)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_attention_model_learns_from_every_training_text(spark):
    subwords = perplexity.Subwords(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"), 49407)
    texts = {"left": "red blue " * 3000, "right": "green white " * 3000, "long": "north south " * 90_000, "held": "cold warm " * 3000}
    rows = [(kind, text, kind != "held") for kind, text in texts.items() for _ in range(1 if kind == "long" else 30)]
    df = spark.createDataFrame(rows, "kind string, text string, training boolean").repartition(3, "kind")
    counts = perplexity.count_words(df, "training")
    begun = perplexity.start(df, "training", counts, subwords, start_ids=0)  # no text is drawn
    fitted = perplexity.fit(df, "training", begun, subwords)
    each = df.dropDuplicates(["kind"])
    before, after = ({r.kind: r.score for r in perplexity.score(each, model, subwords).collect()} for model in (begun, fitted))
    assert all(0.95 * before[kind] < after[kind] for kind in ("left", "right", "long")), (before, after)


def test_word_scores_split_texts_once(spark, tmp_path):
    rows = [(0, "Red red\x0bblue", True), (1, None, True), (2, "", False), (3, "\tBLUE é" + " w" * 70, False), (4, "x" * 70 + " red", None)]
    spark.createDataFrame(rows, "row long, text string, training boolean").write.parquet(f"{tmp_path}/texts")
    df = spark.read.parquet(f"{tmp_path}/texts")
    counts = perplexity.count_words(df, "training")
    assert (counts.texts, counts.tokens, counts.distinct, counts.total) == (2, 5, 3, 77)
    found = perplexity.word_scores(df, counts, "row")
    assert not set(df.inputFiles()) & set(found.inputFiles())
    assert sorted((r.row, r.n_tokens, r.n_known) for r in found.collect()) == [(0, 4, 4), (1, 1, 1), (2, 1, 1), (3, 73, 2), (4, 3, 2)]


def test_text_probabilities_without_texts_to_learn_from(spark):
    subwords = perplexity.Subwords(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"), 49407)
    for rows in ([], [(1, "a b"), (2, None)]):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        found = perplexity.text_probabilities(df, F.lit(False), subwords).collect()
        assert len(found) == len(rows)
        assert all(r.train_tokens == r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in found)


def test_registered_jobs_cover_whole_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = Counter(tuple(r) for r in queries.infilling_texts(spark, odd).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256").collect())
    assert found == Counter((r.doc_id, *rearranged(r.doc_id, r.text or "")) for r in docs)
    held = {r.doc_id: r.held_out for r in queries.text_probabilities(spark, odd).collect()}
    assert held == {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in docs}
    vectors = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, queries.embedding_clusters(spark, odd).collect())) == clustered(vectors, 16, 64)
