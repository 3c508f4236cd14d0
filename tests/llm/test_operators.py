"""The training-text operators against brute force, exact round trips and known answers.

All texts are made up for the tests, credentials included.
"""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callgrid.llm import bpe, exact_dedup, jaccard, language, mixing, repeats, secrets, token_files, toxicity, vectors

ODD_TEXTS = [None, "", " \n\t ", "word", "it's  a\n\n test, isn't it? ", "aaaa" * 500, "é漢🙂 \x1c x", "<|endoftext|> a<|endoftext|>", "the cat " * 300, "word", "ends here\n"]


def model(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def odd_texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")


def test_byte_pairs_equal_the_library_and_round_trip(odd_texts):
    known = Tokenizer.from_str(model("byte_bpe_50k.json"))
    coded = bpe.decode(bpe.encode(odd_texts, model("byte_bpe_50k.json")), model("byte_bpe_50k.json")).collect()
    assert len(coded) == len(ODD_TEXTS)
    for row in coded:
        assert row.ids == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_token_files_give_back_every_document(odd_texts):
    known, start = Tokenizer.from_str(model("word_bpe_49k.json")), 0
    for row in token_files.token_file_digests(odd_texts, model("word_bpe_49k.json")).orderBy("doc_id").collect():
        ids = [*known.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_long_words_that_differ_in_a_balanced_way_keep_their_own_tokens(spark):
    first = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [first[:2048], first[2048:], first, first[::-1] + "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    known = Tokenizer.from_str(model("byte_bpe_50k.json"))
    assert {r.doc_id: r.ids for r in bpe.encode(df, model("byte_bpe_50k.json")).collect()} == {i: known.encode(t).ids for i, t in enumerate(texts)}
    known = Tokenizer.from_str(model("word_bpe_49k.json"))
    for row in token_files.token_file_digests(df, model("word_bpe_49k.json")).collect():
        ids = [*known.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_values_of_every_width_survive_packing():
    values = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1], np.uint32)
    for count in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:count]), count) == values[:count]).all()


@pytest.mark.parametrize("memory", [1, 1 << 20])
def test_exact_groups_with_and_without_spilling(spark, memory):
    texts = [*ODD_TEXTS, *(f"text {i % 7}" for i in range(60))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sizes, last = Counter(t or "" for t in texts), {t or "": i for i, t in enumerate(texts)}
    rows = exact_dedup.exact_groups(df, memory=memory).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.keep_id, r.group_size, r.kept) == (last[text], sizes[text], r.doc_id == last[text])
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_row_repeated_with_its_key_is_kept_once(spark):
    df = spark.createDataFrame([(7, "a"), (7, "a"), (None, "a")], "doc_id long, text string")
    assert sum(r.kept for r in exact_dedup.exact_groups(df).collect()) == 1


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 9), None if i % 5 == 4 else "abcd"[i % 5]) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert sorted(got) == sorted(mixing.mix_sources(df.repartition(5)).collect())
    names = {r[0]: r[2] for r in rows}
    taken, target = Counter(), {}
    for r in got:
        assert r.size == r.doc_id % 9 and 0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size
        taken[names[r.doc_id]] += r.taken
        target[names[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))


def test_similar_texts_equal_brute_force(spark):
    base = [f"w{i}" for i in range(40)]
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base[:-1]), " ".join(base[1:]).upper(), " ".join(base[:20]), "one two", "ONE two"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in words]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    for r in jaccard.similar_texts(df, words=4, percent=85).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label[r.doc_id])


def test_only_sets_that_may_be_copies_are_looked_up(spark):
    sets = spark.range(-1_000, 9_000).selectExpr("id", "id % 7 as size", "cast(string(id) as binary) as digest")
    copies = sets.where("id % 20 = 0")
    found = jaccard.possible_copies(sets, copies)
    assert found.where("id % 20 = 0 and not possible").count() == 0
    assert found.where("possible").count() < 1_000
    rest = jaccard.without_copies(sets, copies)
    assert rest.count() == 9_500 and rest.where("id % 20 = 0").count() == 0
    # An id can have several sets, of which only some are copies.
    other = sets.withColumn("size", sets.size + 10)
    assert jaccard.without_copies(other, copies).count() == 10_000


def test_parity_bitmaps_never_rule_out_similar_sets():
    draw, sets = np.random.default_rng(3), []
    base = draw.integers(0, 1 << 63, 900).astype(np.uint64)
    for changed in (0, 10, 60, 70, 400, 900):  # 70 of 900 is the most that a similar set can exchange
        sets.append(np.concatenate([base[changed:], draw.integers(0, 1 << 63, changed).astype(np.uint64)]))
    sets.append(np.concatenate([base, draw.integers(0, 1 << 63, 150).astype(np.uint64)]))  # its bitmap is twice as long
    sizes = np.array([len(s) for s in sets])
    bits, offsets = jaccard.parity_bitmaps(sizes, np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets))
    parities = [bits[a:b].tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
    assert len({len(p) for p in parities}) == 2
    found = set(jaccard.possible_in_group(np.arange(len(sets)), sizes, parities, 85).tolist())
    assert found >= {0, 1, 2, 3, 6} and 5 not in found


def test_secrets_are_found_and_blobs_scanned_once(spark, tmp_path):
    texts = ['password = "hunter22"', "AKIA" + "A1" * 8, "x " + "0a" * 12, "token: abc", None, 'é password = "hunter22"', 'password = "hunter22"']
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    spans = {r.doc_id: r.spans for r in secrets.secret_report(df, ledger).collect()}
    assert spans == {0: "assign:0:20", 1: "access:0:20", 2: "hex:2:26", 3: "", 4: "", 5: "assign:2:22", 6: "assign:0:20"}
    known = secrets.read_ledger(df, ledger).count()
    secrets.update_ledger(df, ledger)
    assert secrets.read_ledger(df, ledger).count() == known == 3 * 6


def test_repeated_passages_equal_brute_force(spark):
    random = np.random.default_rng(1)
    part = "".join(random.choice(list("abcdé "), 90))
    texts = [None, "", part, "x" + part[:60], part[30:] + "y", "ab" * 40, "short", "".join(random.choice(list("pqr"), 200))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw, length = [(t or "").encode() for t in texts], 40
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    for r in repeats.remove_repeats(df, length).collect():
        data = raw[r.doc_id]
        gone = {k for i in range(len(data) - length + 1) if seen[data[i : i + length]] > 1 for k in range(i, i + length)}
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone))


def test_a_header_of_many_texts_is_not_indexed_in_one_task(spark, monkeypatch):
    class SmallIndex(repeats.SuffixArrays):
        def add(self, prints, repeated):
            super().add(prints, repeated)
            if len(self.matched) > 8_000:
                raise MemoryError("too many passages in one task")

    monkeypatch.setattr(repeats, "SuffixArrays", SmallIndex)
    monkeypatch.setattr(repeats, "INDEXED_USES", 20)
    random = np.random.default_rng(2)
    header = "".join(random.choice(list("abcdefgh "), 90))
    own = ["".join(random.choice(list("ijklmnop"), 60)) for _ in range(800)]
    texts = [t[:30] + header + t[30:] for t in own]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in repeats.remove_repeats(df, 40).collect()}
    gone = {}
    seen = Counter(t[i : i + 40] for t in texts for i in range(len(t) - 39))
    for n, t in enumerate(texts):
        gone[n] = {k for i in range(len(t) - 39) if seen[t[i : i + 40]] > 1 for k in range(i, i + 40)}
    assert got == {n: (len(gone[n]), 1, "".join(c for i, c in enumerate(t) if i not in gone[n])) for n, t in enumerate(texts)}


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(2)
    points = np.repeat(random.normal(size=(30, 16)), 4, axis=0) + random.normal(size=(120, 16)) * 0.1
    rows = [(i, p.tolist(), i // 4 % 3) for i, p in enumerate(points)]
    rows += [(120, None, 1), (121, [0.0] * 16, 1), (122, [float("nan")] * 16, 1), (123, points[0].tolist(), None), (124, points[0].tolist(), 0)]
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (np.arange(120)[:, None] // 4 % 3 == np.arange(120) // 4 % 3)
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links == near[i].sum() - 1 + near[i][0] for i in range(120))
    assert got[124].component_id == 0 and all(got[i].n_links == 0 and got[i].kept for i in (120, 121, 122, 123))


def test_near_vectors_are_found_when_most_lists_are_not_probed(spark):
    random = np.random.default_rng(5)
    points = np.repeat(random.normal(size=(1500, 32)), 4, axis=0) + random.normal(size=(6000, 32)) * 0.2
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = int((units @ units.T >= 0.93).sum()) - len(units)
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), probes=4)
    assert 0.9 * links <= sum(r.n_links for r in found.collect()) <= links


def test_rows_that_repeat_a_vector_id_give_one_row_each(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, None, 1), (2, [1.0, 0.0], None)]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(r.vec_id for r in found) == [1, 1, 1, 2, 2]


def test_language_is_right_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify(docs.where("doc_id % 4 = 0"), language.fit(docs.where("doc_id % 4 > 0")))
    assert np.mean([r.lang == r.lang_pred for r in found.select("lang", "lang_pred").collect()]) > 0.97
    empty = spark.createDataFrame([(None,), ("12 !",)], "text string")
    assert {r.lang_pred for r in language.identify(empty, language.fit(docs)).collect()} == {"und"}


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    random = np.random.default_rng(4)
    plain = [" ".join("".join(random.choice(list("aeioklmnt"), 5)) for _ in range(12)) for _ in range(90)]
    plain, harsh = plain[:60], [f"{text} grobbler{'kmt'[i % 3]}" for i, text in enumerate(plain[60:])]
    lexicon = toxicity.learn(plain + harsh, [0] * 60 + [1] * 30)
    df = spark.createDataFrame(list(enumerate(["a GR0BBLERx again", "grоbbler", "a calm day", "", None])), "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(df, lexicon).orderBy("doc_id").collect()] == [1, 1, 0, 0, 0]


def test_toxicity_scores_keep_to_the_true_share_at_any_sample_size(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    share = labels.agg(F.avg("toxic")).first()[0]
    for per_class in (60, 2000):
        scores = toxicity.score_toxicity(docs.join(labels.select("doc_id"), "doc_id"), toxicity.fit(docs, labels, per_class))
        assert abs(scores.agg(F.avg("score")).first()[0] - share) < 0.06


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert bpe.token_digests(docs, model("byte_bpe_50k.json")).count() == 0
    assert token_files.token_file_digests(docs, model("word_bpe_49k.json")).count() == 0
    assert exact_dedup.exact_groups(docs).count() == mixing.mix_sources(docs).count() == 0
    assert jaccard.similar_texts(docs).count() == repeats.remove_repeats(docs).count() == 0
    assert language.identify(docs, language.fit(docs)).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
