import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from consoflow.llm import language_model as lm
from consoflow.llm.text import texts

# Made-up texts with odd rows: missing, empty, very long and repeated ones.
TEXTS = ["the cat sat on the mat", "The dog sat", None, "", " \n", "x" * 3000, "é ü ß", "the cat sat on the mat", "a"]


def plain_tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_scores_of_a_table(spark):
    rows = [(i, text, "own", 1.5) for i, text in enumerate(TEXTS)] + [(None, "the zebra", "own", 2.5)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, own string, score double")
    model = lm.fit(table.where("doc_id < 5"))
    counts = Counter(token for text in TEXTS[:5] for token in plain_tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.total, model.distinct) == (total, distinct)
    got = lm.score(table, model).collect()
    assert len(got) == len(rows) and set(got[0].asDict()) == {"doc_id", "own", "n_tokens", "n_known", "base_score", "score"}
    for row in got:
        tokens = plain_tokens(rows[row.doc_id][1] if row.doc_id is not None else "the zebra")
        assert row.n_tokens == len(tokens) and row.n_known == sum(counts[token] > 0 for token in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens))
        assert row.score < 0


@pytest.mark.parametrize("at_hand", [0, 2, 1 << 20])
def test_scores_do_not_depend_on_what_tasks_have_at_hand(spark, monkeypatch, at_hand):
    table = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "doc_id long, text string")
    want = {row.doc_id: row for row in lm.score(table, lm.fit(table.where("doc_id < 5"))).collect()}
    tree = tree_of(TEXTS[:5])
    monkeypatch.setattr(lm, "FREQUENT_WORDS", at_hand)
    monkeypatch.setattr(lm, "FREQUENT_CODES", at_hand)
    for row in lm.score(table, lm.fit(table.where("doc_id < 5"))).collect():
        assert row.base_score == pytest.approx(want[row.doc_id].base_score) and row.n_known == want[row.doc_id].n_known
        assert row.score == pytest.approx(tree.log10(codes_of([TEXTS[row.doc_id]])).sum())


def test_endings_stay_whole():
    code = np.sort(np.random.default_rng(1).integers(0, 9, 1000)) << 8
    batches = [pa.record_batch([pa.array(part)], ["key"]) for part in np.array_split(code, 40)]
    parts = [part for (part,) in lm._whole_endings(iter(batches), least=60)]
    assert np.array_equal(np.concatenate(parts), code)
    assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))


def test_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.fit(none)
    assert lm.score(none, model).count() == 0
    (row,) = lm.score(spark.createDataFrame([(1, "ab")], "doc_id long, text string"), model).collect()
    assert row.score == pytest.approx(3 * 8 * math.log10(0.5)) and row.n_known == 0


def codes_of(some):
    return np.concatenate([lm.byte_contexts(run)[0] for run in texts(pa.array(some, pa.string()))])


def tree_of(some):
    return lm.build_tree(*np.unique(codes_of(some), return_counts=True))


def test_next_bytes_form_a_distribution():
    tree = tree_of(["abracadabra", "abba", ""])
    for context in (b"\xff\xff\xff\xff\xff", b"\xff\xffabr", b"zzzzz", b"\xff\xff\xffab"):
        codes = np.int64(int.from_bytes(context) << 8) + np.arange(256)
        assert (10 ** tree.log10(codes)).sum() == pytest.approx(1)


def test_longer_contexts_pay_off_on_held_out_text():
    rng = random.Random(1)
    made = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=40)) for _ in range(60)]
    bits = -tree_of(made[:50]).log10(codes_of(made[50:])).mean() * math.log2(10)
    assert bits < 0.6  # two bits a word of about six bytes, and some more to learn them


def test_remembered_codes_have_their_values():
    codes = codes_of(TEXTS * 3)
    keys = np.unique(codes)[::2]
    recent = lm.RecentCodes(keys, keys * 0.5, slots=16)
    for _ in range(3):
        assert np.array_equal(recent.values(codes), np.where(np.isin(codes, keys), codes * 0.5, np.nan), equal_nan=True)
