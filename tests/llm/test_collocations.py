import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from consoflow.llm import collocations, text


def phrases_by_brute_force(rows, least, most):
    """All phrases counted one by one."""
    counts, totals = {}, Counter()
    for body, lang in rows:
        lang = lang if lang is not None else "und"
        count = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda found: found[0].lower(), body or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            count.update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        scored = []
        for phrase, a in found.items():
            score, _, l, r = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
            covered = any(100 * b >= 80 * a and len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other))) for other, b in found.items())
            if not covered:
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_documents(seed):
    """Texts over few words, some of which like to stand together; with odd rows."""
    draw = random.Random(seed)
    groups = ["new york", "New York City", "as well as", "é\U0001d518 ẞ", "a", "b", "the", "of the", "x.y", "one,two", "q! ", "w" * 70, "in\nthe", "\x0bz", "no break", "\t"]
    rows = [(" ".join(draw.choice(groups) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", "fr"), ("only once here", "es"), ("a b " * 30_000, "en"), rows[0], rows[0], (" , .", None)]


@pytest.mark.parametrize("least,most", [(30, 2000), (2, 25)])
def test_matches_brute_force(spark, least, most):
    rows = made_up_documents(least)
    documents = spark.createDataFrame([(*row, "own", 5) for row in rows], "text string, lang string, phrase string, n long").repartition(4)
    found = collocations.collocations(documents, least, most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == phrases_by_brute_force(rows, least, most)


def test_no_text_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, None), ("word", "en")], "text string, lang string")).count() == 0
    assert [row.phrase for row in collocations.collocations(spark.createDataFrame([("a b", "en")], "text string, lang string"), 1).collect()] == ["a b"]


def test_hashes_tell_long_words_of_two_letters_apart():
    """Words in which each half is the other half with its letters swapped."""
    word = "a"
    while len(word) < 4096:
        word += word.translate({97: 98, 98: 97})
    other = word.translate({97: 98, 98: 97})
    (run,) = text.texts(pa.array([word, other, word]))
    first, end, _ = text.words(run)
    one, two, three = text.hashes(run.data, first, end).tolist()
    assert one == three != two


def test_hashes_are_packed_and_add_up():
    draw = np.random.default_rng(5)
    hashed = draw.integers(0, 1 << 40, 200_000, np.uint64)
    often = hashed[:1000]
    packed = [collocations._packed(part, 3) for part in (np.concatenate([hashed, often]), often)]
    assert sum(batch.nbytes for batch in packed) < 9 * len(hashed)
    rows, bits = pa.Table.from_batches(packed), np.zeros((4096, 4096), np.uint8)
    for part in set(rows["part"].to_pylist()):
        found = collocations._part_of_filter(rows.filter(pc.equal(rows["part"], part)), 3)
        bits[found["part"][0].as_py()] = np.frombuffer(found["bits"][0].as_py(), np.uint8)
    assert collocations._is_set(bits.ravel(), often).all()
    assert np.unpackbits(bits).sum() == len(np.unique(often >> np.uint64(13)))
