import random
import re
from collections import Counter

from consoflow.llm import rules

TEXTS = [
    None, "", " \n\t\n", "a b c a b c", "a b c x a b c", "a a a a", "a a", "# x $5 <b>\n# x $5 <b>\n\n \nlast", "É é\x0bz\x0cy\rx",
    "WORD!! " * 80, "one two three four five six seven eight nine ten\n" * 40, "w" * 70_000, "x y \x1c z",
]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_counts(spark):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choices(["a ", "b ", "c\n", "d", "# ", "\t"], k=rng.randrange(90))) for _ in range(200)]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] + [(None, "a", 0)], "doc_id long, text string, n_words int")
    rows = rules.ledger(table).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "a" if row.doc_id is None else texts[row.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_measures(text), repr(text)[:80]
        assert bool(row.failures & 1) == (row.n_words < 50)


def test_policies_and_ablation_read_the_ledger(spark):
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80))
    texts = [clean, clean.replace(" ", " # "), clean.upper(), "short", "short # # #"]
    held = rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kept = {version: sorted(row.doc_id for row in held.where(rules.passes(version)).collect()) for version in rules.POLICIES}
    assert kept == {1: [0, 1, 2], 2: [0]}
    counts = {row.rule: (row.fails, row.removes_alone) for row in rules.ablation(held).collect()}
    assert counts["few_words"] == counts["symbols"] == (2, 1)
    assert counts["capitals"] == (1, 1) and counts["repeated_lines"] == (0, 0)
    assert rules.ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
