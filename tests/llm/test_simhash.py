import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from consoflow.llm import simhash
from consoflow.llm.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


TEXTS = [
    None, "", "  \n\t", "one", "ONE", "one two", "One two three FOUR", "one two three four five", "É É é x\x0by z",
    "a a a a a a a a", "a a a a a a a b", " no break here it is", "w " * 5000, "long" * 3000,
]


def test_fingerprints_match_the_definition():
    made = [" ".join(random.Random(i).choices("ab cd ef gh ij".split(), k=i)) for i in range(60)]
    for length in (1, 7, len(TEXTS + made)):
        column = pa.array((TEXTS + made)[:length])
        assert simhash.fingerprints(column).tolist() == [plain_fingerprint(text) for text in column.to_pylist()]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 6])
def test_bit_sliced_pairs_match_all_pairs(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2**64, 150, np.uint64)
    for i in range(75):  # copies with up to eight changed bits
        prints[i] = prints[75 + i] ^ np.uint64(sum(1 << int(bit) for bit in set(rng.integers(0, 64, i % 9))))
    probe, word = np.divmod(np.arange(150 * 3), 3)
    found = set(zip(*(x.tolist() for x in simhash.near_pairs(prints, probe, word, radius)), strict=True))
    assert found == {(i, j) for j in range(150) for i in range(j) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    # Chains of made-up texts that change a word at a time, with repeated rows and a missing id.
    rng, rows = random.Random(3), list(enumerate(TEXTS))
    for chain in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(150)]
        for _ in range(8):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(150)] = f"w{rng.randrange(400)}"
    want = plain_components({key: plain_fingerprint(text) for key, text in rows}, 4)
    table = spark.createDataFrame([(*row, row[0]) for row in rows], "doc_id long, text string, component_id long")
    for tile in (simhash.TILE, 3):  # tiles of three: every bucket of copies is split
        monkeypatch.setattr(simhash, "TILE", tile)
        got = simhash.near_duplicates(table.drop("component_id")).collect()
        assert {row.doc_id: row.component_id for row in got} == want
    assert all(int(row.fingerprint, 16) == plain_fingerprint(rows[row.doc_id][1]) and len(row.fingerprint) == 16 for row in got)
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns and sorted(row.doc_id for row in kept.collect()) == sorted(set(want.values()))


def test_missing_ids_repeats_and_empty_tables(spark):
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "quite another text")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((row.doc_id or 0, row.component_id or 0) for row in simhash.near_duplicates(table).collect())
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.near_duplicates(table.limit(0)).count() == 0
    assert simhash.keep_one_of_each(table.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001), (1001, 1000), (5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(len, groups.values())) == [2, 201]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
