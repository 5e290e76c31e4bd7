import hashlib
import random

import numpy as np
import pytest

from consoflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
FIELDS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def nodes_by_brute_force(rows, others=()):
    """All beginnings of all conversations, counted one by one."""
    convs = {conv_id: [] for conv_id in others}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            convs.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [leaf for leaf in below if not any(len(o) == len(leaf) + 1 and o[:-1] == leaf for o in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = ",".join(map(str, sorted(c for c in inside if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(o) == len(node) + 1 for o in below)
        out.append((min(inside), len(node), parent, len(inside), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns(seed):
    """Random conversations over few texts, so that many share their beginnings; with odd rows."""
    draw = random.Random(seed)
    texts = ["", None, "a b", "a  b c", "x", "long " * 5_000] + [f"opening {i}" for i in range(60)]
    rows = []
    for conv_id in range(150):
        for turn in range(draw.randrange(1, 7)):
            text = draw.choice(texts) if turn == 0 else draw.choice(texts[:4])
            rows.append((conv_id, turn, ["user", "assistant", None][turn % 3], text, "own"))
    rows += [(500, None, "user", "a b", "own"), (500, 1, "user", "twice", "own"), (500, 1, "user", "twice", "own"), (None, 0, "user", "nobody's", "own")]
    return rows + [(600 + i, turn, "user", "same", "own") for i in range(20) for turn in range(40)]  # exact copies


@pytest.mark.parametrize("tree_bytes", [1, 3_000, 4 << 20])
def test_matches_brute_force_however_the_trees_are_cut(spark, monkeypatch, tree_bytes):
    rows = made_up_turns(tree_bytes)
    trees = prefix_trie._trees

    def small_trees(batches):
        prefix_trie._TREE_BYTES = tree_bytes
        return trees(batches)

    monkeypatch.setattr(prefix_trie, "_trees", small_trees)
    others = spark.createDataFrame([(700,), (700,), (-3,), (5,), (None,)], "conv_id long")
    found = prefix_trie.prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(5), others)
    assert tuple(found.columns) == FIELDS
    assert sorted(map(tuple, found.collect()), key=str) == nodes_by_brute_force(rows, [700, -3])


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_trie.prefix_nodes(spark.createDataFrame([(None, 1, "user", "x", "")], SCHEMA)).count() == 0


def test_branches_of_every_size_keep_their_keys_in_order():
    draw = random.Random(7)
    keys = sorted({bytes([draw.randrange(256), draw.randrange(most), 0, draw.randrange(3)]) for most in (2, 10, 40, 256) for _ in range(3_000)})
    root = prefix_trie.Branch(b"")
    for number, key in draw.sample(list(enumerate(keys)), len(keys)):
        prefix_trie.insert(root, key, number)

    def ends(node):
        return ([node.end] if node.end >= 0 else []) + [end for child in node.in_order() for end in ends(child)]

    assert ends(root) == list(range(len(keys))) and root.index is None
    for length in np.random.default_rng(3).integers(0, 50, 20):
        assert prefix_trie.shared_bytes(b"a" * length + b"b", b"a" * 60) == length
