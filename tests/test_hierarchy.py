"""Entity ancestor chains against a plain walk of the parent links."""

from decimal import Decimal

from consoflow.plans.hierarchy import ancestry, rollup


def brute_force(tree):
    parent = dict(tree)
    out = set()
    for name in parent:
        path = [name]
        nxt = parent[name]
        while nxt is not None and nxt in parent and nxt not in path:
            path.append(nxt)
            nxt = parent[nxt]
        for depth, a in enumerate(path):
            out.add((name, a, depth, path[-1]))
    return out


# A made-up tree: a chain, a parent that names no entity, and a cycle.
TREE = [
    ("Top", None),
    ("Mid", "Top"),
    ("Leaf", "Mid"),
    ("Orphan", "Nobody"),
    ("CycleA", "CycleB"),
    ("CycleB", "CycleA"),
    (" Padded ", "Mid"),
]


def test_ancestry_matches_walk(spark, scratch):
    tree = spark.createDataFrame(TREE, "Name string, Parent string")
    got = {tuple(r) for r in ancestry(tree, f"{scratch}/levels").collect()}
    assert got == brute_force(TREE)


def test_rollup_credits_every_ancestor(spark, scratch):
    tree = spark.createDataFrame(TREE, "Name string, Parent string")
    chains = ancestry(tree, f"{scratch}/levels")
    totals = spark.createDataFrame(
        [(None, "Leaf", Decimal(5)), (None, "Mid", Decimal(2)), (None, "Unknown", Decimal(100)), (None, "CycleA", Decimal(1))],
        "dataPeriod date, LevelName string, total decimal(38,4)",
    )
    got = {r["node"]: (r["entities"], int(r["total"])) for r in rollup(totals, chains).collect()}
    assert got == {"Leaf": (1, 5), "Mid": (2, 7), "Top": (2, 7), "CycleA": (1, 1), "CycleB": (1, 1)}
