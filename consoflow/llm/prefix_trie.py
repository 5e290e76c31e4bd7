"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A turn's id is a digest of its role and text with a fixed width, so a conversation
is a byte string and its prefixes are the string's turn-aligned prefixes. The
distinct strings are sorted over the cluster. Each task builds adaptive radix
trees over consecutive strings and gives a row for every turn-aligned depth.
Only nodes on the border of two trees are in both; their rows are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consoflow.llm.components import checkpointed
from consoflow.llm.text import per_text, texts, words
from consoflow.operators.lookups import bounded_broadcast

TURN_BYTES = 16

#: Bytes of keys from which a tree is finished; it only bounds memory.
_TREE_BYTES = 4 << 20
#: Rows up to which the border nodes are broadcast (some 40 bytes each).
_MOST_BROADCAST = 1_000_000
_NO_SLOT = 255


class Branch:
    """A node of a radix tree: the bytes that lead to it, its children by their first byte, and the key that ends here.

    Up to 16 children lie beside their sorted first bytes, up to 48 behind an
    index of all byte values, and more in a slot for each byte value.
    """

    __slots__ = ("path", "end", "index", "children", "state")

    def __init__(self, path: bytes, end: int = -1):
        self.path, self.end = path, end
        self.index: bytearray | None = bytearray()
        self.children: list[Branch | None] = []
        self.state: _Sum | None = None

    def child(self, byte: int) -> Branch | None:
        if self.index is None:
            return self.children[byte]
        if len(self.index) == 256:
            slot = self.index[byte]
            return None if slot == _NO_SLOT else self.children[slot]
        slot = self.index.find(byte)
        return None if slot < 0 else self.children[slot]

    def put(self, child: Branch) -> None:
        """Adds a child, or puts it in the place of the one with the same first byte."""
        byte = child.path[0]
        if self.index is not None and len(self.index) < 256:
            slot = self.index.find(byte)
            if slot >= 0:
                self.children[slot] = child
                return
            if len(self.children) < 16:
                slot = sum(other < byte for other in self.index)
                self.index.insert(slot, byte)
                self.children.insert(slot, child)
                return
            index = bytearray([_NO_SLOT]) * 256
            for slot, other in enumerate(self.index):
                index[other] = slot
            self.index = index
        if self.index is not None:
            if self.index[byte] != _NO_SLOT:
                self.children[self.index[byte]] = child
                return
            if len(self.children) < 48:
                self.index[byte] = len(self.children)
                self.children.append(child)
                return
            self.children = [None if slot == _NO_SLOT else self.children[slot] for slot in self.index]
            self.index = None
        self.children[byte] = child

    def in_order(self) -> Iterator[Branch]:
        """The children by their first byte."""
        if self.index is not None and len(self.index) == 256:
            return (self.children[slot] for slot in self.index if slot != _NO_SLOT)
        return (child for child in self.children if child is not None)


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Branch, key: bytes, number: int) -> None:
    """Puts ``key`` into the tree below ``root`` (whose path is empty) as key ``number``."""
    above, node, at = root, root, 0
    while True:
        if not key.startswith(node.path, at):
            same = shared_bytes(node.path, key[at : at + len(node.path)])
            upper = Branch(node.path[:same])
            node.path = node.path[same:]
            upper.put(node)
            above.put(upper)
            node = upper
        at += len(node.path)
        if at == len(key):
            node.end = number
            return
        below = node.child(key[at])
        if below is None:
            node.put(Branch(key[at:], number))
            return
        above, node = node, below


class _Sum(NamedTuple):
    """What lies below a place in the tree; ``tops`` are rows of nodes that still lack a parent, ``fresh`` those not in an earlier tree."""

    first: int
    last: int
    n: int
    conv_id: int
    leaves: int
    saved: int
    fresh: int
    tops: list[int]


class _Key(NamedTuple):
    """A distinct conversation: turn ids, words of each turn, members, smallest member, digest of the members."""

    ids: bytes
    words: np.ndarray
    n: int
    conv_id: int
    ends: str


_NODE = (
    "node binary, parent_node binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_NODE_SCHEMA = pa.schema(
    [("node", pa.binary()), ("parent_node", pa.binary())]
    + [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string())]
)


def _names(ids: bytes, depth: int) -> list[bytes]:
    """Names, equal in all trees, of the prefixes of up to ``depth`` turns."""
    names = [b""]
    for at in range(0, depth * TURN_BYTES, TURN_BYTES):
        names.append(hashlib.blake2b(names[-1] + ids[at : at + TURN_BYTES], digest_size=16).digest())
    return names


def tree_nodes(keys: list[_Key], before: int, after: int) -> pa.RecordBatch:
    """Rows of all turn-aligned nodes of the tree over sorted ``keys``.

    ``before`` and ``after`` are the turns that the first key shares with the key
    before it, and the last one with the key after it (-1: there is none). Nodes
    up to those depths are in other trees as well: they get a name, and what
    they hold is counted in one tree only.
    """
    root = Branch(b"")
    for number, key in enumerate(keys):
        insert(root, key.ids, number)
    rows: dict[str, list] = {name: [] for name in _NODE_SCHEMA.names}
    parent: list[int] = []
    first_names, last_names = _names(keys[0].ids, before), _names(keys[-1].ids, after)
    final = len(keys) - 1

    top_down, waiting = [], [(root, -TURN_BYTES)]
    while waiting:
        node, start = waiting.pop()
        top_down.append((node, start))
        waiting += [(child, max(start, 0) + len(node.path)) for child in node.in_order()]
    for node, start in reversed(top_down):
        below = [child.state for child in node.in_order()]
        if node.end >= 0:
            key = keys[node.end]
            below.insert(0, _Sum(node.end, node.end, key.n, key.conv_id, 0, 0, 0, []))
        first, last, tops = below[0].first, below[-1].last, [row for part in below for row in part.tops]
        n, conv_id = sum(part.n for part in below), min(part.conv_id for part in below)
        leaves, saved, fresh = (sum(part[i] for part in below) for i in (4, 5, 6))
        ends = keys[node.end].ends if node.end >= 0 else None
        for child in node.in_order():
            child.state = None
        stop = max(start, 0) + len(node.path)
        for depth in range(stop // TURN_BYTES, start // TURN_BYTES, -1):
            seen, goes_on = first == 0 and depth <= before, last == final and depth <= after
            if not tops:
                leaves = 0 if goes_on else 1
            size = int(keys[first].words[depth - 1]) if depth else 0
            saved += n * size - (0 if seen else size)
            row = len(parent)
            for top in tops:
                parent[top] = row
            parent.append(-1)
            name = first_names[depth] if seen else last_names[depth] if goes_on else None
            own_end = ends if depth * TURN_BYTES == stop else None
            for column, value in zip(rows.values(), (name, None, conv_id, depth, None, n, fresh, leaves, saved, own_end), strict=True):
                column.append(value)
            tops, fresh = [row], 0 if seen else 1
        node.state = _Sum(first, last, n, conv_id, leaves, saved, fresh, tops)
    for row, above in enumerate(parent):
        if above >= 0:
            rows["parent_node"][row] = rows["node"][above]
            rows["parent_conv_id"][row] = rows["conv_id"][above] if rows["node"][above] is None else None
    return pa.RecordBatch.from_pydict(rows, _NODE_SCHEMA)


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the trees over sorted rows."""
    held: list[_Key] = []
    size, before, after = 0, None, -1
    for batch in batches:
        for row in batch.to_pylist():
            key = _Key(row["ids"], np.frombuffer(row["words"], "<i4"), row["n"], row["conv_id"], row["ends"])
            if before is None:
                before, after = row["before"], row["after"]
            if size >= _TREE_BYTES:
                shared = shared_bytes(held[-1].ids, key.ids) // TURN_BYTES
                yield tree_nodes(held, before, shared)
                held, size, before = [], 0, shared
            held.append(key)
            size += len(key.ids) + 100
    if held:
        yield tree_nodes(held, before, after)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``conv_id``, turn ids and words per turn of sorted turns."""
    current, ids, sizes = None, bytearray(), []

    def closed(done: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [(), (), ()]
        return pa.record_batch([pa.array(columns[0], pa.int64()), *(pa.array(column, pa.binary()) for column in columns[1:])], ["conv_id", "ids", "words"])

    for batch in batches:
        done = []
        count = np.zeros(batch.num_rows, np.int32)
        for run in texts(batch["text"]):
            count[run.first : run.first + len(run)] = per_text(run, words(run)[2])
        rows = zip(*(batch[name].to_pylist() for name in ("conv_id", "is_turn", "role", "text")), count.tolist(), strict=True)
        for conv_id, is_turn, role, text, size in rows:
            if conv_id != current:
                if current is not None:
                    done.append((current, bytes(ids), np.array(sizes, "<i4").tobytes()))
                current, ids, sizes = conv_id, bytearray(), []
            if is_turn:
                role = role.encode()
                ids += hashlib.blake2b(len(role).to_bytes(8) + role + text.encode(), digest_size=TURN_BYTES).digest()
                sizes.append(size)
        yield closed(done)
    if current is not None:
        yield closed([(current, bytes(ids), np.array(sizes, "<i4").tobytes())])


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the sorted members of each distinct conversation, as decimal numbers with commas."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for path, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if path != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = path, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield pa.record_batch([pa.array([path for path, _ in done], pa.binary()), pa.array([ends for _, ends in done], pa.string())], ["path", "ends"])
    if current is not None:
        yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], ["path", "ends"])


def _with_borders(ordered: DataFrame) -> DataFrame:
    """Adds ``before`` and ``after``: the turns shared over the borders of each part of the sorted rows.

    A row per part is compared with its neighbours, however many rows the parts have.
    """

    @F.arrow_udf("int")
    def shared_turns(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
        return pa.array([-1 if x is None or y is None else shared_bytes(x, y) // TURN_BYTES for x, y in pairs], pa.int32())

    parts = ordered.groupBy("part").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
    in_order = Window.orderBy("low")
    beside = parts.select("part", "low", "high", F.lag("high").over(in_order).alias("last"), F.lead("low").over(in_order).alias("next"))
    borders = beside.select("part", shared_turns("last", "low").alias("before"), shared_turns("high", "next").alias("after"))
    return ordered.join(F.broadcast(borders), "part")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn`` (null first), then role and text; null role
    and text count as empty. ``conversations`` may name more conversations
    (``conv_id``), which have no turns. Rows with a null ``conv_id`` belong to no
    conversation and are left out; repeated turns stay. Other columns don't
    matter. Without conversations there are no nodes.

    A node is named by ``conv_id``, its smallest member, and its ``depth`` in turns:

    - ``parent_conv_id``: that of the node one turn shorter (null at the root);
    - ``n_convs``: conversations that begin so; ``n_children``; ``n_leaves``: nodes below without children, or itself;
    - ``saved_tokens``: words that need no second reading if each node below (and this one) is read once;
    - ``ends_sha256``: digest of the conversations that end here (SHA-256 of their ids, ascending, with commas).

    One conversation's ids (20 bytes a turn) are held in memory, its texts are
    not. The members of a node that end there pass one task, as the digest needs
    them in order, with 24 bytes each.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), "turn", text("role"), text("text"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("is_turn")).distinct()
        rows = rows.unionByName(named.withColumns({"role": F.lit(""), "text": F.lit("")}), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    sequences = checkpointed(rows.mapInArrow(_sequences, "conv_id long, ids binary, words binary"))

    path = F.unhex(F.md5("ids")).alias("path")
    members = sequences.select(path, "conv_id").repartition("path").sortWithinPartitions("path", "conv_id")
    ends = members.mapInArrow(_member_digests, "path binary, ends string")
    keys = sequences.groupBy("ids", "words").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).withColumn("path", path)
    keys = keys.join(ends, "path").drop("path")
    ordered = checkpointed(keys.repartitionByRange("ids").sortWithinPartitions("ids").withColumn("part", F.spark_partition_id()))
    nodes = checkpointed(_with_borders(ordered).mapInArrow(_trees, _NODE))

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    border = nodes.where("node is not null").groupBy("node", "depth").agg(
        F.max("parent_node").alias("parent_node"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    border = border.withColumn("parent_conv_id", F.lit(None).cast("long"))
    names = bounded_broadcast(border.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("border_conv_id")), _MOST_BROADCAST)
    every = nodes.where("node is null").unionByName(border).join(names, "parent_node", "left")
    return every.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "border_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
