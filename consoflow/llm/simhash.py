"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on some of the blocks that the 64
bits are cut into, so only fingerprints with equal blocks are compared. The
comparison is bit-sliced: each bit of 64 fingerprints fills one machine word,
carry-save counters add up 64 distances at once, and words are abandoned as
soon as all their distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.llm.components import checkpointed, connected_components
from consoflow.llm.text import LOWER, texts, words
from consoflow.sources.tables import read_table

SHINGLE_WORDS, RADIUS, HASH_SEED = 4, 4, 42

#: Fingerprints of one tile; buckets with more are compared tile by tile, in as many tasks.
TILE = 4096
#: Mean bucket size from which the keys get longer.
_FULL = 8192
#: (probe, word) blocks compared at once, and rows gathered for one comparison.
_BLOCKS, _ROWS = 1 << 13, 1 << 17


def fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text; a bit is set if more than half of the shingle hashes have it."""
    out = np.zeros(len(column), np.uint64)
    for run in texts(column):
        first, end, text_of = words(run)
        if not len(first):
            continue
        data = LOWER[run.data]
        size = end - first
        # Words with one space between them, so that a shingle is one slice.
        to = np.cumsum(size + 1) - size - 1
        joined = np.full(int(to[-1] + size[-1] + 1), 32, np.uint8)
        inside = np.repeat(to - first, size)
        spots = np.arange(len(inside)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
        joined[spots + inside] = data[spots]
        count = np.bincount(text_of, minlength=len(run))
        last_word = np.repeat(np.cumsum(count), count) - 1
        last = np.minimum(np.arange(len(first)) + shingle_words - 1, last_word)
        begins = np.cumsum(count) - count
        whole = (last - np.arange(len(first)) == shingle_words - 1) | np.isin(np.arange(len(first)), begins[count > 0])
        start, stop = to[whole], (to + size)[last][whole]
        buffer = joined.tobytes()
        digest = xxhash.xxh64_intdigest
        shingles = np.fromiter((digest(buffer[a:b], HASH_SEED) for a, b in zip(start.tolist(), stop.tolist(), strict=True)), np.uint64, len(start))
        owner = text_of[whole]
        at = np.flatnonzero(np.append(True, np.diff(owner) > 0))
        total = np.diff(np.append(at, len(owner)))
        for low in range(0, 64, 8):  # a byte of the fingerprint at a time
            bits = np.unpackbits((shingles >> np.uint64(low)).astype(np.uint8)[:, None], axis=1, bitorder="little")
            majority = 2 * np.add.reduceat(bits, at, axis=0, dtype=np.int64) > total[:, None]
            out[run.first + owner[at]] |= np.packbits(majority, axis=1, bitorder="little")[:, 0].astype(np.uint64) << np.uint64(low)
    return out


def near_pairs(prints: np.ndarray, probe: np.ndarray, word: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, at most ``radius`` bits apart, where j stands in one of the words given for probe i.

    Word w holds fingerprints 64 w to 64 w + 63.
    """
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)  # planes[bit, word]
    counters = [np.zeros(len(probe), np.uint64) for _ in range(radius.bit_length())]
    beyond = np.zeros(len(probe), np.uint64)
    for bit in range(0, 64, 2):
        one, two = (planes[b][word] ^ (np.uint64(0) - (prints[probe] >> np.uint64(b) & np.uint64(1))) for b in (bit, bit + 1))
        carry = one | two
        if counters:  # a full adder takes both bits, half adders pass the carry on
            carry = counters[0] & (one ^ two) | one & two
            counters[0] ^= one ^ two
        for counter in counters[1:]:
            over = counter & carry
            counter ^= carry
            carry = over
        beyond |= carry
        if bit >= 22 and bit % 8 == 6:
            alive = (beyond | _above(counters, radius)) != ~np.uint64(0)
            if not alive.all():
                probe, word, beyond = probe[alive], word[alive], beyond[alive]
                counters = [counter[alive] for counter in counters]
    near = ~(beyond | _above(counters, radius))
    block, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i, j = probe[block], word[block] * 64 + lane
    real = (i < j) & (j < len(prints))
    return i[real], j[real]


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count exceeds ``radius``."""
    if not counters:
        return np.uint64(0)
    greater, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for place in reversed(range(len(counters))):
        if radius >> place & 1:
            equal &= counters[place]
        else:
            greater |= equal & counters[place]
            equal &= ~counters[place]
    return greater


def _link(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives both ends of each pair one label; labels point to the first row of each group."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of sorted rows ``bucket`` (equal for rows to compare) and ``print``, one link per row at most."""

    def compared(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        size = np.diff(np.append(begin, len(bucket)))
        row = np.arange(len(bucket))
        blocks = (np.repeat(begin + size, size) - 1) // 64 - row // 64 + 1
        blocks[np.repeat(size, size) == 1] = 0
        labels, ends, low = row.copy(), np.cumsum(blocks), 0
        while low < len(row):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _BLOCKS, "right")))
            probe = np.repeat(row[low:high], blocks[low:high])
            word = np.arange(len(probe)) - np.repeat(np.cumsum(blocks[low:high]) - blocks[low:high], blocks[low:high]) + probe // 64
            _link(labels, *near_pairs(prints, probe, word, radius))
            low = high
        linked = labels != row
        return pa.record_batch([pa.array(prints[linked].view(np.int64)), pa.array(prints[labels[linked]].view(np.int64))], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        held.append((batch["bucket"].to_numpy(), batch["print"].to_numpy().view(np.uint64)))
        if sum(len(bucket) for bucket, _ in held) >= _ROWS:
            bucket, prints = map(np.concatenate, zip(*held, strict=True))
            cut = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            if cut:
                yield compared(bucket[:cut], prints[:cut])
            held = [(bucket[cut:], prints[cut:])]
    if held and len(held[0][0]) + len(held) > 1:
        yield compared(*map(np.concatenate, zip(*held, strict=True)))


def _key_masks(count: int, radius: int) -> list[int]:
    """Masks of which two fingerprints within ``radius`` agree on at least one.

    With ``radius + kept`` blocks, at least ``kept`` are free of differences.
    More fingerprints get longer keys, so that buckets stay small.
    """
    for kept in range(1, 64 - radius):
        blocks = radius + kept
        edges = [64 * i // blocks for i in range(blocks + 1)]
        if count / 2 ** (64 * kept // blocks) <= _FULL:
            break
    spans = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(some) for some in combinations(spans, kept)]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``, distinct) within ``radius`` bits."""
    masks = _key_masks(prints.count(), radius)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(mask)))) for i, mask in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    # Only buckets with more rows than a tile are listed here: at most rows / TILE of them.
    large = keyed.groupBy("key").count().where(F.col("count") > TILE).select("key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tiled = keyed.join(large, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("print", F.lit("tile")), F.col("tiles")).cast("int")
    tiled = tiled.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    bucket = F.when(F.col("tiles") == 1, F.col("key")).otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
    rows = tiled.select(bucket.alias("bucket"), "print").repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(lambda batches: _compare(batches, radius), "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` reachable over documents whose
    fingerprints differ in at most ``radius`` bits. Null text and text without
    words have fingerprint zero and are linked like any other. Rows with a null
    ``doc_id`` take part; a component of such rows alone has a null id. Repeated
    rows stay. An empty table gives an empty table.
    """

    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column, shingle_words).view(np.int64))

    printed = checkpointed(documents.select("doc_id", fingerprint("text").alias("print")))
    firsts = checkpointed(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(link_fingerprints(firsts.select("print"), radius)).withColumnRenamed("node", "print")
    linked = checkpointed(linked.join(firsts, "print"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    reached = linked.join(smallest, "component").select("print", "smallest")
    found = firsts.join(reached, "print", "left").select("print", F.coalesce("smallest", "first_id").alias("component_id"))
    return printed.join(found, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents without near-duplicates: of each component, the one with the smallest ``doc_id`` stays.

    Documents without a ``doc_id`` stay.
    """
    found = near_duplicates(documents, shingle_words, radius)
    return documents.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
