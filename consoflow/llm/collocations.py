"""Phrases of words that stand together more often than apart, per language.

Every word of a text starts one window of the longest phrase length, filled with
null where its piece of the text ends. Only these windows are counted. ROLLUP over
their columns sums them into the counts of all shorter phrases, of single words
and of all words. Before that, windows are cut where a word, or two to four words in
a row, are too rare to be part of any phrase wanted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consoflow.llm.components import checkpointed
from consoflow.llm.text import LOWER, Texts, distinct, hashes, mix, starts_of, texts
from consoflow.sources.tables import read_table

LONGEST, LEAST_COUNT, MOST_PHRASES = 4, 30, 2000
#: Share of a phrase's occurrences (in percent) inside one longer phrase from which it is dropped.
COVERED = 80

#: Bits of the filter of frequent words and phrases: 16 MB for any corpus; beyond it, more windows are counted than need be.
_FILTER_BITS = 1 << 27
#: Bits of a hash that are counted.
_HASH_BITS = 40
#: Parts in which the filter is made, the bits of a hash within a part, and the most hashes that a task holds before it counts them.
_PARTS, _REST_BITS, _HELD = 1 << 12, _HASH_BITS - 12, 1 << 21
#: Parts into which the phrases of a language are dealt before the best are chosen.
_DEALT = 64

_KIND = np.zeros(256, np.uint8)  # 1: ends a word, 2: ends a piece
_KIND[[32, 9]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2

_WINDOW = [f"w{i}" for i in range(1, LONGEST + 1)]


def _words(run: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, first and end byte of each word, its text, and whether the next word follows in the same piece."""
    data, kind = LOWER[run.data], _KIND[run.data]
    inside = kind == 0
    fresh = starts_of(run, len(inside))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:]
    ends[:-1] &= ~inside[1:] | fresh[1:]
    first, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text_of, piece = np.searchsorted(run.offsets, first, "right") - 1, np.searchsorted(np.flatnonzero(kind == 2), first)
    follows = np.zeros(len(first), bool)
    follows[:-1] = (text_of[1:] == text_of[:-1]) & (piece[1:] == piece[:-1])
    return data, first, end, text_of, follows


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """The value that stands ``by`` places later, or zero."""
    return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))


def _in_a_row(data: np.ndarray, first: np.ndarray, end: np.ndarray, lang: np.ndarray, follows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one to four words from each word on: their hash in their language, and whether one piece holds them."""
    word = hashed = mix(hashes(data, first, end) + lang)
    whole = np.ones(len(word), bool)
    for more in range(LONGEST):
        if more:
            hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + _shifted(word, more))
            whole = whole & _shifted(follows, more - 1)
        yield hashed >> np.uint64(64 - _HASH_BITS), whole


def _is_set(bits: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    slot = (hashed >> np.uint64(_HASH_BITS - _FILTER_BITS.bit_length() + 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _languages(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A hash of each row's language, and the languages."""
    names = column.cast(pa.large_string()).fill_null("und")
    (run,) = texts(names, 1 << 62) if len(names) else (Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)),)
    return hashes(run.data, run.offsets[:-1], run.offsets[1:]), names


def _packed(hashed: np.ndarray, least: int) -> pa.RecordBatch:
    """Different hashes and how often each was found (up to ``least``), in one row for each part of the filter.

    A row has the lowest bytes of all hashes first, then the next, and so on. It takes a third of the room of rows for each hash.
    """
    found, times = np.unique(hashed, return_counts=True)
    part = (found >> np.uint64(_REST_BITS)).astype(np.int32)
    numbers = np.stack([found & np.uint64((1 << _REST_BITS) - 1), np.minimum(times, least).astype(np.uint64)]).astype("<u4")
    by_byte, first = numbers.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1), np.flatnonzero(np.diff(part, prepend=-1))
    rows = [by_byte[..., low:high].tobytes() for low, high in pairwise([*first, len(part)])]
    return pa.record_batch([pa.array(part[first]), pa.array(rows, pa.binary())], ["part", "found"])


def _part_of_filter(rows: pa.Table, least: int) -> pa.Table:
    """The bits of one part of the filter, out of its packed rows."""
    by_byte = np.concatenate([np.frombuffer(row, np.uint8).reshape(2, 4, -1) for row in rows["found"].to_pylist()], axis=2)
    hashed, times = np.ascontiguousarray(by_byte.transpose(0, 2, 1)).view("<u4")[..., 0]
    known, which = np.unique(hashed, return_inverse=True)
    bits = np.zeros(_FILTER_BITS // _PARTS, bool)
    bits[known[np.bincount(which, times) >= least] >> (_HASH_BITS - _FILTER_BITS.bit_length() + 1)] = True
    return pa.table([rows["part"][:1], pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["part", "bits"])


def _frequent(documents: DataFrame, least: int, size: int, shorter: np.ndarray) -> np.ndarray:
    """A bit for the hash of each ``size`` words in a row found ``least`` times in a language, given the filter of ``shorter`` ones.

    Equal hashes only set more bits, so nothing frequent is missed.
    """
    shared = documents.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            lang, _ = _languages(batch["lang"])
            for run in texts(batch["text"]):
                data, first, end, text_of, follows = _words(run)
                rows = list(islice(_in_a_row(data, first, end, lang[run.first + text_of], follows), size))
                hashed, whole = rows[-1]
                if size > 1:
                    known = _is_set(shared.value, rows[-2][0])
                    whole = whole & known & _shifted(known, 1)
                held.append(hashed[whole])
                if sum(map(len, held)) >= _HELD:
                    yield _packed(np.concatenate(held), least)
                    held = []
        if any(map(len, held)):
            yield _packed(np.concatenate(held), least)

    packed = documents.mapInArrow(count, "part int, found binary")
    parts = packed.groupBy("part").applyInArrow(lambda rows: _part_of_filter(rows, least), "part int, bits binary")
    filled = np.zeros((_PARTS, _FILTER_BITS // _PARTS // 8), np.uint8)
    for part in parts.collect():  # as many as the filter has parts at most
        filled[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return filled.ravel()


def _windows(documents: DataFrame, least: int) -> DataFrame:
    """Counted windows: ``lang``, ``w1`` to ``w4`` (null from where the phrase ends) and ``n``.

    Words that are too rare by themselves start windows of nulls.
    """
    frequent = np.zeros(_FILTER_BITS // 8, np.uint8)
    for size in range(1, LONGEST + 1):
        frequent = frequent | _frequent(documents, least, size, frequent)
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, names = _languages(batch["lang"])
            known, which = np.unique(lang, return_inverse=True)
            some = np.zeros(len(known), np.int64)
            some[which] = np.arange(len(which))
            for run in texts(batch["text"]):
                data, first, end, text_of, follows = _words(run)
                if not len(first):
                    continue
                known_rows = [whole & _is_set(shared.value, hashed) for hashed, whole in _in_a_row(data, first, end, lang[run.first + text_of], follows)]
                word, values = distinct(data, first, end)
                columns, reaches = [which[run.first + text_of].astype(np.int32)], np.ones(len(word), bool)
                for lead in range(LONGEST):
                    reaches = reaches & known_rows[lead]
                    columns.append(np.where(reaches, _shifted(word, lead), -1))
                counted = pa.table(columns, ["lang", *_WINDOW]).group_by(["lang", *_WINDOW], use_threads=False).aggregate([([], "count_all")])
                texts_of = [names.take(pa.array(some[counted["lang"].to_numpy()]))]
                for name in _WINDOW:
                    number = counted[name].to_numpy()
                    texts_of.append(values.take(pa.array(number, mask=number < 0)))
                out = pa.record_batch([*(column.cast(pa.string()) for column in texts_of), counted["count_all"].combine_chunks()], ["lang", *_WINDOW, "n"])
                yield from (out.slice(low, 100_000) for low in range(0, out.num_rows, 100_000))

    return documents.mapInArrow(count, ", ".join([f"{name} string" for name in ("lang", *_WINDOW)] + ["n long"]))


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang``, ``words`` and ``f`` of all phrases of one to four words found ``least`` times, and of no words: all there are."""
    rows = documents.select("text", F.col("lang").cast("string").alias("lang"))
    windows = _windows(rows, least).groupBy("lang", *_WINDOW).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *_WINDOW).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
    size = LONGEST - F.length(F.regexp_replace(F.bin("summed"), "0", ""))
    words = F.slice(F.array(*_WINDOW), F.lit(1), F.greatest(size, F.lit(0)))
    # A null inside the columns of a group is where its windows end: they count for the shorter phrases.
    whole = (size == 0) | (size > 0) & F.get(F.array(*_WINDOW), size - 1).isNotNull() & (F.col("f") >= least)
    return sums.where(whole).select("lang", words.alias("words"), "f")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` phrases per language whose words hold together best, out of ``text`` and ``lang``.

    A-Z count as a-z. Phrases don't reach over the signs ``. , ; : ! ?`` or line
    breaks. ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, and
    ``score`` is 2,000,000 a / (l + r) there, rounded down. Phrases found mostly inside
    one longer phrase are left out. ``n`` counts all words of the language.

    Null text has no words; a null language counts as ``und``. Repeated rows count
    as often as they stand. A language without frequent phrases has no rows.
    Other columns don't matter.
    """
    counts = checkpointed(phrase_counts(documents, least))
    text = lambda words: F.array_join(words, " ")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    known = counts.where(F.size("words") > 0).select("lang", text("words").alias("part"), F.col("f").alias("found"))
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("f", "a")

    size = F.size("words")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "words", "a", "k", text(F.slice("words", F.lit(1), F.col("k"))).alias("left"), text(F.slice("words", F.col("k") + 1, size)).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(side), F.col("found").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", text("words").alias("phrase"), "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Contiguous parts of two words or more of the longer phrases.
    inside = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: text(F.slice("words", at, length)))))
    longer = phrases.where(size > 2).select("lang", "a", F.explode(inside).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * COVERED))

    best = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    dealt = kept.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(_DEALT)))
    first = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*best))).where(F.col("rank") <= most)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
