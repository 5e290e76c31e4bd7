"""Language-model scores of texts by context-tree weighting.

Every byte is eight binary decisions. For each context of the last 0 to
``DEPTH`` bytes, a decision has a Krichevsky-Trofimov estimate from the corpus;
the estimates of all depths are mixed with the weights that context-tree
weighting gives them. A text is its bytes with A-Z in lower case and one end
mark, and starts as if after an end mark, so the scores of all texts form one
probability distribution.

A word model beside it (add-half smoothed token counts) serves as a base line.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.llm.components import checkpointed
from consoflow.llm.text import LOWER, Texts, hashes, per_text, spread, texts, words
from consoflow.sources.tables import read_table

DEPTH = 5
#: Never part of UTF-8 text.
_END = 0xFF
#: Hash of the token that ends each text.
_END_TOKEN = np.uint64(0)

#: Contexts of up to so many bytes form one small tree that every task has. Longer ones
#: stay distributed, by the bytes that they end in.
SHARED = 2
#: Most contexts (with a next byte) and words that every task has at hand. All others are
#: joined, so these sizes change the speed and not the result.
FREQUENT_CODES = 1 << 20
FREQUENT_WORDS = 1 << 20


def byte_contexts(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end mark: the byte (lowest 8 bits) below its ``DEPTH`` last bytes, and its text."""
    length = np.diff(run.offsets)
    padded = spread(run, LOWER[run.data], DEPTH, _END)
    codes = np.zeros(len(padded) - DEPTH, np.int64)
    for back in range(DEPTH + 1):
        codes |= padded[DEPTH - back : len(padded) - back].astype(np.int64) << 8 * back
    owner = np.repeat(np.arange(len(run)), length + DEPTH)
    place = np.arange(len(owner)) - np.repeat(run.offsets[:-1] + DEPTH * np.arange(len(run)), length + DEPTH)
    real = place <= length[owner]
    return codes[: len(owner)][real], owner[real]


def token_hashes(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each word (A-Z in lower case)."""
    first, end, text_of = words(run)
    return hashes(LOWER[run.data], first, end), text_of


def _tally(kind: str):
    """A job for ``mapInArrow``: rows ``key``, ``n`` counting the byte contexts or the tokens of ``text``."""

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, which = np.unique(np.concatenate([keys for keys, _ in held]), return_inverse=True)
        return keys, np.bincount(which, np.concatenate([n for _, n in held])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for run in texts(batch["text"]):
                if kind == "contexts":
                    keys = byte_contexts(run)[0]
                else:
                    keys = np.append(token_hashes(run)[0], np.full(len(run), _END_TOKEN)).view(np.int64)
                held.append(np.unique(keys, return_counts=True))
                size += len(held[-1][0])
                if size > 1 << 21:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > 1 << 20:
                        yield pa.record_batch(list(map(pa.array, held[0])), ["key", "n"])
                        held, size = [], 0
        if held:
            yield pa.record_batch(list(map(pa.array, merged(held))), ["key", "n"])

    return count


class ContextTree(NamedTuple):
    """Chance that a decision is 1, by depth: sorted keys (context bytes above a node of the byte's tree) and values."""

    keys: list[np.ndarray]
    chances: list[np.ndarray]
    mixed: np.ndarray
    """At the deepest level: what the contexts up to there add to the chance, and the weight left for longer ones."""
    left: np.ndarray

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of the lowest byte of each code after the bytes above it."""
        total = np.zeros(len(codes))
        symbol, context = codes & 0xFF, codes & ~np.int64(0xFF)
        for bit in range(8):
            node = context | (1 << bit) | (symbol >> (8 - bit))
            chance, open_ = np.full(len(codes), 0.5), np.arange(len(codes))
            for depth in reversed(range(len(self.keys))):
                key = node[open_] & _mask(depth)
                at = np.minimum(np.searchsorted(self.keys[depth], key), len(self.keys[depth]) - 1)
                found = self.keys[depth][at] == key
                chance[open_[found]] = self.chances[depth][at[found]]
                open_ = open_[~found]
            one = symbol >> (7 - bit) & 1
            total += np.log10(np.where(one == 1, chance, 1 - chance))
        return total


NO_TREE = ContextTree([], [], np.zeros(0), np.zeros(0))


class Nodes(NamedTuple):
    """Decisions of one depth, by key: how often each was 0 and 1."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray


def _mask(depth: int) -> np.int64:
    return np.int64((1 << 8 * (depth + 1)) - 1)


def _nodes(code: np.ndarray, count: np.ndarray, depth: int) -> Nodes:
    some, which = np.unique(code & _mask(depth), return_inverse=True)
    n = np.bincount(which, count)
    parts = []
    for bit in range(8):
        keys, which = np.unique((some & ~np.int64(0xFF)) | (1 << bit) | ((some & 0xFF) >> (8 - bit)), return_inverse=True)
        one = some >> (7 - bit) & 1
        parts.append((keys, np.bincount(which, n * (1 - one), len(keys)), np.bincount(which, n * one, len(keys))))
    keys, zeros, ones = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    return Nodes(keys[order], zeros[order], ones[order])


_SMALL_LOG_GAMMA = np.array([math.inf, *(math.lgamma(half / 2) for half in range(1, 64))])


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Of multiples of one half: from a table, or by Stirling's series from 32 on."""
    small = _SMALL_LOG_GAMMA[np.minimum(2 * values, 63).astype(np.int64)]
    x = np.maximum(values, 32)
    large = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(values < 32, small, large)


def _log_evidence(nodes: Nodes) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of seeing these counts."""
    return _log_gamma(nodes.zeros + 0.5) + _log_gamma(nodes.ones + 0.5) - _log_gamma(nodes.zeros + nodes.ones + 1.0) - math.log(math.pi)


def _weigh(levels: list[Nodes], first: int, split: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """From the deepest level up: how well does a context do alone, and how well do its longer contexts?

    ``first`` is the depth of the first level; ``split`` has the log evidence
    of the longer contexts below the last. Returns each context's own weight,
    and the log evidence of the first level's contexts with all below them.
    """
    weights = []
    for number in reversed(range(len(levels))):
        both = own = _log_evidence(levels[number])
        if split is not None:
            both = np.logaddexp(own, split) - math.log(2)
        weights.insert(0, np.ones(len(own)) if split is None else np.exp(own - math.log(2) - both))
        if number:
            above = levels[number - 1].keys
            split = np.bincount(np.searchsorted(above, levels[number].keys & _mask(first + number - 1)), both, len(above))
    return weights, both


def build_tree(code: np.ndarray, count: np.ndarray, above: ContextTree = NO_TREE, last: int = DEPTH, split: np.ndarray | None = None) -> ContextTree:
    """Mixes the estimates of all depths; ``code`` and ``count`` are contexts with their next bytes.

    With ``above``, continues that tree for all contexts that end alike there.
    With ``split``, ends at depth ``last`` with that evidence from below.
    """
    if not len(code):
        return above
    first = len(above.keys)
    levels = [_nodes(code, count, depth) for depth in range(first, last + 1)]
    weights, _ = _weigh(levels, first, split)
    keys, chances, mixed, left = [*above.keys], [*above.chances], above.mixed, above.left
    for nodes, weight in zip(levels, weights, strict=True):
        estimate = (nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1)
        if keys:
            parent = np.searchsorted(keys[-1], nodes.keys & _mask(len(keys) - 1))
            before, remaining = mixed[parent], left[parent]
        else:
            before, remaining = np.zeros(len(estimate)), np.ones(len(estimate))
        keys.append(nodes.keys)
        chances.append(before + remaining * estimate)
        mixed, left = before + remaining * weight * estimate, remaining * (1 - weight)
    return ContextTree(keys, chances, mixed, left)


class RecentCodes:
    """Looks codes up in a sorted table, and remembers recent ones, one for each of ``slots`` places."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, slots: int = 1 << 21):
        self._keys, self._found, self._shift = np.append(keys, -1), np.append(values, np.nan), np.uint64(65 - slots.bit_length())
        self._codes, self._values = np.full(slots, -1, np.int64), np.zeros(slots)

    def values(self, codes: np.ndarray) -> np.ndarray:
        """The value of each code; NaN where the table has none."""
        slot = (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).view(np.int64)
        values = self._values[slot]
        other = np.flatnonzero(self._codes[slot] != codes)
        some, which = np.unique(codes[other], return_inverse=True)
        at = np.searchsorted(self._keys[:-1], some)
        found = np.where(self._keys[at] == some, self._found[at], np.nan)
        values[other] = found[which]
        slot = slot[other]
        self._codes[slot] = codes[other]
        self._values[slot] = found[np.searchsorted(some, self._codes[slot])]  # where codes share a slot, one won
        return values


def _by_ending(codes: DataFrame) -> DataFrame:
    """Contexts that share their last ``SHARED + 1`` bytes in one partition, one ending after the other."""
    ending = F.shiftright("key", 8).bitwiseAND(F.lit(int(_mask(SHARED))))
    return codes.repartition(ending).sortWithinPartitions(ending)


def _whole_endings(batches: Iterator[pa.RecordBatch], least: int = 1 << 17) -> Iterator[list[np.ndarray]]:
    """Columns of ``least`` rows or more, cut between endings; one ending has 2^24 rows at most."""
    held, size = [], 0
    for batch in batches:
        held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        size += len(batch)
        if size >= least:
            columns = list(map(np.concatenate, zip(*held, strict=True)))
            ending = columns[0] >> 8 & _mask(SHARED)
            cut = int(np.argmax(ending == ending[-1]))
            if cut:
                yield [column[:cut] for column in columns]
            held, size = [[column[cut:] for column in columns]], size - cut
    if size:
        yield list(map(np.concatenate, zip(*held, strict=True)))


def _longer_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log evidence of the contexts longer than ``SHARED`` bytes, by the node that they continue."""
    for code, count in _whole_endings(batches):
        levels = [_nodes(code, count, depth) for depth in range(SHARED + 1, DEPTH + 1)]
        keys, which = np.unique(levels[0].keys & _mask(SHARED), return_inverse=True)
        yield pa.record_batch([pa.array(keys), pa.array(np.bincount(which, _weigh(levels, SHARED + 1)[1]))], ["key", "split"])


def _code_scores(codes: DataFrame, top: Broadcast) -> DataFrame:
    """``key`` and ``value`` (log10 probability) of the ``wanted`` codes; ``codes`` has all of the corpus with their ``n``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, count, wanted in _whole_endings(batches):
            if wanted.any():
                tree = build_tree(code[count > 0], count[count > 0], top.value)
                yield pa.record_batch([pa.array(code[wanted]), pa.array(tree.log10(code[wanted]))], ["key", "value"])

    return _by_ending(codes.select("key", "n", "wanted")).mapInArrow(find, "key long, value double")


class LanguageModel(NamedTuple):
    codes: DataFrame
    """``key`` (a context with its next byte) and ``n`` of every context of the corpus."""
    top: Broadcast
    """The tree of the contexts of up to ``SHARED`` bytes."""
    frequent_codes: Broadcast
    """The most frequent codes and their log10 probabilities."""
    frequent: Broadcast
    """Hashes of the most frequent tokens, and the log10 of their counts and a half."""
    tokens: DataFrame
    """``key`` (hash) and ``n`` of every token."""
    total: int
    distinct: int


def _at_least(counts: DataFrame, most: int) -> F.Column:
    """Whether a row's count ``n`` is so high that at most ``most`` rows have it or a higher one."""
    step = F.floor(F.log2("n") * 8)
    kept, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > most:
            break
        least = row["step"]
    return F.lit(False) if least is None else step >= least


def _sorted(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.toArrow()
    keys, values = (column.to_numpy() for column in table.columns)
    order = np.argsort(keys)
    return keys[order], values[order]


def fit(documents: DataFrame) -> LanguageModel:
    """Learn from all texts of ``documents``; null counts as empty.

    A model of an empty table gives every decision the chance one half.
    """
    context = documents.sparkSession.sparkContext
    text = documents.select("text")
    total = F.sum("n").alias("n")
    codes = checkpointed(text.mapInArrow(_tally("contexts"), "key long, n long").groupBy("key").agg(total))
    # Short contexts are few whatever the corpus: two bytes and the next one.
    short, count = _sorted(codes.groupBy(F.col("key").bitwiseAND(F.lit(int(_mask(SHARED)))).alias("key")).agg(total))
    _, split = _sorted(_by_ending(codes).mapInArrow(_longer_evidence, "key long, split double").groupBy("key").agg(F.sum("split")))
    top = context.broadcast(build_tree(short, count, last=SHARED, split=split))
    frequent_codes = _sorted(_code_scores(codes.withColumn("wanted", _at_least(codes, FREQUENT_CODES)), top))

    tokens = checkpointed(text.mapInArrow(_tally("tokens"), "key long, n long").groupBy("key").agg(total))
    size = tokens.agg(F.coalesce(total, F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    frequent = _sorted(tokens.where(_at_least(tokens, FREQUENT_WORDS)).select("key", F.log10(F.col("n") + 0.5)))
    return LanguageModel(codes, top, context.broadcast(frequent_codes), context.broadcast(frequent), tokens, size["n"], size["distinct"])


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores every text; null counts as empty.

    Adds ``n_tokens`` (words and the end), ``n_known`` (tokens that the model
    has seen), ``base_score`` (log10 probability by token counts) and ``score``
    (log10 probability by the context tree) in place of columns of those names.
    Rows stay as they are, repeated ones too.
    """
    frequent_codes, frequent = model.frequent_codes, model.frequent

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base:double,score:double,words:array<long>,codes:array<long>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        recent = RecentCodes(*frequent_codes.value)
        for column in batches:
            yield pa.concat_arrays([score_run(run, recent) for run in texts(column)])

    def lists(values: np.ndarray, text_of: np.ndarray, run: Texts) -> pa.Array:
        ends = np.append(0, np.cumsum(per_text(run, text_of)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[np.argsort(text_of, kind="stable")]))

    def score_run(run: Texts, recent: RecentCodes) -> pa.Array:
        codes, owner = byte_contexts(run)
        value = recent.values(codes)
        rare = np.isnan(value)
        keys, logs = frequent.value
        token, text_of = token_hashes(run)
        token = np.append(token, np.full(len(run), _END_TOKEN)).view(np.int64)
        text_of = np.append(text_of, np.arange(len(run)))
        at = np.searchsorted(keys, token)
        known = at < len(keys)
        known[known] = keys[at[known]] == token[known]
        columns = {
            "n_tokens": pa.array(per_text(run, text_of)),
            "n_known": pa.array(per_text(run, text_of[known])),
            "base": pa.array(per_text(run, text_of[known], logs[at[known]]).astype(float)),
            "score": pa.array(per_text(run, owner, np.where(rare, 0.0, value))),
            "words": lists(token[~known], text_of[~known], run),
            "codes": lists(codes[rare], owner[rare], run),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    added = ["n_tokens", "n_known", "base_score", "score"]
    own = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name not in added and name != "text"])
    rows = checkpointed(documents.select(F.monotonically_increasing_id().alias("row"), own.alias("own"), scored("text").alias("s")))
    # Words and contexts that are not among the most frequent are looked up by a join.
    rare_codes = rows.select("row", F.explode("s.codes").alias("key"))
    asked = rare_codes.select("key", F.lit(0).cast("long").alias("n"), F.lit(True).alias("wanted"))
    asked = asked.union(model.codes.select("key", "n", F.lit(False))).groupBy("key").agg(F.sum("n").alias("n"), F.bool_or("wanted").alias("wanted"))
    codes = rare_codes.join(_code_scores(asked, model.top), "key").select("row", F.lit(None).cast("long").alias("n"), F.lit(0.0).alias("base"), "value")
    words_ = rows.select("row", F.explode("s.words").alias("key")).join(model.tokens, "key", "left")
    words_ = words_.select("row", "n", F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("base"), F.lit(0.0).alias("value"))
    more = words_.union(codes).groupBy("row").agg(F.count("n").alias("more_known"), F.sum("base").alias("more_base"), F.sum("value").alias("more_score"))
    share = math.log10(model.total + 0.5 * (model.distinct + 1))
    return rows.join(more, "row", "left").select(
        "own.*",
        "s.n_tokens",
        (F.col("s.n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("s.base") + F.coalesce("more_base", F.lit(0.0)) - F.col("s.n_tokens") * share).alias("base_score"),
        (F.col("s.score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents by a model of four fifths of them; ``held_out`` marks the others."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    documents = read_table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = fit(documents.where(~F.col("held_out")))
    return score(documents, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
