"""Token ids of a corpus in grammar-compressed files.

Documents are written in ascending ``doc_id`` order. A row of the dataset is a
block of documents:

- ``shard``, ``block``: order of the blocks; ``first_token``: tokens of the
  shard before this block.
- ``doc_ids`` (little-endian int64, with ``doc_known`` as one byte each, 0 for a
  null id) and ``symbol_ends`` (uint32): the documents and where each one's
  symbols end.
- ``symbols``: the block's symbols, uint16 or uint32 by ``width``. A symbol below
  ``base`` is a token id; symbol ``base + i`` stands for rule ``i``.
- ``rules`` (uint32 pairs) and ``lengths`` (uint32): the two symbols that each
  rule stands for, and how many tokens it expands to.

Blocks come from Re-Pair: the frequent pairs of neighbouring symbols become new
symbols, until none is frequent. No rule spans two documents, and the lengths tell
which symbols hold any given range of a document's tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consoflow.llm.pieces import PieceIds
from consoflow.llm.text import texts
from consoflow.sources.tables import new_run_dir, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

#: Tokens after which a block closes, and how often a pair must stand in it to become a rule.
BLOCK_TOKENS, LEAST_PAIRS = 1 << 20, 64

_FILE_SCHEMA = (
    "shard int, block int, first_token long, n_tokens long, doc_ids binary, doc_known binary, "
    "symbol_ends binary, base int, width int, symbols binary, rules binary, lengths binary"
)


class Grammar(NamedTuple):
    """Symbols of a block; ``rules[i]`` are the two symbols that ``base + i`` stands for."""

    base: int
    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray


def compress(tokens: np.ndarray, end_id: int = END_ID) -> tuple[Grammar, np.ndarray]:
    """The grammar of a token sequence, and how many tokens each of its symbols stands for.

    A pair whose first symbol ends with ``end_id`` is never replaced, so symbols end where documents end.
    """
    base = int(tokens.max(initial=0)) + 1
    symbols, size = tokens.astype(np.int64), np.ones(len(tokens), np.int64)
    rules, lengths = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
    following, closed = base, tokens == end_id
    # Only pairs with a new symbol, and frequent ones left where pairs overlapped, can be frequent in a later round.
    fresh = np.ones(len(tokens), bool)
    while len(symbols) > 1:
        places = np.flatnonzero((fresh[:-1] | fresh[1:]) & ~closed[:-1])
        pairs = symbols[places] << 32 | symbols[places + 1]
        encoded = pa.array(pairs).dictionary_encode()
        which, found = encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
        frequent = np.flatnonzero(np.bincount(which) >= LEAST_PAIRS)
        frequent = frequent[np.argsort(found[frequent])]
        number = np.full(len(found), -1)
        number[frequent] = np.arange(len(frequent))
        found, which = found[frequent], number[which]
        places, which = places[which >= 0], which[which >= 0]
        if not len(places):
            break
        # Where chosen pairs overlap, every other one is replaced.
        begins = np.append(True, np.diff(places) > 1)
        free = (places - np.maximum.accumulate(np.where(begins, places, 0))) % 2 == 0
        fresh[:] = False
        fresh[places[~free]] = True
        places, which = places[free], which[free]
        used = np.flatnonzero(np.bincount(which))
        which = np.searchsorted(used, which)
        rules.append(np.stack([found[used] >> 32, found[used] & 0xFFFFFFFF], axis=1))
        total = size[places] + size[places + 1]
        each = np.zeros(len(used), np.int64)
        each[which] = total
        lengths.append(each)
        symbols[places], size[places], closed[places], fresh[places] = following + which, total, closed[places + 1], True
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        symbols, size, closed, fresh = symbols[keep], size[keep], closed[keep], fresh[keep]
        following += len(used)
    return Grammar(base, symbols, np.concatenate(rules), np.concatenate(lengths)), size


def expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The tokens that some symbols of a grammar stand for."""
    while len(symbols) and (deep := symbols >= grammar.base).any():
        ends = np.cumsum(1 + deep)
        out = np.empty(ends[-1], np.int64)
        out[ends[~deep] - 1] = symbols[~deep]
        left_right = grammar.rules[symbols[deep] - grammar.base]
        out[ends[deep] - 2], out[ends[deep] - 1] = left_right[:, 0], left_right[:, 1]
        symbols = out
    return symbols


def token_range(grammar: Grammar, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a document, expanding only the symbols that hold them."""
    deep = symbols >= grammar.base
    size = np.ones(len(symbols), np.int64)
    size[deep] = grammar.lengths[symbols[deep] - grammar.base]
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skip = start - (int(ends[first - 1]) if first else 0)
    return expand(grammar, symbols[first:last])[skip : skip + max(0, stop - start)]


def read_block(row: dict) -> Iterator[tuple[int | None, Grammar, np.ndarray]]:
    """Document id, grammar and symbols of each document of a block."""
    kind = np.dtype(f"<u{row['width']}")
    grammar = Grammar(
        row["base"],
        np.frombuffer(row["symbols"], kind).astype(np.int64),
        np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2),
        np.frombuffer(row["lengths"], "<u4").astype(np.int64),
    )
    ids, known = np.frombuffer(row["doc_ids"], "<i8").tolist(), row["doc_known"]
    start = 0
    for doc_id, is_known, end in zip(ids, known, np.frombuffer(row["symbol_ends"], "<u4").tolist(), strict=True):
        yield doc_id if is_known else None, grammar, grammar.symbols[start:end]
        start = end


@lru_cache(maxsize=1)
def _piece_ids(tokenizer_json: str) -> PieceIds:
    """Piece ids by the tokenizers library; a Python worker keeps them for its later tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [each.ids for each in tokenizer.encode_batch_fast([piece.decode() for piece in pieces], add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(length.sum())), length

    return PieceIds(encode)


def _with_end(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds the end id to each document."""
    return np.insert(ids, ends, END_ID), ends + np.arange(1, len(ends) + 1)


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str) -> None:
    """Write the ids of all texts, each closed by the end id, to a new dataset at ``path``.

    Null counts as empty text. Documents with a null id come first; documents
    with equal ids stand in the order of their texts. An empty table gives a
    dataset without blocks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, shard = _piece_ids(shared.value), TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        done = number = 0

        def close() -> pa.RecordBatch:
            tokens = np.concatenate([ids for ids, _, _ in held])
            sizes = np.concatenate([np.diff(ends, prepend=0) for _, ends, _ in held])
            doc_ids = pa.concat_arrays([ids for _, _, ids in held])
            grammar, stands_for = compress(tokens)
            symbol_ends = np.searchsorted(np.cumsum(stands_for), np.cumsum(sizes)) + 1
            width = 2 if grammar.base + len(grammar.rules) <= 1 << 16 else 4
            row = {
                "shard": shard, "block": number, "first_token": done, "n_tokens": len(tokens),
                "doc_ids": doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
                "doc_known": np.asarray(doc_ids.is_valid()).astype(np.uint8).tobytes(),
                "symbol_ends": symbol_ends.astype("<u4").tobytes(), "base": grammar.base, "width": width,
                "symbols": grammar.symbols.astype(f"<u{width}").tobytes(),
                "rules": grammar.rules.astype("<u4").tobytes(), "lengths": grammar.lengths.astype("<u4").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=_arrow_schema())

        for batch in batches:
            for run in texts(batch["text"]):
                held.append((*_with_end(*pieces.encode(run)), batch["doc_id"].slice(run.first, len(run)).cast(pa.int64())))
                if (size := sum(len(ids) for ids, _, _ in held)) >= BLOCK_TOKENS:
                    yield close()
                    held, done, number = [], done + size, number + 1
        if held:
            yield close()

    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, _FILE_SCHEMA)
        .write.parquet(path)
    )


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _FILE_SCHEMA.split(", "))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (uint32 bytes) of each document."""
    files = spark.read.parquet(path)
    # One row per shard, however large the corpus is.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                start = block["before"] + block["first_token"]
                ids, starts, tokens = [], [], []
                for doc_id, grammar, symbols in read_block(block):
                    ids.append(doc_id)
                    starts.append(start)
                    tokens.append(expand(grammar, symbols).astype("<u4").tobytes())
                    start += len(tokens[-1]) // 4
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "start", "ids"])

    return files.join(F.broadcast(before), "shard").mapInArrow(documents, "doc_id long, start long, ids binary")


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place, length and CRC-32."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_json)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
