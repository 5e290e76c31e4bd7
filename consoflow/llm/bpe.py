"""Byte-level BPE encoding and decoding with recursive queries.

Each task holds the merge table in an in-process DuckDB. Token-position rows
of the words not seen before join that table; every round contracts, in each
word, the leftmost pair of lowest rank, until no pair of any word can merge.
Decoding joins ids with the vocabulary and concatenates the bytes in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.llm.pieces import PieceIds
from consoflow.llm.text import Texts, texts
from consoflow.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Token-position rows given to one query, and rounds after which a query on
#: long words starts anew from its last round; both only bound memory.
_ROWS, _ROUNDS = 250_000, 64
#: Bytes from which a word counts as long.
_LONG = 64

_CONTRACT = """
WITH RECURSIVE contracted AS (
    SELECT word, pos, id, 0 AS round FROM letters
  UNION ALL (
    WITH beside AS (
        SELECT word, pos, id, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos
        FROM contracted WINDOW w AS (PARTITION BY word ORDER BY pos)
    ), least AS (
        SELECT word, min(struct_pack(merged := merged, pos := pos, next_pos := next_pos)) AS first
        FROM beside JOIN merges ON left_id = id AND right_id = next_id GROUP BY word
    )
    SELECT word, pos, CASE WHEN pos = first.pos THEN first.merged ELSE id END, round + 1
    FROM contracted JOIN least USING (word) WHERE pos <> first.next_pos
  )
)
SELECT word, pos, id, 0 AS round FROM contracted
QUALIFY round = max(round) OVER (PARTITION BY word) ORDER BY word, pos
"""

# The same result for long words in fewer rounds: each round merges the lowest pair at every
# place in the word, unless a merge makes a pair of still lower rank with a neighbour.
# In a run of equal tokens, pairs are taken from the left: x x x becomes xx x.
_CONTRACT_LONG = f"""
WITH RECURSIVE contracted AS (
    SELECT word, pos, id, 0 AS round FROM letters
  UNION ALL (
    WITH beside AS (
        SELECT *, lag(id) OVER w AS last_id, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos, lead(id, 2) OVER w AS later_id
        FROM contracted WHERE round < {_ROUNDS} WINDOW w AS (PARTITION BY word ORDER BY pos)
    ), runs AS (
        SELECT *, max(CASE WHEN last_id IS DISTINCT FROM id THEN pos END) OVER (PARTITION BY word ORDER BY pos) AS run
        FROM beside
    ), pairs AS (
        SELECT runs.*, merged, min(merged) OVER (PARTITION BY word) AS least
        FROM runs LEFT JOIN merges ON left_id = id AND right_id = next_id
    ), lowest AS (
        SELECT word, pos, pairs.merged, next_id <> id OR (pos - run) // (next_pos - pos) % 2 = 0 AS free,
            pos = min(pos) OVER (PARTITION BY word) AS leftmost,
            bool_or(coalesce(least(a.merged, b.merged, c.merged) < pairs.merged, false)) OVER (PARTITION BY word) AS alone
        FROM (SELECT * FROM pairs WHERE merged = least) AS pairs
        LEFT JOIN merges a ON a.left_id = last_id AND a.right_id = pairs.merged
        LEFT JOIN merges b ON b.left_id = pairs.merged AND b.right_id = later_id
        LEFT JOIN merges c ON c.left_id = pairs.merged AND c.right_id = pairs.merged
    ), hits AS (
        SELECT pairs.word, pairs.pos, pairs.round, coalesce(lowest.merged, pairs.id) AS id, lowest.merged IS NOT NULL AS hit
        FROM pairs LEFT JOIN lowest ON lowest.word = pairs.word AND lowest.pos = pairs.pos AND (leftmost OR free AND NOT alone)
        WHERE least IS NOT NULL
    )
    SELECT word, pos, id, round + 1
    FROM hits QUALIFY NOT lag(hit, 1, false) OVER (PARTITION BY word ORDER BY pos)
  )
)
SELECT word, pos, id, round FROM contracted
QUALIFY round = max(round) OVER (PARTITION BY word) ORDER BY word, pos
"""

_DECODE = """
SELECT text, string_agg(letters, '' ORDER BY pos) AS letters
FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


class Codec:
    """Encodes pieces and decodes ids by the ranks of one vocabulary."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        parts = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        left_id, right_id, merged = map(pa.array, np.array(parts, np.int32).reshape(-1, 3).T)
        # One character stands for each byte, as text can be concatenated in order.
        letters = ["".join(chr(byte or 256) for byte in token) for token in self.ranks]
        self._bytes = np.array([self.ranks.get(bytes([byte]), -1) for byte in range(256)], np.int32)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        self._create("CREATE TABLE merges AS SELECT * FROM given", pa.table({"left_id": left_id, "right_id": right_id, "merged": merged}))
        self._create("CREATE TABLE vocabulary AS SELECT * FROM given", pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "letters": letters}))
        self.pieces = PieceIds(self._contract)

    def _create(self, statement: str, given: pa.Table | None = None) -> None:
        if given is not None:
            self._db.register("given", given)
        self._db.execute(statement)

    def _select(self, query: str, name: str, rows: pa.Table) -> pa.Table:
        self._db.register(name, rows)
        try:
            return self._db.sql(query).to_arrow_table()
        finally:
            self._db.unregister(name)

    def _contract(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in turn, and how many each has."""
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in pieces), np.int32, len(pieces))
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        number, token = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        for query, some in ((_CONTRACT, size < _LONG), (_CONTRACT_LONG, size >= _LONG)):
            left = np.flatnonzero(some & (whole < 0))
            cuts = np.flatnonzero(np.diff(np.cumsum(size[left]) // _ROWS)) + 1
            for part in np.split(left, cuts):
                for words, ids in self._contract_words(query, part, size[part], b"".join(pieces[i] for i in part.tolist())):
                    number.append(words)
                    token.append(ids)
        number, token = np.concatenate(number), np.concatenate(token)
        return token[np.argsort(number, kind="stable")], np.bincount(number, minlength=len(pieces))

    def _contract_words(self, query: str, numbers: np.ndarray, size: np.ndarray, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word and id of each token, words that finish together at a time."""
        word = np.repeat(numbers, size).astype(np.int32)
        pos = (np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)).astype(np.int32)
        token = self._bytes[np.frombuffer(data, np.uint8)]
        while len(word):
            out = self._select(query, "letters", pa.table({"word": word, "pos": pos, "id": token}))
            word, pos, token, rounds = (out[name].to_numpy() for name in ("word", "pos", "id", "round"))
            done = rounds < _ROUNDS
            yield word[done], token[done]
            word, pos, token = word[~done], pos[~done], token[~done]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each id sequence."""
        out, low = [b""] * len(ids), 0
        ends = np.cumsum([len(each) for each in ids])
        while low < len(ids):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _ROWS, "right")))
            some = ids[low:high]
            flat = np.concatenate(some)
            rows = pa.table({"text": np.repeat(np.arange(low, high), list(map(len, some))), "pos": np.arange(len(flat)), "id": flat})
            found = self._select(_DECODE, "ids", rows)
            for text, letters in zip(found["text"].to_pylist(), found["letters"].to_pylist(), strict=True):
                out[text] = letters.encode("utf-16-le")[::2] if "Ā" in letters else letters.encode("latin-1")
            low = high
        return out


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> Codec:
    """The codec of a vocabulary; a Python worker keeps it for its later tasks."""
    return Codec(rank_lines)


def read_ranks(path: str) -> bytes:
    """The lines of a rank file: a token in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, rank_lines: bytes) -> DataFrame:
    """Adds ``ids`` of ``text`` (little-endian unsigned 32-bit integers) and ``decoded``, the bytes those ids stand for.

    Null counts as empty text and gives empty bytes. Strings that look like
    special tokens are ordinary text. Rows and other columns stay as they are;
    columns already named ``ids`` or ``decoded`` are replaced. An empty table
    gives an empty table.
    """
    shared = documents.sparkSession.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def code(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(shared.value)
        for batch in column:
            yield pa.concat_arrays([_coded(own, run) for run in texts(batch)])

    coded = documents.withColumn("ids", code("text"))
    return coded.withColumn("decoded", F.col("ids.decoded")).withColumn("ids", F.col("ids.ids"))


def _coded(own: Codec, run: Texts) -> pa.Array:
    ids, ends = own.pieces.encode(run)
    each = np.split(ids, ends[:-1])
    return pa.StructArray.from_arrays([pa.array([some.astype("<u4").tobytes() for some in each], pa.binary()), pa.array(own.decode(each), pa.binary())], ["ids", "decoded"])


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the bytes decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
