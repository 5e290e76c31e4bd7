import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from consoflow.llm import bpe, pieces
from consoflow.llm.text import texts

# Made-up texts with odd characters, white space and long runs.
TEXTS = [
    None, "", " ", "  a  b\n\n c\t", "don't 'tis we'll ''s !'s x're'velo", "<|endoftext|> x", "x\x00y\x1c é'là 𝔘𝔫 12½", "a" * 3000,
    "ab" * 500 + "é" * 400, "한국어 テスト" * 20, "".join(random.Random(1).choices("acgt", k=1500)),
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def test_pieces_match_the_pattern():
    made = ["".join(random.Random(i).choices("ab'stredlvm \n\t1é! ", k=i % 40)) for i in range(3000)]
    for run in texts(pa.array(made + [text or "" for text in TEXTS]), most_bytes=5000):
        starts, first = pieces.split(run)
        data = run.data.tobytes()
        for i in range(len(run)):
            text = data[run.offsets[i] : run.offsets[i + 1]].decode()
            assert [data[starts[j] : starts[j + 1]].decode() for j in range(first[i], first[i + 1])] == regex.findall(pieces.PATTERN, text)


def test_ids_match_the_library_and_decode(spark, ranks):
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=pieces.PATTERN, mergeable_ranks=known, special_tokens={})
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS + TEXTS[3:6])] + [(None, "no id", "kept")]
    table = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = bpe.encode_documents(table, ranks).collect()
    assert len(got) == len(rows)
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert bpe.encode_documents(table.limit(0), ranks).count() == 0


def test_long_words_of_two_letters_keep_their_own_ids(ranks):
    """Two words in which the second half is the first with its letters swapped have sums that are easily equal."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: 98, 98: 97})
    words = [word, word.translate({97: 98, 98: 97})]
    own = bpe.codec(ranks)
    encoding = tiktoken.Encoding("own", pat_str=pieces.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    (run,) = texts(pa.array(words))
    ids, ends = own.pieces.encode(run)
    assert [each.tolist() for each in np.split(ids, ends[:-1])] == [encoding.encode_ordinary(each) for each in words]
