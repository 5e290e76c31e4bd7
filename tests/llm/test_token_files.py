import os

import numpy as np
import tokenizers

from consoflow.llm import token_files


def test_grammars_expand_to_their_tokens():
    rng = np.random.default_rng(4)
    for tokens in (np.zeros(0, int), np.array([7]), np.tile([5, 5, 5, 2, 9, 5, 5], 300), rng.integers(0, 9, 20_000)):
        grammar, stands_for = token_files.compress(tokens)
        assert np.array_equal(token_files.expand(grammar, grammar.symbols), tokens) and stands_for.sum() == len(tokens)
        for start, stop in ((0, len(tokens)), (3, 4), (len(tokens) // 3, len(tokens) // 2), (2, 2)):
            assert np.array_equal(token_files.token_range(grammar, grammar.symbols, start, stop), tokens[start:stop])
    assert len(grammar.symbols) < len(tokens)


def test_files_hold_every_document_in_order(spark, scratch, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = tokenizers.Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ["one two one two one two " * 300, None, "", "<|endoftext|> #", "é\n\n  x", "long" * 9000, "same", "same"]
    rows = [(i * 7 % 8, text, "own") for i, text in enumerate(texts)] + [(None, "no id", "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    with open(path, encoding="utf-8") as file:
        token_files.write_token_files(table, f"{scratch}/tokens", file.read())
    got = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda row: row.start)
    assert [row.doc_id for row in got] == [None, *range(8)]
    start, text_of = 0, {doc_id: text for doc_id, text, _ in rows}
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids == library.encode(text_of[row.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        start += len(ids)


def test_empty_table(spark, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", file.read())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_long_repeated_passages_become_one_symbol():
    passage = np.random.default_rng(5).permutation(np.arange(10, 2010))
    tokens = np.concatenate([np.append(passage, token_files.END_ID)] * 100)
    grammar, size = token_files.compress(tokens)
    assert size.tolist() == [2001] * 100
    assert (token_files.expand(grammar, grammar.symbols) == tokens).all()
