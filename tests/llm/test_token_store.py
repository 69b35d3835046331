from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paytrail.llm import anchors, token_store


def test_files_round_trip(spark, odd_docs, tmp_path):
    extra = [(7, "It's A TEST of　 <|endoftext|> é ́x 12 don't!!"), (None, "last")]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string")).repartition(4)
    path = str(tmp_path / "tokens")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_store.store_tokens(docs, 2, path).collect()}
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, {}
    for doc_id, text in sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is None, r[0])):
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected
    assert spark.read.orc(path).where("doc_id = 7").count() == 1


def test_no_documents(spark, odd_docs):
    assert token_store.store_tokens(odd_docs.where("false"), 2).count() == 0


def test_special_tokens_count_only_as_spelled(spark, tmp_path):
    texts = ["a <|ENDOFTEXT|> b", "a<|endoftext|>b", "<|EndOfText|><|endoftext|>", "plain Text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_store.store_tokens(docs, 2, str(tmp_path / "tokens"))
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    files = {r.doc_id: list(r.ids) for r in spark.read.orc(str(tmp_path / "tokens")).collect()}
    assert files == {i: model.encode(t, add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def test_files_are_ordered_by_number(spark):
    names = [f"part-{n}-x-c{c}.zstd.orc" for n, c in (("00002", "000"), ("99999", "000"), ("99999", "001"), ("100000", "000"))]
    numbers = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").select(token_store.file_number(F.col("name"))).collect()]
    assert numbers == sorted(numbers) and len(set(numbers)) == 4


def test_long_text_leaves_little_memory_behind():
    before = set(map(id, (anchors._UP, anchors._DOWN)))
    hashed = anchors.RangeHash(np.zeros(20_000_000, np.uint8))
    assert hashed.down.nbytes < 100_000
    assert {id(v) for v in vars(anchors).values() if isinstance(v, np.ndarray) and v.nbytes > 10_000} == before
