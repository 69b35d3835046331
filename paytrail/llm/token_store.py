"""Token ids in ORC files: integer run-length encoding, row indexes, and Bloom filters on document ids.

Files hold ascending ranges of doc_id, or of another order such as that of training. A reader takes stripes
in parallel, and skips those whose statistics or Bloom filter rule out the documents it wants.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from paytrail.llm.anchors import LAST_ID
from paytrail.storage import new_folder, stored
from paytrail.llm.wordpieces import WordEncoder, tokenizer_file
from paytrail.llm.workers import frugal

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
}
#: Bytes of text encoded at once.
BATCH_BYTES = 2 << 20
#: Words that are a run of Latin letters with nothing but marks and symbols after it; an apostrophe may open a word's ending.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


@lru_cache(maxsize=1)
def loaded(tokenizer: bytes) -> Tokenizer:
    """The tokenizer, loaded once in each worker: one that has encoded text leaves memory behind when it is dropped."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task on each core
    return Tokenizer.from_buffer(tokenizer)


def text_encoder(tokenizer: bytes) -> Callable[[list[bytes]], list[np.ndarray]]:
    """Encode texts word by word; plain words only need lower case and the vocabulary's letter for each byte.

    Special tokens count only as they are spelled. A text that has one in other letters is encoded as a whole. The
    words it knows go with the encoder when a task ends, so that a worker has their memory for other work.
    """
    model = loaded(tokenizer)
    tokenize, match = model.model.tokenize, _PLAIN.fullmatch
    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelled = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
    whole = lambda words: [e.ids for e in model.encode_batch(words, add_special_tokens=False)]
    special = [t.content.encode() for t in model.get_added_tokens_decoder().values()]
    spell = lambda letters: letters if letters.isascii() else letters.translate(spelled)
    marks: dict[str, list[int]] = {"": []}

    def encode(words: list[str]) -> list[list[int]]:
        plain = [match(w) for w in words]
        others = iter(whole([w for w, m in zip(words, plain) if not m]))
        fresh = list({m[2] for m in plain if m} - marks.keys())
        marks.update(zip(fresh, whole(fresh)))
        return [[t.id for t in tokenize(spell(m[1].lower()))] + marks[m[2]] if m else next(others) for m in plain]

    words = WordEncoder(encode, marks_apart=True)

    def encode_texts(texts: list[bytes]) -> list[np.ndarray]:
        lower = [t.lower() for t in texts]
        found = words(lower)
        for i, (text, small) in enumerate(zip(texts, lower)):
            if any(small.count(s) != text.count(s) for s in special):
                found[i] = np.array(whole([text.decode()])[0], np.int32)
        return found

    return encode_texts


def stored_order() -> list[Column]:
    """The order in which the rows of a stored Parquet table were written, for a table just read."""
    return [file_number(F.col("_metadata.file_name")), F.col("_metadata.row_index")]


def file_number(name: Column) -> Column:
    """The place of a file that Spark wrote, by the numbers in its name: of its task, and of the file within the task."""
    return F.regexp_extract(name, r"part-(\d+)", 1).cast("long") * (1 << 20) + F.regexp_extract(name, r"-c(\d+)", 1).cast("long")


def encode_texts(docs: DataFrame, tokenizer: bytes, end_id: int, order: Sequence[Column] = (), id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id and ids (each text's token ids and ``end_id``), sorted by ``order`` or else doc_id within ascending partitions."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            sizes = batch["text"].str.len().cumsum()
            for _, part in batch.groupby(sizes // BATCH_BYTES):
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": [np.append(ids, np.int32(end_id)) for ids in encoder(part["text"].tolist())]})

    keys = [f"key_{i}" for i in range(len(order))]
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"), *(c.alias(k) for c, k in zip(order, keys)))
    keys = keys or ["doc_id"]
    return (rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "text").select("doc_id", "text")
            .mapInPandas(frugal(encode), "doc_id long, ids array<int>"))


def write_tokens(docs: DataFrame, path: str, end_id: int, order: Sequence[Column] = (), tokenizer_name: str = "word_bpe_49k.json",
                 tokenizer_dir: str | None = None) -> None:
    """Write the token files of all documents. A missing text counts as empty; in order of doc_id, a missing id comes last.

    The tokenizer must lower-case texts and treat runs of letters on their own, as word-level BPE does.
    """
    encode_texts(docs, tokenizer_file(tokenizer_name, tokenizer_dir), end_id, order).write.options(**ORC_OPTIONS).orc(path)


def token_index(frame: DataFrame, inside: Sequence[str] = ("doc_id", "n_tokens", "ids_crc32")) -> DataFrame:
    """Per document of the token files: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32.

    Only counts and checksums leave the files. The running total is taken inside each file, and one total
    per file is carried over. ``inside`` orders the documents of a file; "block" and "row" are their places in it.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["file", "block", "row", "doc_id"]].assign(
                n_tokens=batch["ids"].str.len(),
                ids_crc32=[zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes()) for ids in batch["ids"]])

    rows = stored(frame.select("doc_id", "ids", file_number(F.col("_metadata.file_name")).alias("file"), F.col("_metadata.file_block_start").alias("block"),
                               F.monotonically_increasing_id().alias("row"))
                  .mapInPandas(frugal(measure), "file long, block long, row long, doc_id long, n_tokens long, ids_crc32 long"), "token-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("file").orderBy(*inside).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).join(offsets, "file")
            .select(F.when(F.col("doc_id") != LAST_ID, F.col("doc_id")).alias("doc_id"),
                    (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def store_tokens(docs: DataFrame, end_id: int, path: str | None = None, order: Sequence[Column] = (), **tokenizer: str) -> DataFrame:
    """Write the token files to ``path``, by default a new folder in shared storage, and index what was written.

    Documents are sorted by ``order``, by default by doc_id.
    """
    spark = docs.sparkSession
    path = path or new_folder(spark, "tokens")
    write_tokens(docs, path, end_id, order, **tokenizer)
    files = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return token_index(files, ("block", "row")) if order else token_index(files)
