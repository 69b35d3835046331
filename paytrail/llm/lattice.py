"""Score texts by a subword lattice: the probability of a text over all its segmentations.

The pieces of an existing vocabulary, which brings a first score for each piece, are weighted by how often
the training documents are expected to use them. A forward recursion in log space then sums over all ways
to split a word, so no single segmentation is preferred.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.anchors import RangeHash, split_words
from paytrail.storage import stored
from paytrail.llm.wordpieces import tokenizer_file

#: The most frequent words, whose scores every task holds; all others are joined.
HEAD_WORDS = 1 << 17
WORD_START, WORD_END = "▁", "\n"
_LOG10 = math.log(10)
BATCH_BYTES = 4 << 20


class Lattice:
    """Pieces with their log probabilities; a character outside the vocabulary is spelled in bytes.

    Many words are read at once. Each place between two characters is a node, each piece found in a word is
    an arc from the node before it to the node after it, and all words advance together, one place at a time.
    """

    def __init__(self, pieces: dict[str, float], unknown_byte: float):
        self.pieces, self.unknown_byte = pieces, unknown_byte

    @functools.cached_property
    def finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, piece in enumerate(self.pieces):
            if WORD_END not in piece:
                finder.add_word(piece, i)
        finder.make_automaton()
        return finder

    @functools.cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Log probability and length of each piece."""
        return np.array([*self.pieces.values()], float), np.array([*map(len, self.pieces)], np.int64)

    def forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, pd.DataFrame, np.ndarray]:
        """Log probability of each node summed over its segmentations, last node of each word, and arcs with the bounds of each place."""
        text = "".join([WORD_START + w + WORD_END for w in words])
        letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        last = np.flatnonzero(letters == ord(WORD_END))
        place = np.arange(len(letters)) - np.repeat(np.append(0, last + 1)[:-1], np.diff(last, prepend=-1))

        weights, lengths = self.tables
        found = np.fromiter(chain.from_iterable(self.finder.iter(text)), np.int64).reshape(-1, 2) if len(self.finder) else np.empty((0, 2), np.int64)
        end, piece = found[:, 0] + 1, found[:, 1]
        spelled = letters != ord(WORD_END)
        spelled[end[lengths[piece] == 1] - 1] = False
        spelled = np.flatnonzero(spelled)
        n_bytes = 1 + sum((letters[spelled] >= limit).astype(np.int64) for limit in (0x80, 0x800, 0x10000))
        arcs = pd.DataFrame({"start": np.append(end - lengths[piece], spelled), "end": np.append(end, spelled + 1),
                             "piece": np.append(piece, np.full(len(spelled), len(weights))),
                             "weight": np.append(weights[piece], self.unknown_byte * n_bytes)})
        arcs = arcs.iloc[np.lexsort((arcs["end"], place[arcs["end"]]))]

        start, end, weight = (arcs[c].to_numpy() for c in ("start", "end", "weight"))
        bounds = np.searchsorted(place[end], np.arange(1, place.max(initial=0) + 2))
        total = np.zeros(len(letters))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            nodes = end[low:high]
            opens = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
            total[nodes[opens]] = np.logaddexp.reduceat(total[start[low:high]] + weight[low:high], opens)
        return total, last, arcs, bounds

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word."""
        total, last, _, _ = self.forward(words)
        return total[last]

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece when each word is read so many times; the last entry is for spelled characters."""
        total, last, arcs, bounds = self.forward(words)
        start, end, piece, weight = (arcs[c].to_numpy() for c in ("start", "end", "piece", "weight"))
        uses = np.exp(total[start] + weight - total[end])
        reached = np.zeros(len(total))
        reached[last] = times
        for low, high in zip(bounds[-2::-1].tolist(), bounds[:0:-1].tolist()):
            uses[low:high] *= reached[end[low:high]]
            np.add.at(reached, start[low:high], uses[low:high])
        return np.bincount(piece, uses, len(self.pieces) + 1)


def vocabulary(model: bytes) -> dict[str, float]:
    """The file's pieces with log probabilities; a rank, as merge-based files give, counts as a Zipf rank."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    usable = [i for i in range(processor.get_piece_size()) if not (
        processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.get_score(i) < -1e6)]
    scores = np.array([processor.get_score(i) for i in usable])
    if (scores == np.round(scores)).all():
        scores = -np.log(10 - scores)
    scores -= np.log(np.exp(scores - scores.max()).sum()) + scores.max()
    return {processor.id_to_piece(i): float(s) for i, s in zip(usable, scores)}


def decoded(words: pd.Series) -> list[str]:
    return [w.decode("utf-8", "replace") for w in words]


def count_words(texts: DataFrame) -> DataFrame:
    """Distinct lower-case words of all texts, with how often the training texts have them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // (8 * BATCH_BYTES)):
                seen, other = Counter(), set()
                for held_out, text in zip(part["held_out"], part["text"]):
                    (other if held_out else seen).update(text.lower().split())
                other -= seen.keys()
                yield pd.DataFrame({"word": [*seen, *other], "times": [*seen.values(), *([0] * len(other))]})

    return texts.mapInPandas(count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def learn_pieces(words: DataFrame, documents: int, model: bytes) -> tuple[Lattice, float]:
    """One round of expectation maximisation over the training words; returns the lattice and the end's log probability."""
    first = Lattice(vocabulary(model), -20.0)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(len(first.pieces) + 1)
        for batch in batches:
            uses += first.expected(decoded(batch["word"]), batch["times"].to_numpy())
        yield pd.DataFrame({"piece": [*first.pieces, ""], "uses": uses})[uses > 0]

    found = (words.where("times > 0").mapInPandas(expect, "piece string, uses double")
             .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())  # at most one row for each piece
    uses = dict(zip(found["piece"], found["uses"]))
    total = sum(uses.values()) + 0.1 * (len(first.pieces) + 1) + documents + 1
    log = lambda n: math.log((n + 0.1) / total)
    return Lattice({p: log(uses.get(p, 0.0)) for p in first.pieces}, log(uses.get("", 0.0)) - math.log(256)), math.log((documents + 1) / total)


def score_documents(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer_name: str = "piece_bpe_32k.model",
                    id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    The model learns from documents whose crc32(id) does not leave ``held_out_fold`` modulo ``folds``; a missing
    id counts as training. ``score`` is the text's log10 probability under the lattice. ``base_score`` is that of
    single words with add-one smoothing. Both include the end of the text as a token. Missing texts are empty.
    Words are matched by a 64-bit hash.
    """
    model = tokenizer_file(tokenizer_name, tokenizer_dir)
    fold = F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == held_out_fold
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(fold, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    documents = texts.where("not held_out").count()
    words = stored(count_words(texts), "words")
    tokens, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)).first()
    tokens, distinct = tokens + documents, distinct + (documents > 0)
    lattice, end = learn_pieces(words, documents, model)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data, starts, stops = split_words(b" ".join(batch["word"]))
            yield pd.DataFrame({"word": RangeHash(data)(starts, stops).view(np.int64), "times": batch["times"],
                                "log_p": lattice.score(decoded(batch["word"])) / _LOG10})

    weighed = stored(words.mapInPandas(weigh, "word long, times long, log_p double"), "word-scores")
    head = weighed.orderBy(F.desc("times"), "word").limit(HEAD_WORDS).toPandas().sort_values("word", ignore_index=True)
    head = docs.sparkSession.sparkContext.broadcast((head["word"].to_numpy(), head["times"].to_numpy(), head["log_p"].to_numpy()))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, times, log_p = head.value
        counts = np.log10(times + 1.0)
        for batch in batches:
            rows = []
            for doc_id, held_out, text in batch.itertuples(index=False):
                data, starts, stops = split_words(text.lower())
                seen = RangeHash(data)(starts, stops).view(np.int64) if len(starts) else np.empty(0, np.int64)
                at = np.minimum(np.searchsorted(known, seen), max(0, len(known) - 1))
                hit = known[at] == seen if len(known) else np.zeros(len(seen), bool)
                rare, uses = np.unique(seen[~hit], return_counts=True)
                at = at[hit]
                rows.append((doc_id, held_out, len(seen), int(np.count_nonzero(times[at])), float(counts[at].sum()),
                             float(log_p[at].sum()), rare, uses))
            yield pd.DataFrame(rows, columns=["doc_id", "held_out", "n", "known", "counts", "log_p", "rare", "uses"]).astype({"doc_id": "Int64"})

    parts = stored(texts.mapInPandas(add_up, "doc_id long, held_out boolean, n long, known long, counts double, log_p double, "
                                             "rare array<long>, uses array<int>").withColumn("place", F.monotonically_increasing_id()), "document-parts")
    rare = parts.select("place", F.explode(F.arrays_zip("rare", "uses")).alias("r")).select("place", F.col("r.rare").alias("word"), "r.uses")
    added = (rare.join(weighed, "word").groupBy("place")
             .agg(F.sum(F.when(F.col("times") > 0, F.col("uses")).otherwise(0)).alias("more_known"),
                  F.sum(F.col("uses") * F.log10(F.col("times") + 1.0)).alias("more_counts"), F.sum(F.col("uses") * F.col("log_p")).alias("more_log_p")))
    sum_of = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return parts.drop("rare", "uses").join(added, "place", "left").select(
        "doc_id", "held_out", (F.col("n") + 1).alias("n_tokens"), (sum_of("known", "more_known") + int(documents > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (sum_of("counts", "more_counts") + math.log10(documents + 1) - (F.col("n") + 1) * math.log10(tokens + distinct + 1)).alias("base_score"),
        (sum_of("log_p", "more_log_p") + end / _LOG10).alias("score"))
