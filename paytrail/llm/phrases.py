"""Phrases whose words occur together much more often than apart.

Every run of one to ``longest`` words gets a Rabin-Karp fingerprint from prefix polynomials over the text. A
shuffle adds up the fingerprints, each with a pointer to a document that holds it. Only phrases that occur often
enough are read back from the text, and there a second hash shows whether different phrases shared a fingerprint.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.llm.anchors import RangeHash, scramble
from paytrail.storage import stored

NO_LANGUAGE = "und"
#: Bytes of text hashed at once, and word runs gathered before equal ones are merged.
BLOCK_BYTES = 2 << 20
HELD_RUNS = 3 << 20
#: 64-bit words of the filter that says which shorter phrases are frequent. Beyond its capacity it only lets more runs pass.
FILTER_WORDS = 1 << 21

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_CUT = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
_CHECK_VALUES = scramble(np.arange(301, 557, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Runs:
    """The words of several texts, and fingerprints of their runs within pieces between punctuation marks."""

    def __init__(self, texts: list[bytes], seeds: list[int]):
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], kind == 0)).astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), start)
        self.owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
        keep = kind == 0
        keep[stop] = True
        self.joined = np.where(kind == 0, data, np.uint8(32))[keep]
        ends = np.cumsum(stop - start + 1)
        self.start, self.stop = ends - (stop - start + 1), ends - 1
        self.seed = np.array(seeds, np.uint64)[self.owner] if len(texts) else np.empty(0, np.uint64)
        self.hashed = RangeHash(self.joined)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CHECK_VALUES[self.joined])))

    def bounds(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, and byte range, of every run of ``size`` words."""
        first = np.flatnonzero(self.piece[size - 1:] == self.piece[:max(0, len(self.piece) - size + 1)])
        return first, self.start[first], self.stop[first + size - 1]

    def fingerprints(self, size: int) -> np.ndarray:
        first, start, stop = self.bounds(size)
        return fingerprint(self.hashed(start, stop) ^ self.seed[first])

    def checks(self, size: int) -> np.ndarray:
        """A second hash of 16 bits, independent of the fingerprint, so that sums of it stay small."""
        _, start, stop = self.bounds(size)
        return (scramble(self.sums[stop] - self.sums[start]) & np.uint64(0xFFFF)).astype(np.int64)


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def language_seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def parts(text: bytes) -> Iterator[bytes]:
    """The text, or if it is long its parts, cut at punctuation marks, which no phrase crosses."""
    begin = 0
    while len(text) - begin > BLOCK_BYTES:
        cut = _CUT.search(text, begin + BLOCK_BYTES)
        if not cut:
            break
        yield text[begin:cut.end()]
        begin = cut.end()
    yield text[begin:]


def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Runs, pd.DataFrame]]:
    """Runs over blocks of texts, each with the rows of ``batches`` that its owners number."""
    for batch in batches:
        seeds = {lang: language_seed(lang) for lang in set(batch["lang"])}
        texts, rows, size = [], [], 0
        for i, (text, lang) in enumerate(zip(batch["text"], batch["lang"])):
            for part in parts(text):
                texts.append(part)
                rows.append(i)
                size += len(part)
                if size >= BLOCK_BYTES:
                    held = batch.iloc[rows]
                    yield Runs(texts, [seeds[x] for x in held["lang"]]), held
                    texts, rows, size = [], [], 0
        if texts:
            held = batch.iloc[rows]
            yield Runs(texts, [seeds[x] for x in held["lang"]]), held


def filter_bits(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint's word in the filter, and its bits in that word."""
    x = prints.view(np.uint64)
    one = np.uint64(1)
    return (x % np.uint64(FILTER_WORDS)).astype(np.int64), (one << (x >> np.uint64(58))) | (one << ((x >> np.uint64(50)) & np.uint64(63)))


def frequent_filter(frequent: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets every given fingerprint pass, and few others."""

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, bits = filter_bits(batch["fingerprint"].to_numpy())
            yield pd.DataFrame({"word": word, "bits": bits.view(np.int64)})

    rows = (frequent.select("fingerprint").mapInPandas(fill, "word long, bits long").groupBy("word")
            .agg(F.bit_or("bits").alias("bits")).toArrow())  # at most one row for each word, as columns and not as row objects
    words = np.zeros(FILTER_WORDS, np.uint64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return words


def passes(known: np.ndarray, prints: np.ndarray) -> np.ndarray:
    word, bits = filter_bits(prints)
    return known[word] & bits == bits


def frequent_runs(texts: DataFrame, size: int, least: int, shorter: np.ndarray | None) -> DataFrame:
    """Fingerprints of ``size`` words that occur ``least`` times or more: fingerprint, size, n, checks, row.

    ``shorter`` filters the runs one word shorter, both of which must be frequent. For single words, the
    empty phrase is added, which counts the words of a language.
    """

    def merged(held: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        prints, checks, rows = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        opens = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.empty(0, np.int64)
        return pd.DataFrame({
            "fingerprint": prints[opens], "n": np.diff(np.append(opens, len(prints))),
            "checks": np.add.reduceat(checks[order], opens) if len(opens) else opens, "row": rows[order][opens]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, runs = [], 0
        for block, rows in blocks(batches):
            keys = rows["row"].to_numpy()
            first, _, _ = block.bounds(size)
            prints, checks = block.fingerprints(size), block.checks(size)
            if shorter is not None:
                known = np.zeros(len(block.start) + 1, bool)
                known[block.bounds(size - 1)[0]] = passes(shorter, block.fingerprints(size - 1))
                wanted = known[first] & known[first + 1]
                first, prints, checks = first[wanted], prints[wanted], checks[wanted]
            held.append((prints, checks, keys[block.owner[first]]))
            runs += len(first)
            if size == 1:
                words = np.bincount(block.owner, minlength=len(keys))
                yield pd.DataFrame({"fingerprint": fingerprint(np.array([language_seed(x) for x in rows["lang"]], np.uint64)), "n": words,
                                    "checks": 0, "row": keys}).groupby("fingerprint", as_index=False).agg({"n": "sum", "checks": "sum", "row": "min"})
            if runs >= HELD_RUNS:
                yield merged(held)
                held, runs = [], 0
        if held:
            yield merged(held)

    found = texts.mapInPandas(count, "fingerprint long, n long, checks long, row long")
    # runs are merged already, so they go straight to their fingerprint's task
    return (found.repartition("fingerprint").groupBy("fingerprint")
            .agg(F.sum("n").alias("n"), F.sum("checks").alias("checks"), F.min("row").alias("row"))
            .where(F.col("n") >= least).withColumn("size", F.lit(size)))


def cut_out(joined: bytes, start: np.ndarray, stop: np.ndarray) -> list[str]:
    return [joined[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), stop.tolist())]


def plain(frame: pd.DataFrame) -> pd.DataFrame:
    """The frame with its text columns as plain objects, which Arrow takes in one piece."""
    return frame.astype({"lang": object, "phrase": object})


def read_phrases(texts: DataFrame, frequent: DataFrame, longest: int) -> DataFrame:
    """Look the fingerprints up in the documents they point to: fingerprint, lang, phrase, n and alone.

    ``alone`` is false where the sum of second hashes shows that other phrases share the fingerprint.
    """

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in blocks([batch]):
                wanted = pd.DataFrame({"fingerprint": np.concatenate(rows["prints"].to_numpy()), "n": np.concatenate(rows["counts"].to_numpy()),
                                       "checks": np.concatenate(rows["sums"].to_numpy())}).drop_duplicates("fingerprint").set_index("fingerprint")
                joined, langs = block.joined.tobytes(), rows["lang"].to_numpy()
                for size in range(1, longest + 1):
                    first, start, stop = block.bounds(size)
                    prints, at = np.unique(block.fingerprints(size), return_index=True)
                    at = at[np.isin(prints, wanted.index.to_numpy())]
                    found = wanted.loc[block.fingerprints(size)[at]]
                    yield plain(pd.DataFrame({
                        "fingerprint": found.index, "lang": langs[block.owner[first[at]]],
                        "phrase": cut_out(joined, start[at], stop[at]),
                        "n": found["n"].to_numpy(), "alone": found["n"].to_numpy() * block.checks(size)[at] == found["checks"].to_numpy()}))
                totals = [(s, x, "", int(wanted.loc[s, "n"]), True) for x in set(langs) for s in fingerprint(np.array([language_seed(x)], np.uint64)).tolist()
                          if s in wanted.index]
                yield plain(pd.DataFrame(totals, columns=["fingerprint", "lang", "phrase", "n", "alone"]))

    lists = frequent.groupBy("row").agg(F.collect_list(F.struct("fingerprint", "n", "checks")).alias("w"))
    found = (texts.join(lists, "row").select("row", "lang", "text", F.col("w.fingerprint").alias("prints"), F.col("w.n").alias("counts"), F.col("w.checks").alias("sums"))
             .mapInPandas(look_up, "fingerprint long, lang string, phrase string, n long, alone boolean"))
    return found.groupBy("fingerprint").agg(F.min(F.struct("lang", "phrase", "n", "alone")).alias("p")).select("fingerprint", "p.*")


def count_exactly(texts: DataFrame, shared: DataFrame, longest: int, least: int) -> DataFrame:
    """Count the phrases behind shared fingerprints by their own text: lang, phrase, n."""
    wanted = frequent_filter(shared)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows in blocks(batches):
            joined, langs = block.joined.tobytes(), rows["lang"].to_numpy()
            for size in range(1, longest + 1):
                first, start, stop = block.bounds(size)
                prints = block.fingerprints(size)
                at = np.flatnonzero(passes(wanted, prints))
                found = Counter(zip(prints[at].tolist(), langs[block.owner[first[at]]], cut_out(joined, start[at], stop[at])))
                yield plain(pd.DataFrame([(*key, n) for key, n in found.items()], columns=["fingerprint", "lang", "phrase", "n"]))

    counted = texts.mapInPandas(count, "fingerprint long, lang string, phrase string, n long")
    return (counted.join(shared.select("fingerprint"), "fingerprint", "left_semi").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more: lang, phrase, n. The empty phrase counts words."""
    levels, shorter = [], None
    for size in range(1, longest + 1):
        levels.append(stored(frequent_runs(texts, size, least, shorter), "frequent-runs"))
        shorter = frequent_filter(levels[-1]) if size < longest else None
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    found = stored(read_phrases(texts, frequent, longest), "frequent-phrases")
    shared = found.where("not alone")
    alone = found.where("alone").select("lang", "phrase", "n")
    return alone if shared.isEmpty() else stored(alone.unionByName(count_exactly(texts, shared, longest, least)), "counted-phrases")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score phrases of two words or more at their weakest cut: lang, phrase, a, l, r, score.

    A cut's score is a million times the phrase's squared count over the product of its parts' counts, rounded
    down. The lowest counts, ties at the first cut. Counts are multiplied as decimals of 38 digits.
    """
    words = F.split("phrase", " ")
    cut = lambda k: F.struct(k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
                             F.array_join(F.slice(words, k + 1, F.size(words) - k), " ").alias("right"))
    cuts = (phrases.where(F.contains("phrase", F.lit(" "))).withColumnRenamed("n", "a")
            .select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - 1), cut)).alias("c")).select("lang", "phrase", "a", "c.*"))
    part = lambda side, count: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    exact = lambda c: f"cast({c} as decimal(19, 0))"
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr(f"(cast(1000000 as decimal(7, 0)) * cast({exact('a')} * {exact('a')} as decimal(31, 0))) div ({exact('l')} * {exact('r')})")))
    return (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("m"))
            .select("lang", "phrase", "a", "m.l", "m.r", "m.score"))


def collocations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                 least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    A phrase has two to ``longest`` words between the same punctuation marks and occurs ``a >= least`` times. It is
    left out if a longer one that contains it occurs at least ``covered_percent`` percent as often. ``l`` and ``r``
    count its two parts at the weakest cut, ``n`` all words of the language. A-Z count as a-z. Missing texts are
    empty, a missing language is "und", and repeated rows count each time. Ties rank by ``a``, then by the phrase.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))
    phrases = frequent_phrases(texts, longest, least)
    totals = phrases.where("phrase = ''").select("lang", "n")
    phrases = phrases.where("phrase <> ''")
    words = F.split("phrase", " ")
    inner = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " "))
    # a longer phrase is at most as frequent as the one word longer that it contains, so one word more is enough
    longer = (phrases.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (score_phrases(phrases).join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (kept.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
