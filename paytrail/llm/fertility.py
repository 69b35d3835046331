"""Quality rules from tokenizer fertility, with a few plain text rules under them.

A public vocabulary covers ordinary prose well: few tokens per word, few characters that fall back to
bytes, and a varied stream of tokens. Text that leaves the band of its script on one of these measures is
rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.llm.anchors import RangeHash, covered, split_words
from paytrail.llm.wordpieces import WordEncoder, tokenizer_file
from paytrail.llm.workers import frugal

#: For each script: least and most characters per token, most byte-fallback share, and least token entropy.
#: Entropy is a share of what the number of tokens allows, up to nine bits; tables, symbol noise and boilerplate
#: repeat a few tokens and fall below. The vocabulary has words of Latin and Cyrillic letters, but spells most other
#: scripts letter by letter or byte by byte, so their clean prose has far less entropy. Those floors lie about a tenth
#: under the lowest value of clean texts of 60 and 400 words. "rare" stands for scripts that the vocabulary lacks, and
#: "other" for texts with few letters of any one script.
BANDS = {
    "latin": (1.2, 8.0, 0.05, 0.69),
    "greek": (0.3, 8.0, 0.50, 0.44),
    "cyrillic": (0.3, 8.0, 0.50, 0.55),
    "armenian": (0.3, 8.0, 0.50, 0.46),
    "hebrew": (0.3, 8.0, 0.50, 0.44),
    "arabic": (0.3, 8.0, 0.50, 0.44),
    "devanagari": (0.3, 8.0, 0.50, 0.47),
    "bengali": (0.3, 8.0, 0.50, 0.46),
    "gurmukhi": (0.28, 8.0, 0.95, 0.36),
    "gujarati": (0.3, 8.0, 0.90, 0.37),
    "odia": (0.25, 8.0, 1.00, 0.33),
    "tamil": (0.3, 8.0, 0.50, 0.44),
    "telugu": (0.3, 8.0, 0.80, 0.42),
    "kannada": (0.3, 8.0, 0.60, 0.45),
    "malayalam": (0.3, 8.0, 0.90, 0.37),
    "sinhala": (0.3, 8.0, 0.80, 0.41),
    "thai": (0.3, 8.0, 0.50, 0.52),
    "tibetan": (0.3, 8.0, 0.60, 0.44),
    "burmese": (0.3, 8.0, 0.70, 0.44),
    "georgian": (0.3, 8.0, 0.50, 0.42),
    "khmer": (0.3, 8.0, 0.50, 0.50),
    "hangul": (0.3, 8.0, 0.50, 0.60),
    "kana": (0.3, 8.0, 0.50, 0.60),
    "han": (0.3, 8.0, 0.50, 0.60),
    "rare": (0.22, 8.0, 1.00, 0.33),
    "other": (0.3, 8.0, 0.50, 0.60),
}
#: The first code point of each stretch of letters; "other" has Latin letters, marks and symbols.
_STRETCHES = [
    (0x0, "other"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"), (0x600, "arabic"),
    (0x700, "rare"), (0x750, "arabic"), (0x780, "rare"), (0x8A0, "arabic"), (0x900, "devanagari"), (0x980, "bengali"),
    (0xA00, "gurmukhi"), (0xA80, "gujarati"), (0xB00, "odia"), (0xB80, "tamil"), (0xC00, "telugu"), (0xC80, "kannada"),
    (0xD00, "malayalam"), (0xD80, "sinhala"), (0xE00, "thai"), (0xE80, "rare"), (0xF00, "tibetan"), (0x1000, "burmese"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "rare"), (0x1780, "khmer"), (0x1800, "rare"), (0x1D00, "other"),
    (0x1F00, "greek"), (0x2000, "other"), (0x2D00, "georgian"), (0x2D30, "rare"), (0x2DE0, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0x3130, "hangul"), (0x3190, "other"), (0x3400, "han"), (0xA000, "rare"), (0xA640, "cyrillic"),
    (0xA6A0, "rare"), (0xA700, "other"), (0xA800, "rare"), (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0xFE70, "arabic"), (0xFEFF, "other"),
    (0x10800, "rare"), (0x1D000, "other"), (0x1E900, "rare"), (0x1EC70, "other"), (0x20000, "han"), (0x32000, "other"),
]
_FIRST_POINTS = np.array([first for first, _ in _STRETCHES])
_SCRIPTS = list(BANDS)
_SCRIPT_AT = np.array([_SCRIPTS.index(script) for _, script in _STRETCHES])
FULL_ENTROPY = 9.0
BATCH_BYTES = 4 << 20
_SYMBOLS = b"#*$%&|<>"
_LATIN = re.compile(rb"[A-Za-z]|[\xc3-\xc9][\x80-\xbf]")
_WORD = re.compile(rb"[^\x20\x09-\x0D]")
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
            "chars_per_token double, fallback_share double, token_entropy double, script string")


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, and words in repeated runs of three words."""
    data, starts, stops = split_words(text)
    n = len(starts)
    chars = int(np.count_nonzero((data & 0xC0) != 0x80)) - max(0, n - 1)
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = Counter(line for line in text.split(b"\n") if _WORD.search(line)) if b"\n" in text else {}
    repeats = 0
    if n >= 3:
        _, which, count = np.unique(RangeHash(data)(starts[:-2], stops[2:]), return_inverse=True, return_counts=True)
        first = np.flatnonzero(count[which] > 1)
        repeats = int(covered(n, first, np.ones(len(first), np.int64), 3).sum())
    return n, chars, symbols, sum(lines.values()) - len(lines), repeats


def script_of(text: bytes, chars: int) -> str:
    """The script of a text with ``chars`` characters in words: Latin from half of them on, else the one with most letters."""
    if 2 * len(_LATIN.findall(text)) >= chars:
        return "latin"
    points = np.frombuffer(text.decode(errors="ignore").encode("utf-32-le"), "<u4")
    letters = np.bincount(_SCRIPT_AT[np.searchsorted(_FIRST_POINTS, points, "right") - 1], minlength=len(_SCRIPTS))
    letters[_SCRIPTS.index("other")] = 0
    most = int(letters.argmax())
    return _SCRIPTS[most] if 4 * letters[most] >= chars else "other"


def token_measures(ids: np.ndarray, chars: int) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of byte-fallback tokens, and entropy relative to what their number allows."""
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = float(-(share * np.log2(share)).sum() / min(np.log2(len(ids)), FULL_ENTROPY)) if len(ids) > 1 else 1.0
    return len(ids), chars / len(ids), float(np.count_nonzero((ids >= 3) & (ids < 259)) / len(ids)), entropy


def measures(model: bytes) -> Callable[[Column], Column]:
    """A function from a binary text column to a struct of its measures."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        encoder = WordEncoder(lambda words: processor.encode(words, num_threads=1), np.uint16)
        for batch in batches:
            rows = []
            for _, part in batch.groupby(batch.str.len().cumsum() // BATCH_BYTES):
                for text, ids in zip(part, encoder(part)):
                    counts = text_counts(text)
                    rows.append((*counts, *token_measures(ids, counts[1]), script_of(text, counts[1])))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    return F.pandas_udf(frugal(run), MEASURES)


def verdict(model: bytes, text: Column, bands: dict[str, tuple[float, float, float, float]] | None = None) -> Callable[[DataFrame], DataFrame]:
    """A step that adds ``_quality``, a struct of the text's measures, base_failed and kept."""

    def add(docs: DataFrame) -> DataFrame:
        m = lambda name: F.col(f"_quality.{name}")
        inside = F.lit(False)
        for script, (least, most, fallback, entropy) in (bands or BANDS).items():
            inside = F.when(m("script") == script, m("chars_per_token").between(least, most)
                            & (m("fallback_share") <= fallback) & (m("token_entropy") >= entropy)).otherwise(inside)
        failed = (m("n_words") < 50) | (100 * m("n_repeat_words") > 50 * m("n_words"))
        return (docs.withColumn("_quality", measures(model)(F.coalesce(text, F.lit("")).cast("binary")))
                .withColumn("_quality", F.col("_quality").withField("base_failed", failed).withField("kept", ~failed & inside)))

    return add


def judge(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer_name: str = "piece_bpe_32k.model",
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, the measures of every row, base_failed and kept.

    Plain rules come first: fewer than 50 words, or over half of the words in repeated runs of three, fail.
    The others are kept if all token measures lie in the band of their script. Every row gets a verdict; a
    missing text fails.
    """
    model = tokenizer_file(tokenizer_name, tokenizer_dir)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.transform(verdict(model, F.col("text"))).select("doc_id", "_quality.*")


def keep_good(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer_name: str = "piece_bpe_32k.model",
              text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    model = tokenizer_file(tokenizer_name, tokenizer_dir)
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.transform(verdict(model, F.col("doc").getField(text_col))).where("_quality.kept").select("doc.*")
