"""Column expressions for cleaning raw text fields.

Every function takes and returns a ``Column`` and is built from Spark's own functions, so it
stays inside generated code and works in batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paytrail.functions.levels import FALSE_WORDS, MISSING_TEXT, TRUE_WORDS

ColumnOrName = Column | str
WHITE_SPACE = " \t\n\r\f\v"

# month/day/year with one- or two-digit month and day and a two- or four-digit year
MDY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Trim surrounding white space; empty text and 'NA' become null. Case is kept."""
    trimmed = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(~trimmed.isin(*MISSING_TEXT), trimmed)


def parse_yes_no(c: ColumnOrName) -> Column:
    """Yes/no text to boolean: true and false words in any case; anything else is null."""
    word = F.lower(F.trim(_col(c), F.lit(WHITE_SPACE)))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def parse_mdy_date(c: ColumnOrName) -> Column:
    """Month/day/year text to a date; a two-digit year means 20YY; bad or impossible dates are null.

    One regular-expression test guards the shape; the pieces then come from a plain split,
    and the calendar check is Spark's own date parser.
    """
    text = clean_text(c)
    parts = F.split(text, "/")
    year = F.get(parts, 2)
    canonical = F.concat_ws(
        "-",
        F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year),
        F.lpad(F.get(parts, 0), 2, "0"),
        F.lpad(F.get(parts, 1), 2, "0"),
    )
    return F.when(text.rlike(MDY_PATTERN), F.try_to_date(canonical, "yyyy-MM-dd"))


def split_part_or_null(c: ColumnOrName, sep: str, index: int) -> Column:
    """The ``index``-th (from 1) piece of ``c`` split on the literal ``sep``; null if absent."""
    pieces = F.split(_col(c), _regex_literal(sep))
    return F.when(F.size(pieces) >= index, F.get(pieces, index - 1))


def recode_values(c: ColumnOrName, mapping: dict[str, str]) -> Column:
    """Replace listed values; other values and null are kept."""
    out = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(out == old, F.lit(new)) if expr is None else expr.when(out == old, F.lit(new)))
    return out if expr is None else expr.otherwise(out)


def collapse_levels(c: ColumnOrName, keep: list[str], fallback: str, keep_nulls: bool = False) -> Column:
    """Keep an allow-list of levels; everything else, null included unless ``keep_nulls``, becomes ``fallback``."""
    col = _col(c)
    kept = F.when(col.isin(*keep), col)
    if keep_nulls:
        return kept.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.lit(fallback))
    return kept.otherwise(F.lit(fallback))


def underscore_spaces(c: ColumnOrName) -> Column:
    """Replace every space with an underscore."""
    return F.regexp_replace(_col(c), " ", "_")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)
