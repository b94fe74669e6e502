"""Label, code, id and token column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c, case: str = "upper", trim: bool = True) -> Column:
    """UPPER or lower case, then optional TRIM."""
    c = _col(c)
    c = F.upper(c) if case == "upper" else F.lower(c)
    return F.trim(c) if trim else c


def title_case(c, trim: bool = False) -> Column:
    """Title case where a letter is upper case at the start or after any character
    that is neither letter nor digit, and lower case otherwise.

    Spark's ``initcap`` breaks words on spaces only, so the text is first split
    after every such separator (a zero-width split), each piece goes through
    ``initcap``, and the pieces are joined back.
    """
    pieces = F.split(_col(c), r"(?<=[^\p{L}\p{N}])")
    out = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.trim(out) if trim else out


def digits_only(c) -> Column:
    """Remove every character that is not an ASCII digit."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def id_from_uri(c) -> Column:
    """The integer after the last '/' of a URI; NULL when that segment is not an integer."""
    return F.substring_index(_col(c), "/", -1).try_cast("int")


def int_or_unknown(c, unknown: int = -1) -> Column:
    """An empty or NULL id becomes ``unknown``; any other is cast to INT."""
    c = _col(c)
    return F.when(F.coalesce(F.length(c), F.lit(0)) == 0, F.lit(unknown)).otherwise(c.cast("int"))


def digits_to_long(c) -> Column:
    """A text id to BIGINT when it is all digits, else NULL (empty text included)."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def tokenize(c, pattern: str = r"\s+") -> Column:
    """Split text into an array of tokens on a regular expression."""
    return F.split(_col(c), pattern)


def text_to_array(c) -> Column:
    """``{a,b,c}`` text to an array of strings; ``{}`` gives an empty array."""
    return F.array_remove(F.split(F.btrim(_col(c), F.lit("{}")), ","), "")


def replace_quotes(df, cols, replacement: str = "´"):
    """Replace single and double quotes in string columns (a loader workaround)."""
    return df.withColumns({c: F.translate(F.col(c), "'\"", replacement * 2) for c in cols})


def empty_to_null(c) -> Column:
    """'' becomes NULL."""
    return F.nullif(_col(c), F.lit(""))
