"""Text expressions: the project's title case and sentence templates.

All of them are native Spark expressions, so they run inside the JVM next to
the data and never ship rows to Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Separator characters of the title case: the code points 0-47, 58-64,
# 91-96 and 123-126 (controls, space, ASCII punctuation and symbols).
# Digits, letters and every code point from 127 up belong to words.
SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E"

# A token is a run of word characters or one separator character.
_TOKEN = rf"([^{SEPARATOR_CLASS}]+|[{SEPARATOR_CLASS}])"


def _capital(letter: Column) -> Column:
    """The upper case of one letter, unless that is longer than one (as for ß)."""
    upper = F.upper(letter)
    return F.when(F.length(upper) > 1, letter).otherwise(upper)


def title_case(col: Column | str) -> Column:
    """Lower-case the text, then upper-case its first character and every
    character that follows a separator.

    Unlike ``initcap`` (which only splits on spaces) this capitalises after
    apostrophes, hyphens and other punctuation: ``DON'T`` gives ``Don'T`` and
    ``SPIDER-MAN 2ND`` gives ``Spider-Man 2nd``.  Spacing is kept and null
    stays null.  The text is split into tokens (word runs and single
    separators) and each token's first character is upper-cased; upper-casing
    a separator leaves it unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.regexp_extract_all(F.lower(c), F.lit(_TOKEN), 1)
    capitalised = F.transform(
        tokens, lambda t: F.concat(_capital(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(capitalised, ""))


def plain_text(col: Column | str) -> Column:
    """A value as sentence text: numbers in plain digits, null as empty.

    Doubles print in their shortest form with a trailing ``.0`` removed, so
    25.0 gives ``25`` and 16.67 stays ``16.67``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_replace(c.cast("string"), r"\.0$", ""), F.lit(""))


_SLOT = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render(template: str, slots: dict[str, Column]) -> Column:
    """Fill ``{name}`` slots of ``template`` with column values.

    Each slot is printed with :func:`plain_text` (null as empty text), so the
    sentence itself is never null.
    """
    parts: list[Column] = []
    pos = 0
    for match in _SLOT.finditer(template):
        if match.start() > pos:
            parts.append(F.lit(template[pos:match.start()]))
        name = match.group(1)
        if name not in slots:
            raise KeyError(f"template slot {name!r} has no column")
        parts.append(plain_text(slots[name]))
        pos = match.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def register_title(spark: SparkSession) -> None:
    """Make :func:`title_case` callable as ``title(text)`` in the session's SQL.

    The function is plain SQL, so it runs inside the JVM like the column form.
    """
    first = "substring(t, 1, 1)"
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION title(words STRING) RETURNS STRING
        RETURN array_join(transform(regexp_extract_all(lower(words), r'{_TOKEN}', 1), t -> concat(
            if(length(upper({first})) > 1, {first}, upper({first})), substring(t, 2))), '')""")
