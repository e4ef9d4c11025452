"""String expressions: markup stripping, white-space folding, normalisation.

All of these are built-in Spark SQL functions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = "<[^>]+>"

# Runs of white space: the Unicode White_Space property (which covers U+0085,
# U+00A0, U+2003, ...) plus the information separators U+001C to U+001F.
WHITE_SPACE_RUN = "[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]+"

# Anything that is not an ASCII lower-case letter, after lower-casing.
NON_LETTER_RUN = "[^a-z]+"


def clean(col: Column | str) -> Column:
    """Null to '', tags deleted, white-space runs to one space, ends stripped.

    Entities such as '&amp;' are left alone; 'a < b and c > d' loses its
    middle because it looks like a tag.  The result never holds two adjacent
    spaces and never starts or ends with one, and cleaning is idempotent.
    """
    c = F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))
    c = F.regexp_replace(c, TAG_PATTERN, "")
    c = F.regexp_replace(c, WHITE_SPACE_RUN, " ")
    return F.trim(c)


def normalized(*cols: Column | str) -> Column:
    """Join the parts with one space (nulls skipped), lower-case, letters only.

    Every character outside a-z becomes a separator, so digits, punctuation
    and accented letters split words: 'GPT-4 naive' keeps 'gpt' and 'naive'
    while 'naïve' splits into 'na' and 've'.
    """
    joined = F.concat_ws(" ", *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.trim(F.regexp_replace(F.lower(joined), NON_LETTER_RUN, " "))


def words_of(text: Column | str, min_len: int = 3) -> Column:
    """Words of at least `min_len` letters of a normalised text, in order."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(f"[a-z]{{{min_len},}}"), F.lit(0))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or holds only white space."""
    c = F.col(col) if isinstance(col, str) else col
    blank = "^[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]*$"
    return c.isNull() | c.rlike(blank)


def is_valid_regex(pattern: Column) -> Column:
    """True when `pattern` compiles as a Java regular expression.

    The check runs in the JVM (`try_reflect` returns null when compiling
    throws), so invalid user patterns can be rejected before `rlike` sees them.
    """
    return F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()
