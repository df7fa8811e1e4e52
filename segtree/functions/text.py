"""Text parsing expressions: CSV fields and numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma splits fields only when an even number of double quotes follows it
# up to the end of the line, i.e. when it is not inside a quoted field.
_UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Any character outside plain decimal or scientific notation: a cast would
# accept NaN, Infinity, hex floats and Java's d/f suffixes, which are not
# numbers here.
_NOT_DECIMAL_CHAR = r"[^0-9eE+\-.\s]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def csv_fields(c: Column | str, quoted: bool = True) -> Column:
    """Split a CSV line into an array of fields, never trimming.

    With ``quoted`` a double-quoted field may hold commas and loses its
    enclosing quotes (a doubled quote inside stands for one quote).  Without
    it the split is literal.  An empty line gives one empty field.
    """
    line = _col(c)
    plain = F.split(line, ",", -1)
    if not quoted:
        return plain
    parts = F.split(line, _UNQUOTED_COMMA, -1)
    unquoted = F.transform(
        parts,
        lambda f: F.when(
            f.rlike(r'^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"'),
        ).otherwise(f),
    )
    # Only a line holding a quote needs the quote-aware split.
    return F.when(line.contains('"'), unquoted).otherwise(plain)


def csv_field_count(c: Column | str, quoted: bool = True) -> Column:
    """Number of fields of a CSV line, quotes honoured by default."""
    return F.size(csv_fields(c, quoted))


def is_finite_double_text(c: Column | str) -> Column:
    """True when the text, white space trimmed, is a finite decimal number.

    The cast trims white space itself; the character check keeps out what the
    cast would accept but is not a plain decimal.  Null for null input, so
    callers decide how a missing value counts.
    """
    raw = _col(c)
    parsed = raw.try_cast("double")
    return ~raw.rlike(_NOT_DECIMAL_CHAR) & parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf")))


def finite_double(c: Column | str) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    return F.when(is_finite_double_text(c), _col(c).try_cast("double"))


def utc_date(column: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_seconds(`{column}`) / 86400) as int))")
