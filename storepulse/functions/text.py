"""Text helpers: trimming, case folding and splitting landed CSV lines.

All of these return Column expressions, so they run inside Spark's generated
code (or its interpreted higher-order functions), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its comma: plain text and quoted stretches, read from the left.
# A last quote without a partner is plain text.  The possessive repetitions never
# backtrack, so the time is linear in the line and the stack stays flat.
QUOTED_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF ends)."""
    return F.regexp_replace(line, r"\r$", "")


def trim_ws(col: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def casefold(col: Column) -> Column:
    """Trimmed, lower-cased text: the form under which spellings compare equal."""
    return F.lower(trim_ws(col))


def drop_trailing_empty(fields: Column) -> Column:
    """Drop empty strings from the end of an array, as Java's split does."""
    last = F.array_max(F.transform(fields, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.slice(fields, 1, F.coalesce(last, F.lit(0)))


def split_plain(line: Column) -> Column:
    """Split on every comma, quotes not special, trailing empty fields dropped."""
    return drop_trailing_empty(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Remove the quotes around a quoted CSV field; a doubled quote is one quote."""
    quoted = field.rlike(r'^(?s)".*"$') & (F.length(field) >= 2)
    inner = F.regexp_extract(field, r'^(?s)"(.*)"$', 1)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _split_unquoted(line: Column, drop_trailing: bool) -> Column:
    """The quote-free case of ``split_quoted``: spaces around commas and at the
    ends go in one pass, then trailing commas, then a plain split."""
    text = F.regexp_replace(F.trim(line), " *, *", ",")
    if not drop_trailing:
        return F.split(text, ",", -1)
    text = F.regexp_replace(text, ",+$", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ",", -1))


def split_quoted(line: Column, drop_trailing: bool = True) -> Column:
    """Split a CSV line on commas outside double quotes.

    Quotes pair up from the left of the line; one left over is an ordinary
    character.  Each field is unquoted and its value trimmed of surrounding
    spaces (spaces around the quotes go too).  With ``drop_trailing`` the empty fields at the
    end of the line are dropped.  Lines without a quote character, nearly all
    of them, take a plain split; only quoted lines pay for the quote-aware one.
    """
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(QUOTED_FIELD), F.lit(1)),
                         lambda f: F.trim(unquote(F.trim(f))))
    quoted = drop_trailing_empty(fields) if drop_trailing else fields
    return F.when(F.instr(line, '"') == 0, _split_unquoted(line, drop_trailing)).otherwise(quoted)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, NULL when the line is shorter."""
    return F.get(fields, position - 1)


def nonempty(col: Column) -> Column:
    """NULL for empty text, the text otherwise."""
    return F.when(col != "", col)
