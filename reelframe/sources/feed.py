"""Parsing raw catalog feed lines as CSV records ``movieId,title,genres``.

A field may be enclosed in double quotes, inside which commas are data
and a doubled quote stands for one quote.  Parsing is a handful of
regular expressions over the line column, so it runs inside generated
code on the executors, one line at a time, with no Python in the path.

A line is well formed when its quotes close, it has exactly three
fields, its first field is one or more ASCII digits and it is not the
header.  Every other line gets the first reason that applies:
'blank', 'header', 'unclosed_quote', 'field_count', 'bad_id'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "movieId,title,genres"

# One CSV field: a quoted field (doubled quotes inside), an unquoted field
# that does not start with a quote, or nothing.  The first character
# decides the branch, and possessive quantifiers never go back, so matching
# takes linear time and constant stack for lines of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
FIELD = rf'(?:{_QUOTED}|[^,"][^,]*+|)'
# A line made only of such fields separated by commas.  \z is the very end; $ would also match before a
# final carriage return.
_WELL_QUOTED = rf"^{FIELD}(?:,{FIELD})*+\z"
# Exactly three fields, captured.
_THREE_FIELDS = rf"^({FIELD}),({FIELD}),({FIELD})\z"

REASONS = ("blank", "header", "unclosed_quote", "field_count", "bad_id")


def unquote(field: Column) -> Column:
    """Field text without its enclosing quotes and with doubled quotes undone; '' becomes null."""
    inner = F.when(field.startswith('"'),
                   F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
                   ).otherwise(field)
    return F.when(inner != "", inner)


def parse_lines(feed: DataFrame, line: str = "line") -> DataFrame:
    """Every feed row with ``reason`` (null when well formed) and the three parsed fields."""
    raw = F.col(line)
    f1 = unquote(F.regexp_extract(raw, _THREE_FIELDS, 1))
    f2 = unquote(F.regexp_extract(raw, _THREE_FIELDS, 2))
    f3 = unquote(F.regexp_extract(raw, _THREE_FIELDS, 3))
    reason = (F.when(raw.rlike(r"^\s*$"), F.lit("blank"))
              .when(raw == HEADER, F.lit("header"))
              .when(~raw.rlike(_WELL_QUOTED), F.lit("unclosed_quote"))
              # Fields cannot straddle a comma outside quotes, so a line whose
              # quotes close matches the three-field pattern only with three fields.
              .when(~raw.rlike(_THREE_FIELDS), F.lit("field_count"))
              .when(~F.coalesce(f1.rlike(r"^[0-9]+\z"), F.lit(False)), F.lit("bad_id"))
              .when(f1.try_cast("bigint").isNull(), F.lit("bad_id")))
    return feed.select("line_no", raw.alias("line"), reason.alias("reason"),
                       f1.alias("_id"), f2.alias("title"), f3.alias("genres"))


def records(parsed: DataFrame) -> DataFrame:
    """The well-formed lines as records: line_no, movieId, title, genres."""
    return parsed.where(F.col("reason").isNull()).select(
        "line_no", F.col("_id").cast("bigint").alias("movieId"), "title", "genres")


def rejects(parsed: DataFrame) -> DataFrame:
    """The malformed lines: line_no, the line unchanged and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
