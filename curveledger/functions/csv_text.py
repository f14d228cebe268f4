"""Parse the feed's CSV text into lines, fields and typed values.

Spark's CSV reader applies one schema, by position, to all files in a scan. Feed files each have their own header, so
the text is split with column expressions to keep each cell associated with its file's header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# The feed's first column header and date format.
DATE_HEADER = "Date"
DATE_FORMAT = "MM/dd/yyyy"

_BOM_PATTERN = r"\A\uFEFF*+"
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def is_feed_payload(text: Column) -> Column:
    """Check whether the text starts with the date header, ignoring leading byte-order marks. Never returns null."""
    return coalesce(text.rlike(_BOM_PATTERN + DATE_HEADER), lit(False))


def is_empty_payload(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace, ignoring leading byte-order marks."""
    return coalesce(text.rlike(_BOM_PATTERN + r"[ \t\r\n]*+\z"), lit(True))


def extract_header_line(text: Column) -> Column:
    """Return the first line without leading byte-order marks."""
    return regexp_extract(text, _BOM_PATTERN + r"([^\r\n]*+)", 1)


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR, keeping the header and empty lines."""
    return split(text, r"\r\n?|\n")


def has_content(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return line.rlike(r"[^ \t]")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. An unterminated quoted field extends to the end of the line."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, r"\A" + _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return concat(unescaped, regexp_replace(field, r"\A" + _QUOTED_FIELD_PATTERN, ""))


def is_non_blank(cell: Column) -> Column:
    """Check whether a cell contains anything other than spaces. Returns null for null input."""
    return trim(cell) != ""


def parse_number(cell: Column) -> Column:
    """Parse an ASCII decimal, or return null. A plain cast would also accept 'NaN', 'Infinity' and '4.2d'."""
    return when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def parse_date(cell: Column) -> Column:
    """Parse a valid calendar date in strict MM/dd/yyyy format, or return null."""
    iso_date = concat_ws("-", cell.substr(7, 4), cell.substr(1, 2), cell.substr(4, 2))
    return when(cell.rlike(_DATE_PATTERN), iso_date.try_cast("date"))
