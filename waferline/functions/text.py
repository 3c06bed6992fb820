"""Strict parsing and formatting of text in feed files.

Parsers return null for anything that does not exactly match the feed format. A plain cast is too
lenient: it would accept "2025" as a timestamp and "1.5f" as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from waferline.functions.numbers import ColumnOrName, to_column, is_finite
from waferline.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, TIME

# Regex patterns for the feed format of each data type.
_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    DATE: _DAY,
    TIME: _DAY + r"T\d\d:\d\d:\d\d(\.\d{1,6})?",
    DOUBLE: r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
    INT: r"[+-]?\d+",
    BIGINT: r"[+-]?\d+",
}
_NON_FINITE = r"(?i:nan|[+-]?inf(inity)?)"

# A quoted, unquoted or empty CSV field. Possessive quantifiers avoid stack overflow on long fields.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'


def parse(text: ColumnOrName, data_type: DataType, non_finite: bool = False) -> Column:
    """Parse text as `data_type`, returning null if it is malformed, invalid or out of range.

    If `non_finite` is set, doubles may also be NaN or infinite.
    """
    text = to_column(text)
    if data_type == TEXT:
        return text
    pattern = _TYPE_PATTERNS[data_type] + (
        f"|{_NON_FINITE}" if non_finite and data_type == DOUBLE else ""
    )
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with optional fractional seconds of up to six digits."""
    return parse(text, TIME)


def parse_date(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd`."""
    return parse(text, DATE)


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(to_column(text), F.lit("\r\n"), F.lit("\n")), "\n")


def is_complete_csv_record(line: Column) -> Column:
    """Check whether the line is a complete CSV record, with every quoted field closed."""
    return line.rlike(rf"\A(?>{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z")


def split_csv(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields; return null on malformed quoting."""
    return F.transform(split_csv_keep_quotes(line), unquote)


def split_csv_keep_quotes(line: Column) -> Column:
    """Like `split_csv`, but keep the quotes. Avoiding a lambda allows whole-stage codegen."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_complete_csv_record(line), fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by `split_csv_keep_quotes`."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with six-digit fractional seconds, omitted when zero."""
    text = F.replace(to_column(time).cast("string"), F.lit(" "), F.lit("T"))
    full_length = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")
    return F.when(text.contains("."), F.rpad(text, full_length, "0")).otherwise(text)


def compact_date(date: ColumnOrName) -> Column:
    """Format a date as `yyyyMMdd`, as used in feed file names."""
    return F.replace(to_column(date).cast("string"), F.lit("-"))


def format_percent(value: ColumnOrName) -> Column:
    """Format a value like `92.50%`, rounding half up. Return null unless the value is finite."""
    return F.when(is_finite(value), F.format_string("%.2f%%", value))
