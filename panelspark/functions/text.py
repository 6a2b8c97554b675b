"""Strict parsing of feed strings. Input that does not match the exact format returns null, and nothing is trimmed.

Spark's casts are too lenient for this: they accept padding, signs, exponents and partial dates.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches one RFC 4180 field. Possessive quantifiers keep long fields from overflowing the regex stack.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark, if present."""
    text = as_column(text)
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _null_unless_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a valid date in yyyyMMdd format."""
    year = F.substring(text, 1, 4)
    month = F.substring(text, 5, 2)
    rest = F.substr(text, F.lit(7))
    return parse_iso_date(F.concat_ws("-", year, month, rest))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a bigint of up to 18 digits. A trailing `.0` is allowed because some tools export counts as floats."""
    return F.substring_index(
        _null_unless_matches(text, r"-?[0-9]{1,18}(?:\.0)?"), ".", 1
    ).cast("bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a double in plain decimal notation."""
    return _null_unless_matches(text, r"-?[0-9]+(?:\.[0-9]+)?").cast("double")


def parse_numeric_code(text: ColumnOrName) -> Column:
    """Parse an int of up to nine digits, allowing leading zeros."""
    return _null_unless_matches(text, "[0-9]{1,9}").cast("int")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed.

    `from_csv` is unsuitable: it needs the field count in advance and silently repairs malformed quoting.
    """
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),")
    )
    has_valid_quoting = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
