"""Column expressions for decoding file contents and parsing CSV records and fields.

Spark's CSV reader supports one encoding and one column order per read. These functions work per
row instead, so a single scan can read files with different encodings and layouts.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract_all

from zonetide.functions.quoting import quote_identifier, quote_literal

BYTE_ORDER_MARK = "\N{BOM}"

# Encodings supported by `decode_text`.
SUPPORTED_ENCODINGS = ("utf-8", "utf-16", "utf-16le", "utf-16be", "iso-8859-1")

# Byte-level patterns for well-formed UTF-16: non-surrogate code units and complete surrogate pairs.
_UTF16_PATTERNS = {
    "UTF-16LE": r"(?s)^(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
    "UTF-16BE": r"(?s)^(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
}

# Every repeated group is possessive, so matching takes linear time and constant stack on any input.
_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_QUOTED_FIELD = rf'(?s)^"({_INSIDE_QUOTES})"?+(.*)'


def decode_text(content_col: str, encoding_col: str) -> Column:
    """Decode a binary column and strip its byte-order mark, returning null if decoding fails.

    `encoding_col` names a column containing `utf-8`, `utf-16`, `utf-16le`, `utf-16be` or
    `iso-8859-1`. Bytes are validated first because Spark's `decode` fails the job on bad input.
    """
    data = quote_identifier(content_col)
    charset = quote_identifier(encoding_col)
    latin1 = f"decode({data}, 'ISO-8859-1')"
    utf16_le, utf16_be = (
        f"CASE WHEN {latin1} RLIKE {quote_literal(pattern)} THEN decode({data}, '{name}') END"
        for name, pattern in _UTF16_PATTERNS.items()
    )
    return expr(f"""
        trim(LEADING {quote_literal(BYTE_ORDER_MARK)} FROM CASE
            WHEN {charset} RLIKE '(?i)^utf-8$' THEN try_validate_utf8(string({data}))
            WHEN {charset} RLIKE '(?i)^utf-16be$'
              OR {charset} RLIKE '(?i)^utf-16$' AND startswith({data}, X'FEFF') THEN {utf16_be}
            WHEN {charset} RLIKE '(?i)^utf-16(le)?$' THEN {utf16_le}
            WHEN {charset} RLIKE '(?i)^iso-8859-1$' THEN {latin1}
        END)""")


def split_csv_records(text: Column, separator: str = ",") -> Column:
    """Split CSV text into records, skipping blank lines and preserving quoted line breaks.

    A quote opens a quoted field only as the field's first character. An unclosed quoted field
    extends to the end of the text.
    """
    escaped_sep = re.escape(separator)
    padding = " \t".replace(separator, "")
    blank_lines = rf"(?:[{padding}]*+(?:[\r\n]++|\z))*+"
    quoted_field = rf'(?<![^{escaped_sep}\r\n])"{_INSIDE_QUOTES}"?+'
    record_pattern = rf'\G{blank_lines}((?:[^"\r\n]+|{quoted_field}|")++)'
    return regexp_extract_all(coalesce(text, lit("")), lit(record_pattern), 1)


def split_csv_fields(name: str, separator: str = ",") -> Column:
    """Split a CSV record into fields and unquote them, leaving values otherwise unchanged."""
    record = quote_identifier(name)
    escaped_sep = re.escape(separator)
    quoted_field = quote_literal(_QUOTED_FIELD)
    field_pattern = quote_literal(
        rf'{escaped_sep}((?:"{_INSIDE_QUOTES}"?+)?+[^{escaped_sep}]*)'
    )
    return expr(f"""
        CASE WHEN contains({record}, '"') THEN transform(
            regexp_extract_all({quote_literal(separator)} || {record}, {field_pattern}, 1),
            field -> CASE
                WHEN NOT startswith(field, '"') THEN field
                WHEN locate('"', field, 2) = length(field) THEN btrim(field, '"')
                ELSE replace(regexp_extract(field, {quoted_field}, 1), '""', '"')
                     || regexp_extract(field, {quoted_field}, 2) END)
        ELSE split({record}, {quote_literal(escaped_sep)}) END""")
