"""Column expressions for parsing CSV lines whose schema varies from row to row.

Spark's CSV reader applies one schema to all files by position and does not expose record numbers, so
it cannot read thousands of exports by their own headers. These expressions parse the raw text instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"

# Tokens that mark a missing value in export files. "None" is excluded because it means "no neutral loss".
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CLOSED_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,\n]*+'
_ANY_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"({_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


@dataclass(frozen=True)
class Dialect:
    """Options for decoding bytes into LF- or CRLF-terminated records.

    Without ``quoted_line_breaks``, every line is a record.
    """

    charset: str = LATIN_1
    quoted_line_breaks: bool = False

    def decode(self, data: Column) -> Column:
        """Decode bytes to text. For UTF-8, strip the byte order mark and replace invalid bytes with U+FFFD."""
        if self.charset != "UTF-8":
            return F.decode(data, self.charset)
        return F.ltrim(F.make_valid_utf8(data.cast("string")), F.lit("\ufeff"))

    def records(self, text: Column) -> Column:
        return (
            F.regexp_extract_all(text, F.lit(_RECORD_PATTERN))
            if self.quoted_line_breaks
            else F.split(text, r"\r?\n")
        )

    def first_record(self, text: Column) -> Column:
        return (
            F.regexp_extract(text, _RECORD_PATTERN, 1)
            if self.quoted_line_breaks
            else F.split(text, r"\r?\n", 2)[0]
        )


def quotes_are_closed(text: Column) -> Column:
    """Check that every field that starts with a quote has a closing quote."""
    return ~text.contains('"') | text.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:[,\n]{_CLOSED_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Most lines contain no quotes and take the fast path."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",((?:{_QUOTED_PATTERN})?[^,]*+)"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def text_or_null(field: Column) -> Column:
    """Return the field unchanged, or null if it is a null token."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def is_number_or_null(field: Column) -> Column:
    """Check whether the field is a decimal number or a null token."""
    return field.isin(*NULL_TOKENS) | field.rlike(_DECIMAL_PATTERN)
