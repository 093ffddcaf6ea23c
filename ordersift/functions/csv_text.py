"""Parse records and fields from CSV text in a column, where Spark's file reader cannot be used.

The dialect matches the order files: comma delimiters, LF or CRLF line endings, and double quotes
escaped by doubling. A quote opens a quoted field only as the field's first character. All
quantifiers are possessive, so matching takes linear time and constant stack space on any input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_TEXT = r'(?:[^"]++|"")*+'

_AT_FIELD_START = r"(?:(?<![^,\n])|(?<=\A\uFEFF))"
RECORD = (
    rf'(?:\A\uFEFF)?+((?:[^"\r\n]++|{_AT_FIELD_START}"{QUOTED_TEXT}"?|"|\r(?!\n))++)'
)

FIELD_AFTER_COMMA = rf',((?:"{QUOTED_TEXT}"?)?+[^,]*+)'
_MAX_SAFE_RECORD_BYTES = 20_000


def records(content: Column) -> Column:
    """Split CSV text into records, header first, skipping the byte order mark and empty lines."""
    return F.regexp_extract_all(content, F.lit(RECORD), 1)


def parse_by_position(record: Column, field_names: Sequence[str]) -> Column:
    """Parse a record into a struct of named string fields. Empty and missing values are null.

    Spark's parser may drop a leading U+FEFF and fails on tens of thousands of fields. To avoid
    both, an empty field is prepended and very long records are truncated to the named fields.
    """
    prefixed = F.concat(F.lit(","), record)
    truncated = F.regexp_extract(
        prefixed, f"(?:{FIELD_AFTER_COMMA}){{1,{len(field_names)}}}", 0
    )
    text = F.when(F.octet_length(record) < _MAX_SAFE_RECORD_BYTES, prefixed).otherwise(
        truncated
    )
    schema = ", ".join(f"{name} string" for name in ["_lead", *field_names])
    return F.from_csv(text, schema, {"escape": '"'})


def fields(record: Column) -> Column:
    """Split a record into values, preserving the field count. Empty fields are empty strings."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(FIELD_AFTER_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def header_fields(content: Column) -> Column:
    """Return the fields of the first record, or an empty array if there are no records."""
    header = F.nullif(F.regexp_extract(content, RECORD, 1), F.lit(""))
    return F.coalesce(F.transform(F.array(header), fields)[0], F.array())


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(
        F.lit(2), F.length(field) - 1 - field.endswith('"').cast("int")
    )
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
