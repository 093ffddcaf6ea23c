"""Detect and repair encoding errors, malformed quotes and truncation in hand-edited CSV files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersift.functions.csv_text import QUOTED_TEXT

# Well-formed UTF-8 byte sequences, per RFC 3629.
_UTF8_SEQUENCES = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_UTF8_PREFIX = rf"\A(?:{'|'.join(_UTF8_SEQUENCES)})*+"
_UTF8_TRUNCATED_SUFFIX = (
    r"(?:[\xC2-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF4][\x80-\xBF]{0,2})\z"
)
# The byte range where Windows-1252 differs from ISO-8859-1.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))

_VALID_BYTES_FIELD = rf'(?:"{QUOTED_TEXT}"(?![^,\r\n])|(?!"))[^,\n]*+'
_FIRST_QUOTE_ERROR = (
    rf'\A(?:\xEF\xBB\xBF)?+(?:{_VALID_BYTES_FIELD}[,\n])*+"{QUOTED_TEXT}'
)

_FIELD = rf'(?>"{QUOTED_TEXT}"|(?!")[^,\r\n]*+)'
_VALID_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_ONE_LINE_FIELD = r'(?>"(?:[^"\n]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD_END = r"(?=\r?\n|\r?\z)"


def find_invalid_utf8_offset(raw: Column) -> Column:
    """Return the byte offset of the first invalid UTF-8 sequence, or null if there is none."""
    valid_prefix = F.regexp_extract(_decode_latin1(raw), _UTF8_PREFIX, 0)
    return F.when(
        ~F.is_valid_utf8(raw.cast("string")), F.length(valid_prefix).cast("bigint")
    )


def quote_fault(raw: Column) -> Column:
    """Classify the first quote error: 'stray' (text after a closing quote), 'unclosed' or null."""
    text = _decode_latin1(raw)
    has_stray_text = text.rlike(rf'{_FIRST_QUOTE_ERROR}"[^,\r\n]')
    return F.when(has_stray_text, "stray").when(
        text.rlike(rf"{_FIRST_QUOTE_ERROR}\z"), "unclosed"
    )


def decode_leniently(raw: Column) -> Column:
    """Return a struct of the most likely `encoding` and the decoded `text`.

    A character truncated at the end of the file is dropped. Other invalid sequences become U+FFFD.
    """
    chars = _decode_latin1(raw)
    has_utf16_bom = chars.rlike(r"\A(?:\xFF\xFE|\xFE\xFF)")
    is_utf16 = has_utf16_bom | (
        4 * F.regexp_count(chars, F.lit(r"\x00")) > F.length(raw)
    )
    is_big_endian = chars.rlike(r"\A(?:\xFE\xFF|\x00)")
    utf16 = F.when(is_big_endian, _decode_utf16(raw, "BE")).otherwise(
        _decode_utf16(raw, "LE")
    )

    utf8 = F.encode(
        F.regexp_replace(chars, _UTF8_TRUNCATED_SUFFIX, ""), "ISO-8859-1"
    ).cast("string")
    is_utf8 = F.is_valid_utf8(utf8) | chars.rlike("|".join(_UTF8_SEQUENCES[1:]))
    latin1_chars = _WINDOWS_BYTES.decode("latin-1")
    cp1252_chars = _WINDOWS_BYTES.decode("cp1252", "replace")

    def build_result(encoding: str, text: Column) -> Column:
        without_bom = F.regexp_replace(text, r"\A\uFEFF", "")
        return F.struct(F.lit(encoding).alias("encoding"), without_bom.alias("text"))

    return (
        F.when(is_utf16, build_result("utf-16", utf16))
        .when(is_utf8, build_result("utf-8", F.make_valid_utf8(utf8)))
        .otherwise(
            build_result("windows-1252", F.translate(chars, latin1_chars, cp1252_chars))
        )
    )


class LenientRecordParser:
    """Parser for records of `width` fields whose single free-text field may be misquoted.

    Embedded quotes may be unescaped or backslash-escaped. The other fields are matched by position
    from both ends of the record, and the remainder is treated as the free-text field.
    """

    def __init__(self, width: int, free_text_at: int):
        self._before = f"(?:{_ONE_LINE_FIELD},){{{free_text_at}}}"
        self._after = f"(?:,{_ONE_LINE_FIELD}){{{width - free_text_at - 1}}}"

    def split(self, text: Column) -> Column:
        """Split text into records so that a malformed quote affects only its own record."""
        valid_pattern = rf"(?![\r\n]|\z){_VALID_RECORD}{_RECORD_END}"
        suffix_pattern = f"{self._after}{_RECORD_END}"
        # Free text may span lines, but cannot continue into a line that looks like a new record.
        repairable_pattern = rf'{self._before}"(?:[^"\n]++|"(?!{suffix_pattern})|\n(?!{self._before}))*+"{suffix_pattern}'
        return F.regexp_extract_all(
            text, F.lit(rf"{valid_pattern}|{repairable_pattern}|[^\r\n]++"), 0
        )

    def is_well_quoted(self, record: Column) -> Column:
        # An unescaped quote before a comma closes the field early; only the field count reveals it.
        early_close_pattern = (
            rf'\A{self._before}"{QUOTED_TEXT}",[^"]*[^",]"{self._after}\z'
        )
        return record.rlike(rf"\A{_VALID_RECORD}\z") & ~record.rlike(
            early_close_pattern
        )

    def mended(self, record: Column) -> Column:
        """Repair a misquoted record by doubling the quotes in its free-text field."""
        parts_pattern = rf'(?s)\A({self._before})"(.*)"({self._after})\z'
        prefix, free_text, suffix = (
            F.regexp_extract(record, parts_pattern, group) for group in (1, 2, 3)
        )
        requoted = F.concat_ws(
            '"', prefix, F.regexp_replace(free_text, r'\\?"', '""'), suffix
        )
        is_repairable = ~self.is_well_quoted(record) & record.rlike(parts_pattern)
        return F.when(is_repairable, requoted).otherwise(record)


def _decode_latin1(raw: Column) -> Column:
    return F.decode(raw, "ISO-8859-1")


def _decode_utf16(raw: Column, byte_order: str) -> Column:
    """Decode UTF-16, first repairing partial code units and lone surrogates, which Spark rejects."""

    def build_code_unit(high_byte: str, low_byte: str = ".") -> str:
        return high_byte + low_byte if byte_order == "BE" else low_byte + high_byte

    high_surrogate = build_code_unit(r"[\xD8-\xDB]")
    low_surrogate = build_code_unit(r"[\xDC-\xDF]")
    valid_pattern = (
        build_code_unit(r"[^\xD8-\xDF]") + f"|{high_surrogate}{low_surrogate}"
    )
    code_units = F.left(_decode_latin1(raw), F.length(raw) - F.length(raw) % 2)
    trimmed = F.regexp_replace(code_units, rf"(?s){high_surrogate}\z", "")
    repaired = F.regexp_replace(
        trimmed,
        rf"(?s)\G((?:{valid_pattern})*+)..",
        "$1" + build_code_unit("\xff", "\xfd"),
    )
    return F.decode(F.encode(repaired, "ISO-8859-1"), f"UTF-16{byte_order}")
