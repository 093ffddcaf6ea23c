"""Cast strings to numbers and dates, returning null for unparseable values.

Strings are validated before casting. This makes the result independent of ANSI mode, the date
parser policy and the session time zone, and avoids the cost of one JVM exception per value when a
file has the wrong format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NOTATION = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INFINITY = r"(?i:inf|infinity)"

_DOUBLE_PATTERN = f"{DECIMAL_NOTATION}[dDfF]?|{INFINITY}"
_MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def build_signed_pattern(number_pattern: str) -> str:
    """Build a full-match regex for a number with an optional sign and surrounding whitespace."""
    return rf"^\s*+[+-]?(?:{number_pattern})\s*+\z"


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: '12.7' is 12, '.5' is 0, '1e3' is null."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    has_integer_part = text.rlike(build_signed_pattern(r"[0-9]++(?:\.[0-9]*+)?"))
    return F.when(has_integer_part, integer_part).when(
        text.rlike(build_signed_pattern(r"\.[0-9]*+")), 0
    )


def to_double(text: Column) -> Column:
    """Parse a double (decimal, scientific, NaN or infinity); '1,234.5' and '$5' become null."""
    is_number = _looks_like_amount(text) | text.rlike(
        build_signed_pattern(_DOUBLE_PATTERN)
    )
    is_nan = text.rlike(build_signed_pattern("(?i:nan)"))
    return F.when(is_number, text.try_cast("double")).when(is_nan, float("nan"))


def to_date(text: Column) -> Column:
    """Parse a valid month/day/year date with a four-digit year and no surrounding characters."""
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    iso_date = F.concat_ws("-", F.substring_index(text, "/", -1), month_day)
    return F.when(text.rlike(_MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def _looks_like_amount(text: Column) -> Column:
    """Check whether a value can skip the regex and be cast directly, as nearly all amounts can."""
    return (
        text.between("-", ":")
        & F.substring(text, -1, 1).between("0", "9")
        & ~text.contains(",")
    )


_CASTS = {
    "string": lambda text: text,
    "int": to_int,
    "double": to_double,
    "date": to_date,
}


def cast_text(text: Column, type_name: str) -> Column:
    """Cast text to 'string', 'int', 'double' or 'date'."""
    return _CASTS[type_name](text)
