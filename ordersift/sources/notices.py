"""Storage event notifications: JSON payloads whose `Records` list created and removed objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTICE_SCHEMA = "notice_id bigint, sent_at timestamp_ntz, payload string"

_ENTRY_SCHEMA = (
    "eventName string, eventTime string,"
    " s3 struct<bucket: struct<name: string>, object: struct<key: string>>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def entries(payload: Column) -> Column:
    """Extract `Records` as an array of JSON strings. Null unless the whole payload is valid JSON.

    Entries stay as strings so that a malformed one cannot affect the others. If a key is
    duplicated, its last value is used.
    """
    # The parser ignores anything after the first value. To detect trailing content, append a
    # sentinel that cannot occur in the payload.
    sentinel = F.sha2(payload, 256)
    wrapped = F.concat(F.lit("["), payload, F.lit(',"'), sentinel, F.lit('"]'))
    is_valid_json = (
        F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON), 1) == sentinel
    )
    # Variants distinguish an object from a string containing JSON, but reject duplicate keys.
    variants = F.try_variant_get(
        F.try_parse_json(payload), "$.Records", "array<variant>"
    )
    fallback = F.from_json(payload, "Records array<string>", _STRICT_JSON)["Records"]
    return F.when(
        is_valid_json,
        F.coalesce(F.transform(variants, lambda e: F.to_json(e)), fallback),
    )


def entry_columns(entry: Column) -> dict[str, Column]:
    """Parse `event_name`, `event_time`, `bucket` and the still-encoded `object_key` from an entry.

    Fields that are missing or cannot be parsed are null.
    """
    parsed = F.from_json(entry, _ENTRY_SCHEMA, _STRICT_JSON)
    return {
        "event_name": parsed["eventName"],
        "event_time": parsed["eventTime"],
        "bucket": parsed["s3"]["bucket"]["name"],
        "object_key": parsed["s3"]["object"]["key"],
    }


def is_object_created(event_name: Column) -> Column:
    return event_name.startswith("ObjectCreated:")
