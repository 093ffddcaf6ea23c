"""Identify order files among uploaded objects and derive their silver and reject paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data lake layout: URI scheme, layer names, and the key prefix and suffix of order files.
SCHEME = "s3://"
BRONZE = "bronce"
SILVER = "silver"
REJECT = "reject"
WATCHED_PREFIX = "bronce/retail/"
WATCHED_SUFFIX = ".csv"


def is_watched(key: Column, prefix: str = WATCHED_PREFIX) -> Column:
    return key.startswith(prefix) & key.endswith(WATCHED_SUFFIX)


def build_route_paths(bucket: Column, key: Column) -> dict[str, Column]:
    """Build the `input_path`, `output_path` and `reject_path` for an object.

    'bronce/retail/web/x.csv' maps to 'silver/retail/web/x/' and 'reject/retail/web/x/' in the same
    bucket. Every '.csv' is removed from the name, so 'x.csv.csv' shares the folders of 'x.csv'.
    """
    bucket_uri = F.concat(F.lit(SCHEME), bucket, F.lit("/"))
    directory = F.regexp_extract(key, "(?s)^.*/", 0)
    stem = F.replace(F.substring_index(key, "/", -1), F.lit(WATCHED_SUFFIX))

    def build_layer_path(layer: str) -> Column:
        layer_directory = F.regexp_replace(
            directory, f"(?s)^(.*?){BRONZE}/", f"$1{layer}/"
        )
        return F.concat(bucket_uri, layer_directory, stem, F.lit("/"))

    return {
        "input_path": F.concat(bucket_uri, key),
        "output_path": build_layer_path(SILVER),
        "reject_path": build_layer_path(REJECT),
    }


def decode_key(key: Column) -> Column:
    """URL-decode a key once. Return null for malformed escapes or invalid UTF-8."""
    # The decoder replaces invalid bytes with U+FFFD, so mask any existing U+FFFD before checking.
    probe = F.try_url_decode(F.regexp_replace(key, "(?i)%EF%BF%BD|\ufffd", "?"))
    is_valid = ~key.rlike("%(?![0-9A-Fa-f]{2})") & ~probe.contains("\ufffd")
    return F.when(is_valid, F.try_url_decode(key))
