"""Audit order files for issues a permissive, positional read would hide, and recover corrupt files.

`files` has a unique `file_id` and the CSV text in `body`; `suspect_files` has a unique `suspect_id`
and the bytes in `raw_bytes`.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions import csv_text, damage
from ordersift.operators.inference import (
    NULL_MARKERS,
    ValueKind,
    classify_value,
    infer_type,
)
from ordersift.orders import FIELDS, validate_orders
from ordersift.sources.csv_bodies import header_width, name_by_position, split_records

_FIELD_COUNT = len(FIELDS)


def check_headers(files: DataFrame) -> DataFrame:
    """Count each header's fields and, for loadable files, the names that do not match the schema.

    `n_misplaced` counts expected names in the wrong position, which a positional load would map to
    the wrong columns.
    """

    def normalise_name(name: Column) -> Column:
        return F.translate(
            name, string.ascii_uppercase + " -", string.ascii_lowercase + "__"
        )

    expected_names = F.lit(list(FIELDS))
    names = F.transform(csv_text.header_fields(F.col("body")), normalise_name)
    renamed = F.filter(
        "names", lambda name, position: name != F.get(expected_names, position)
    )
    misplaced = F.filter(renamed, lambda name: F.array_contains(expected_names, name))
    is_loadable = F.size("names") == _FIELD_COUNT
    return files.select("file_id", names.alias("names")).select(
        "file_id",
        F.size("names").alias("header_fields"),
        is_loadable.alias("is_loadable"),
        F.when(is_loadable, F.size(renamed)).alias("n_renamed"),
        F.when(is_loadable, F.size(misplaced)).alias("n_misplaced"),
    )


def audit_record_structure(files: DataFrame) -> DataFrame:
    """Count each loadable file's records that are multiline or would be padded or truncated."""
    records = _with_parsed_values(
        split_records(files.filter(header_width() == _FIELD_COUNT), ["file_id"])
    )
    is_data = F.col("record_no") > 0
    width = F.size("values")
    extra_values = F.array_remove(F.slice("values", _FIELD_COUNT + 1, width), "")
    return records.groupBy("file_id").agg(
        F.count_if(is_data).alias("n_records"),
        F.count_if(width < _FIELD_COUNT).alias("n_short"),
        F.count_if(width > _FIELD_COUNT).alias("n_long"),
        F.sum(F.size(extra_values)).alias("n_values_cut"),
        F.count_if(is_data & F.col("record").contains("\n")).alias("n_multiline"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return `inferred_type` and `n_missing` per file and column, regardless of header width."""
    header = F.posexplode(csv_text.header_fields(F.col("body"))).alias(
        "position", "name"
    )
    header_columns = files.select("file_id", header)

    # Pad short records to the header width so that absent fields count as missing.
    padded_values = F.concat(
        "values", F.array_repeat(F.lit(""), F.col("width") - F.size("values"))
    )
    column_stats = (
        split_records(files.withColumn("width", header_width()), ["file_id", "width"])
        .filter("record_no > 0")
        .transform(_with_parsed_values)
        .select("file_id", F.posexplode(padded_values).alias("position", "value"))
        .withColumn("kind", classify_value(F.col("value"), NULL_MARKERS))
        .groupBy("file_id", "position")
        .agg(
            F.bit_or("kind").alias("kinds"),
            F.count_if(F.col("kind") == ValueKind.MISSING.value).alias("n_missing"),
        )
    )
    return header_columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        (F.col("position") + 1).alias("field_no"),
        F.nullif("name", F.lit("")).alias("header_name"),
        infer_type(F.col("kinds"), F.col("n_missing") > 0).alias("inferred_type"),
        F.zeroifnull("n_missing").alias("n_missing"),
    )


def check_corruption(suspect_files: DataFrame) -> DataFrame:
    """Report each file's first invalid UTF-8 byte offset and first quoting error."""
    raw_bytes = F.col("raw_bytes")
    findings = suspect_files.select(
        "suspect_id",
        damage.find_invalid_utf8_offset(raw_bytes).alias("bad_byte_at"),
        damage.quote_fault(raw_bytes).alias("quote_fault"),
    )
    return findings.withColumn(
        "is_sound", F.isnull("bad_byte_at") & F.isnull("quote_fault")
    )


def recover_orders(suspect_files: DataFrame) -> DataFrame:
    """Parse corrupt order files leniently, then apply the standard type casts and validation.

    Return one row per record after the header, with the file's `encoding` and the record's
    `condition`: 'sound', 'requoted' if its quoting was repaired, 'short' if fields are missing
    (e.g. in a truncated file), or 'long'. As in any load, a file whose header does not have
    21 fields produces no rows.
    """
    decoded = suspect_files.select(
        "suspect_id", F.inline(F.array(damage.decode_leniently(F.col("raw_bytes"))))
    )
    loadable = decoded.filter(
        F.size(csv_text.header_fields(F.col("text"))) == _FIELD_COUNT
    )
    parser = damage.LenientRecordParser(
        _FIELD_COUNT, free_text_at=FIELDS.index("product_name")
    )
    numbered_records = F.posexplode(parser.split(F.col("text"))).alias(
        "record_no", "record"
    )
    records = loadable.select("suspect_id", "encoding", numbered_records).filter(
        "record_no > 0"
    )

    record, width = F.col("record"), F.size("values")
    repair_exprs = {
        "was_sound": parser.is_well_quoted(record),
        "record": parser.mended(record),
    }
    condition = (
        F.when(width < _FIELD_COUNT, "short")
        .when(width > _FIELD_COUNT, "long")
        .when(F.col("was_sound"), "sound")
        .otherwise("requoted")
    )
    repaired = _with_parsed_values(records.withColumns(repair_exprs)).withColumn(
        "condition", condition
    )
    metadata_columns = ["suspect_id", "record_no", "encoding", "condition"]
    validated = validate_orders(name_by_position(repaired, FIELDS, metadata_columns))
    return validated.select(*metadata_columns, "verdict", *FIELDS)


def _with_parsed_values(records: DataFrame) -> DataFrame:
    return records.withColumn("values", csv_text.fields(F.col("record")))
