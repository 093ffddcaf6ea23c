"""Pre-load audits of order CSV files."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.plans import file_audits
from ordersift.queries.inputs import order_files, suspect_files


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each header for an invalid field count and for renamed or misplaced columns."""
    return file_audits.check_headers(order_files(spark, sf_dir))


def csv_record_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count padded, truncated and multiline records and dropped values per loadable file."""
    return file_audits.audit_record_structure(order_files(spark, sf_dir))


def csv_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values."""
    return file_audits.infer_column_types(order_files(spark, sf_dir))


def csv_damage_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check files for invalid UTF-8 and malformed quoting."""
    return file_audits.check_corruption(suspect_files(spark, sf_dir))


def csv_damaged_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the recoverable records of corrupt files, typed and with validation verdicts."""
    return file_audits.recover_orders(suspect_files(spark, sf_dir))
