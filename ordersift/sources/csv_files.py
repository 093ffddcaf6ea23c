"""Read and write CSV files with Spark's built-in reader and writer, using a shared dialect."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.sources import storage
from ordersift.sources.csv_intake import MAX_PARSER_FIELDS, inspect_files
from ordersift.sources.listing import list_files
from ordersift.workspace import checkpoint_eagerly, create_work_folder

DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}


def inspect_input(spark: SparkSession, path: str, whole: bool) -> DataFrame:
    """Run `inspect_files` on a file or a directory tree. Globs in `path` are not expanded."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}")
    files = list_files(spark, [storage.qualify_path(spark, path)])
    return checkpoint_eagerly(
        inspect_files(files, create_work_folder(spark, "copies"), whole)
    )


def collect_read_paths(files: DataFrame) -> list[str]:
    """Collect the sorted `read_path` values. Any Spark file scan holds this list on the driver."""
    return sorted(file.read_path for file in files.select("read_path").collect())


def read_text_table(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    position: str | None = None,
    whole: bool = True,
) -> DataFrame:
    """Read CSV files that share a header into string columns named after that header.

    Empty or duplicate names get their index appended. `position` names an optional extra column
    that increases monotonically within each file. See `inspect_files` for `whole`.
    """
    files = inspect_input(spark, path, whole).filter(
        "size(header) > 0 OR error IS NOT NULL"
    )
    first_file = files.orderBy(F.isnull("error"), "path").first()
    if first_file and first_file.error:
        raise OSError(first_file.error)
    header = first_file.header if first_file else []
    name_counts = Counter(name.lower() for name in header)
    columns = [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]
    # Use temporary names, since header names could collide with the reader's other columns.
    temp_cols = [f"c{index}" for index in range(len(columns))]
    records = read_by_position(
        spark, collect_read_paths(files), temp_cols or ["none"], multi_line
    )
    if position is None:
        return records.select(*temp_cols).toDF(*columns)
    return records.select(*temp_cols, F.monotonically_increasing_id()).toDF(
        *columns, position
    )


def read_by_position(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    multi_line: bool = True,
) -> DataFrame:
    """Read non-header records into string `columns` by position, with each file's `read_path`.

    `paths` come from `inspect_files` or are directories written by `write_text_table`. Short
    records are padded with nulls, long ones are truncated, and empty fields are null. Files are
    streamed, never fully loaded into memory. With `multi_line`, a single task reads each file;
    disable it for feeds without quoted line breaks so that Spark can split large files.
    """
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns))
    reader = reader.options(
        **DIALECT, maxColumns=MAX_PARSER_FIELDS, recursiveFileLookup=True
    )
    if multi_line:
        # Spark would infer the separator from the first line and merge lines with other endings.
        reader = reader.options(multiLine=True, lineSep="\n")
    source = storage.percent_decode(F.col("_metadata.file_path")).alias("read_path")
    records = reader.csv([storage.without_globs(path) for path in paths]).select(
        source, *columns
    )
    return _strip_line_endings(records, columns) if multi_line else records


def write_text_table(df: DataFrame, path: str) -> None:
    """Overwrite a directory with CSV files whose values round-trip unchanged."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.mode("overwrite").options(**DIALECT, **whitespace_options).csv(path)


def _strip_line_endings(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip the CR of a CRLF from each record's last value and drop lines containing only a CR."""
    cases = " ".join(
        f"WHEN {name} IS NOT NULL THEN '{name}'" for name in reversed(columns)
    )

    def strip_trailing_cr(name: str) -> Column:
        has_trailing_cr = f"endswith({name}, char(13)) AND _last = '{name}'"
        stripped = f"nullif(left({name}, length({name}) - 1), '')"
        return F.expr(f"if({has_trailing_cr}, {stripped}, {name}) AS {name}")

    lines = records.withColumn("_last", F.expr(f"CASE {cases} END"))
    lines = lines.filter(f"NOT ({columns[0]} <=> char(13) AND _last = '{columns[0]}')")
    return lines.select("read_path", *map(strip_trailing_cr, columns))
