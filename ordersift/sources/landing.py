"""The landing folder, where uploaded objects are stored as `<bucket>/<key>`.

A file's version is its modification time, and a corrected file simply overwrites it. To keep
multiple versions of a key, e.g. when replaying an archive, name each with `build_landing_path`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.functions.routing import SCHEME
from ordersift.sources import storage
from ordersift.sources.listing import list_files, with_file_status

_VERSION_PATTERN = r"(?<=/)v(-?[0-9]{1,19})_(-?[0-9]{1,19})@(?=[^/]*\z)"
_UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"


def build_landing_path(
    bucket: str, key: str, uploaded_micros: int, version_no: int
) -> str:
    """Return the path for an object version, relative to the landing folder."""
    folder, _, name = storage.encode_object_key(f"{bucket}/{key}").rpartition("/")
    return f"{folder}/v{uploaded_micros}_{version_no}@{name}"


def list_landed_files(spark: SparkSession, landing: str, prefix: str) -> DataFrame:
    """List the files in each bucket's folder for `prefix`, with `bucket`, `object_key` and version.

    No other folder is listed, so outputs can be stored in the same buckets.
    """
    root = storage.qualify_path(spark, landing)
    folder = prefix.rpartition("/")[0]
    base_paths = [
        f"{root}/{bucket}/{folder}".rstrip("/")
        for bucket in storage.list_subfolders(spark, root)
    ]
    rel_path = F.substr("path", F.lit(len(root) + 2))
    unversioned_path = storage.decode_object_key(
        F.regexp_replace(rel_path, _VERSION_PATTERN, "")
    )
    object_path = F.coalesce(
        F.when(rel_path.rlike(_VERSION_PATTERN), unversioned_path), rel_path
    )
    object_columns = {
        "bucket": F.substring_index(object_path, "/", 1),
        "object_key": F.regexp_extract(object_path, "(?s)/(.*)", 1),
    }
    return _with_version_columns(
        list_files(spark, base_paths).withColumns(object_columns)
    )


def find_objects(objects_df: DataFrame, landing: str) -> DataFrame:
    """Add the file status (see `with_file_status`) and version for each `input_path`.

    Keys are untrusted input. A key with an empty, '.' or '..' segment never resolves to a file.
    """
    root = storage.qualify_path(objects_df.sparkSession, landing)
    rel_path = F.substr("input_path", F.lit(len(SCHEME) + 1))
    path = F.when(
        ~rel_path.rlike(_UNSAFE_PATH_PATTERN), F.concat(F.lit(f"{root}/"), rel_path)
    )
    return _with_version_columns(with_file_status(objects_df.withColumn("path", path)))


def _with_version_columns(files_df: DataFrame) -> DataFrame:
    """Add the version columns and a `source` fingerprint that changes whenever the file does."""
    version_at, version_no = (
        F.regexp_extract("path", _VERSION_PATTERN, n).try_cast("bigint") for n in (1, 2)
    )
    version_columns = {
        "version_at": F.coalesce(version_at, "modified_micros"),
        "version_no": F.coalesce(version_no, F.xxhash64("path")),
        "source": F.concat_ws(" ", "modified_micros", "length", "path"),
    }
    return files_df.withColumns(version_columns)
