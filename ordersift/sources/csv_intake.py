"""Preflight checks for CSV files: extract each header and check that Spark can read the file.

Spark's reader skips or cannot open some file names, treats an empty CRLF line as the header, and
fails the whole job on a record with too many fields. Affected files are read from a sanitized copy,
so every record still goes through the same reader.

A small, well-formed file is called "plain". Spark's parser produces the same records from the file
as from its text, so tasks can read it directly.
"""

import hashlib
import io
import logging
import re
from collections.abc import Callable, Iterator
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions import csv_text
from ordersift.sources.listing import (
    repartition_files,
    flat_map_rows,
    estimate_task_count,
)
from ordersift.sources.storage import resolve_arrow_path, encode_object_key

log = logging.getLogger(__name__)

Result = TypeVar("Result")

# Spark's parser preallocates this many fields per file. Copies are truncated to this width.
MAX_PARSER_FIELDS = 20_480

_RECORD = re.compile(csv_text.RECORD)
_PARSABLE_PART = re.compile(
    f"(?:{csv_text.FIELD_AFTER_COMMA}){{1,{MAX_PARSER_FIELDS}}}"
)
_UNSUPPORTED_PATH = re.compile(r"[:\\]|/[._][^/]*\Z")
_LEADING_CR = re.compile("﻿?\n*\r")
_INITIAL_READ_SIZE = 4096
# Quoted fields must end at a closing quote, and a CR may only appear in a record's CRLF.
_WELL_FORMED_CSV = re.compile(
    r'(?:[^"\r]++|(?<![^,\n])"(?:[^"\r]++|"")*+"(?![^,\r\n])|(?<=[^,\n])"|\r\n)*+'
)
# NUL, a non-leading BOM, the Unicode replacement character, and the `from_csv` line separator.
_SPECIAL_CHARACTERS = "\0\ufeff\ufffd\uffff"
_BODIES_PER_BATCH = 64


def inspect_files(
    files: DataFrame, copies: str, whole: bool, small_bytes: int = 0
) -> DataFrame:
    """Add `header`, `read_path`, `is_plain` and `error` columns to a file listing.

    `read_path` points to the original file or its sanitized copy under the shared directory
    `copies`. `error` is set if the file cannot be opened. Only the header is read unless `whole` is
    set, which scans the entire file for read errors and records with too many fields. Files of up
    to `small_bytes` are always read in full and are the only ones that can be plain.
    """

    def inspect_file(file: dict) -> list[dict]:
        try:
            plain_info = file["length"] <= small_bytes and _inspect_plain(
                file["path"], small_bytes
            )
            return [file | (plain_info or _inspect(file["path"], copies, whole))]
        except OSError as error:
            return [file | {"error": str(error)}]

    added_schema = "header string, read_path string, is_plain boolean, error string"
    inspected = flat_map_rows(repartition_files(files), inspect_file, added_schema)
    return inspected.withColumn("header", csv_text.header_fields(F.col("header")))


def read_plain_bodies(files: DataFrame) -> DataFrame:
    """Return each plain file's `read_path` and full text as `body`, without collecting paths."""

    def read_body(file: dict) -> list[dict]:
        filesystem, path = resolve_arrow_path(file["read_path"])
        with filesystem.open_input_stream(path) as stream:
            return [file | {"body": stream.read()}]

    paths = files.select("read_path").repartition(
        estimate_task_count(files), "read_path"
    )
    bodies = flat_map_rows(paths, read_body, "body binary", _BODIES_PER_BATCH)
    return bodies.withColumn("body", F.col("body").cast("string"))


def run_with_full_scan_fallback(job: Callable[[bool], Result]) -> Result:
    """Run `job(whole=False)`, falling back to `job(whole=True)` on a Spark error.

    This way, well-formed files are read only once. The job must have no side effects until it has
    read all of its input.
    """
    try:
        return job(False)
    except (Py4JJavaError, PySparkException) as error:
        log.warning(
            "Looking through the files for the cause of this failure: %.500s", error
        )
        return job(True)


def _inspect_plain(location: str, max_length: int) -> dict | None:
    with _open(location) as stream:
        body = stream.read(max_length + 1)
    content = body.removeprefix("\ufeff")
    is_ineligible = len(body) > max_length or any(
        char in content for char in _SPECIAL_CHARACTERS
    )
    if is_ineligible or not _WELL_FORMED_CSV.fullmatch(content):
        return None
    header = _RECORD.search(content)
    return {
        "header": header[1] if header else "",
        "read_path": location,
        "is_plain": True,
    }


def _inspect(location: str, copies: str, whole: bool) -> dict:
    with _open(location) as stream:
        head = stream.read(_INITIAL_READ_SIZE)
        records = _iter_records(stream, head)
        header = next(records, "")
        needs_copy = (
            _UNSUPPORTED_PATH.search(resolve_arrow_path(location)[1])
            or _LEADING_CR.match(head)
            or not head.strip("﻿\n")
            or (
                whole
                and any(
                    _truncate_to_parser_limit(record) != record for record in records
                )
            )
        )
    read_path = _copy(location, copies) if header and needs_copy else location
    return {"header": header, "read_path": read_path, "is_plain": False}


def _copy(location: str, copies: str) -> str:
    copy_dir = f"{copies}/{hashlib.sha256(location.encode()).hexdigest()}"
    copy_path = f"{copy_dir}/{encode_object_key(location.rpartition('/')[2])}"
    filesystem, path = resolve_arrow_path(copy_path)
    filesystem.create_dir(path.rpartition("/")[0])
    with _open(location) as stream, filesystem.open_output_stream(
        path, buffer_size=2**20
    ) as out:
        for record in _iter_records(stream):
            out.write(f"{_truncate_to_parser_limit(record)}\r\n".encode())
    return copy_path


def _open(location: str) -> io.TextIOWrapper:
    filesystem, path = resolve_arrow_path(location)
    return io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8", "replace", newline=""
    )


def _iter_records(stream: io.TextIOWrapper, buffer: str = "") -> Iterator[str]:
    """Yield records with minimal buffering. `buffer` holds any text already read from `stream`."""
    start = 0
    while chunk := stream.read(max(_INITIAL_READ_SIZE, len(buffer))):
        buffer += chunk
        # The last record may continue in the next chunk.
        *complete_matches, last_match = list(_RECORD.finditer(buffer, start)) or [None]
        yield from (match[1] for match in complete_matches)
        if last_match and last_match.start():
            # Keep the preceding line ending so the record is not treated as the start of the file.
            buffer = buffer[last_match.start() - 1 :]
            start = 1
    yield from _RECORD.findall(buffer, start)


def _truncate_to_parser_limit(record: str) -> str:
    return (
        record
        if len(record) < MAX_PARSER_FIELDS
        else _PARSABLE_PART.match(f",{record}")[0][1:]
    )
