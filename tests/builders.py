"""Test data builders for small order tables. All names, IDs and defects are synthetic."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

VALID_ORDER = {
    "row_id": "1",
    "order_id": "QA-2022-100200",
    "order_date": "3/9/2022",
    "ship_date": "03/12/2022",
    "ship_mode": "Same Day",
    "customer_id": "Tn-10001",
    "customer_name": "Test Name",
    "segment": "Consumer",
    "country": "Nowhere",
    "city": "Sampleton",
    "state": "Upper Test",
    "postal_code": "01234",
    "region": "West",
    "product_id": "FUR-CH-00000001",
    "category": "Furniture",
    "sub_category": "Chairs",
    "product_name": "Plain chair",
    "sales": "100.5",
    "quantity": "2",
    "discount": "0.1",
    "profit": "-4.25",
}
HEADER = ",".join(VALID_ORDER)
REJECTED_OVERRIDES = {"region": "North"}
UNCLASSIFIED_OVERRIDES = {"region": None}

_SHEET_TYPES = {"row_id": "bigint", "quantity": "bigint"} | dict.fromkeys(
    ["postal_code", "sales", "discount", "profit"], "double"
)
_OBJECT_SCHEMA = "bucket string, object_key string, uploaded_at timestamp_ntz"
SCHEMAS = {
    "raw_orders": "line_id bigint, upload_id bigint, "
    + ", ".join(f"{name} string" for name in VALID_ORDER),
    "uploads": f"upload_id bigint, {_OBJECT_SCHEMA}",
    "order_files": f"file_id bigint, {_OBJECT_SCHEMA}, body string",
    "arrival_notices": "notice_id bigint, sent_at timestamp_ntz, payload string",
    "suspect_files": "suspect_id bigint, object_key string, raw_bytes binary",
    "order_sheet": "row_no bigint, "
    + ", ".join(f"{name} {_SHEET_TYPES.get(name, 'string')}" for name in VALID_ORDER)
    + ", is_returned boolean, fx_rate double, rebate double",
    "rule_sets": "rule_id bigint, rule_set string, column_name string, kind string, regex string,"
    " allowed array<string>, low double, high double",
    "orders": "o_orderkey bigint, o_orderstatus string, o_totalprice double,"
    " o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
    " l_quantity double, l_extendedprice double, l_discount double, l_tax double,"
    " l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_order(**overrides: str | None) -> tuple:
    """Return the 21 string fields of an order that is valid unless the overrides invalidate it."""
    return tuple((VALID_ORDER | overrides).values())


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2022, 3, 13) + timedelta(hours=hours)


def csv_line(values: Iterable[str | None]) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = value and any(character in value for character in ',"\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return ",".join(map(format_field, values))


def make_csv_body(*orders: Sequence, header: str = HEADER, line_end: str = "\n") -> str:
    return "".join(line + line_end for line in (header, *map(csv_line, orders)))


def entry(
    key, bucket="lake", name="ObjectCreated:Put", time="2022-03-13T00:00:00Z"
) -> dict:
    location = {"bucket": {"name": bucket}, "object": {"key": key, "size": 1}}
    return {"eventTime": time, "eventName": name, "s3": location}


def payload(*entries) -> str:
    return json.dumps({"Records": entries})


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table. `schema` is a key in `SCHEMAS` or a DDL string in the same format."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    fields = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    return pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def make_raw_records(spark: SparkSession, *orders: Sequence) -> DataFrame:
    """Build a `raw_orders` DataFrame for a single upload, with `line_id` starting at 0."""
    records = [(line_id, 1, *values) for line_id, values in enumerate(orders)]
    return make_df(spark, records, "raw_orders")


def write_files(folder: Path, bodies: Mapping[str, str]) -> str:
    """Write each file body to its relative path under `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, body in bodies.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode())
    return str(folder)


def add_to_table(folder: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append the rows to the table as a new Parquet file."""
    table = folder / f"{name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, name), table / f"{len(list(table.iterdir()))}.parquet"
    )
