"""Test reading and writing small Parquet part files within tasks. All rows are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from ordersift.sources.listing import list_files
from ordersift.sources.parquet_parts import read_parts, write_parts
from ordersift.sources.tables import constant_table
from tests.comparison import collect_sorted


def test_write_parts_splits_files_by_key_and_size(spark, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(0, 60, 1, 1).withColumn("key", F.least("id", F.lit(2)))
    parts = write_parts(df, ["key"], f"file:{tmp_path}", part_bytes=3000).collect()
    assert [part.key for part in parts] == [0, 1, 2, 2, 2]

    written_ids = []
    for key, part, n_rows in parts:
        ids = [
            row_id
            for (row_id,) in collect_sorted(spark.read.parquet(f"{tmp_path}/{part}"))
        ]
        assert [min(row_id, 2) for row_id in ids] == [key] * n_rows
        written_ids += ids
    assert sorted(written_ids) == list(range(60))


def test_read_parts_matches_spark_parquet_reader(spark, tmp_path):
    rows = [(1, "é", date(1, 1, 1)), (None, None, date(1582, 10, 4)), (3, "", None)]
    constant_table(spark, rows, "n int, City string, day date").write.parquet(
        f"{tmp_path}/t"
    )
    files_df = list_files(spark, [f"file:{tmp_path}"]).withColumn("label", F.lit("x"))
    for schema in ["day date, absent double, city string, n bigint", "absent double"]:
        expected_df = spark.read.schema(schema).parquet(f"{tmp_path}/t")
        expected_df = expected_df.select(F.lit("x").alias("label"), "*")
        actual_df = read_parts(files_df, schema, "label")
        assert actual_df.dtypes == expected_df.dtypes and collect_sorted(
            actual_df
        ) == collect_sorted(expected_df)
