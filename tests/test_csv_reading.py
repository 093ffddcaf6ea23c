"""Test the three order CSV readers against Python's csv module. All data is synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordersift.sources.csv_bodies import (
    read_bodies,
    read_in_chunks,
    read_without_shuffle,
)
from ordersift.sources.csv_files import (
    inspect_input,
    read_by_position,
    collect_read_paths,
    read_text_table,
    write_text_table,
)
from ordersift.sources.csv_intake import inspect_files, read_plain_bodies
from ordersift.sources.listing import list_files
from ordersift.sources.order_files import read_order_files
from tests.awkward_tables import BOM, TEXTS
from tests.builders import (
    HEADER,
    make_csv_body,
    csv_line,
    make_df,
    make_order,
    write_files,
)
from tests.comparison import assert_same_rows, collect_sorted

COLUMN_NAMES = ["a", "b", "c"]
VALUES = [
    None,
    "x",
    " y ",
    "#",
    "ñ\\",
    '"',
    '","',
    "\n",
    '\n"\n',
    "p\n\nq,r\ns,t,u\n",
    '""\n',
]


def generate_messy_csv(seed: int, n_records: int) -> str:
    rng = random.Random(seed)
    lines = [rng.choice(["a,b,c", f'{BOM}"a\n,",b,', "\n\r\na,b,c"])]
    for _ in range(n_records):
        record = csv_line(rng.choices(VALUES, k=rng.choice([3, 3, 3, 2, 5])))
        lines.append(
            rng.choice([record] * 6 + ["", '""', '5" disk,x,8" disk', 'odd",b'])
        )
    body = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return body + rng.choice(["", "last,one"])


def parse_with_python_csv(body: str) -> list[tuple]:
    records = filter(None, csv.reader(io.StringIO(body.removeprefix(BOM), newline="")))
    return [
        tuple(value or None for value in [*values, "", ""][:3]) for values in records
    ][1:]


BODIES = {f"{seed}.csv": generate_messy_csv(seed, 30 * seed) for seed in range(8)}
EXPECTED = [
    record for body in BODIES.values() for record in parse_with_python_csv(body)
]


def test_read_bodies_matches_python_csv(spark):
    files_df = make_df(spark, zip(BODIES.values()), "body string")
    assert_same_rows(
        read_bodies(files_df, COLUMN_NAMES, []).select(COLUMN_NAMES).collect(), EXPECTED
    )


@pytest.mark.parametrize("records_per_piece", [1, 7, 1000])
def test_read_in_chunks_matches_python_csv_and_distributes_chunks(
    spark, records_per_piece
):
    bodies_without_rows = [None, "", "a,b,c", "a,b\n1,2", "a,b,c,d\n1,2,3,4"]
    files_df = make_df(
        spark, enumerate([*BODIES.values(), *bodies_without_rows]), "n int, body string"
    )
    records_df = read_in_chunks(files_df, COLUMN_NAMES, "n", 4, records_per_piece)
    assert_same_rows(records_df.select(COLUMN_NAMES).collect(), EXPECTED)
    partition_counts_df = (
        records_df.select("n", F.spark_partition_id()).distinct().groupBy("n").count()
    )
    assert max(collect_sorted(partition_counts_df, "count")) == (
        1 if records_per_piece == 1000 else 4,
    )


def inspect_small(spark, folder: str, small_bytes: int):
    files_df = list_files(spark, [f"file:{folder}"])
    return inspect_files(
        files_df, f"file:{folder}-copies", whole=False, small_bytes=small_bytes
    )


def test_plain_files_are_parsed_from_their_text(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {f"10:00/_{name}": body for name, body in BODIES.items()}
    )
    bodies_df = read_plain_bodies(
        inspect_small(spark, folder, 2**17).filter("is_plain")
    )
    assert_same_rows(
        read_without_shuffle(bodies_df, COLUMN_NAMES, []).collect(), EXPECTED
    )


def test_only_small_well_formed_files_are_marked_plain(spark, tmp_path):
    plain_texts = ["", '"p\n""q""",5" disk\r\n', "x" * 94]
    non_plain_texts = [
        '"open',
        '"closed" late',
        "a\rb",
        '"a\r\nb"',
        "\0",
        BOM,
        "\uffff",
        "x" * 95,
    ]
    bodies = {
        f"{n:02}.csv": f"a,b,c\n{text}"
        for n, text in enumerate(plain_texts + non_plain_texts)
    }
    folder = write_files(tmp_path / "in", bodies)
    Path(folder, "latin.csv").write_bytes("a,b,c\nñ".encode("latin-1"))
    files = inspect_small(spark, folder, 100).orderBy("path").collect()
    assert [file.is_plain for file in files] == [True] * len(plain_texts) + [False] * (
        len(non_plain_texts) + 1
    )
    assert [file.header for file in files] == [COLUMN_NAMES] * len(files)


def by_position(spark, path: str):
    return read_by_position(
        spark, collect_read_paths(inspect_input(spark, path, whole=True)), COLUMN_NAMES
    )


@pytest.fixture(params=[by_position, read_text_table])
def read(request, spark):
    """Wrap each of the two file readers in a function that returns sorted three-column rows."""

    def read_rows(path: str) -> list[tuple]:
        return collect_sorted(
            request.param(spark, path).drop("read_path").toDF(*COLUMN_NAMES)
        )

    return read_rows


@pytest.mark.parametrize(
    "name", ["{}", "_{}", ".{}", "_eu/{}", "10:00/{}", "[a] *{{b}}\\{}"]
)
def test_reads_files_with_special_names_and_mixed_line_endings(
    read, set_conf, tmp_path, name
):
    set_conf("spark.sql.files.maxPartitionBytes", 97)
    bodies = {name.format(base_name): body for base_name, body in BODIES.items()}
    assert_same_rows(read(write_files(tmp_path, bodies)), EXPECTED)


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_line_endings_are_not_inferred_from_header(read, tmp_path, header_end):
    body = f"a,b,c{header_end}1,2,x\r\n3,4,y\n5,z\r\n\r\n6,7,\r\n"
    expected = [("1", "2", "x"), ("3", "4", "y"), ("5", "z", None), ("6", "7", None)]
    assert read(write_files(tmp_path, {"t.csv": body})) == expected


@pytest.mark.parametrize("name", ["plain.csv", "_copied.csv"])
def test_preserves_embedded_carriage_returns(read, tmp_path, name):
    body = 'a,b,c\n\r1,"x\r",y\n2,"p\r\nq",z\r\n'
    expected = [("\r1", "x\r", "y"), ("2", "p\r\nq", "z")]
    assert_same_rows(read(write_files(tmp_path, {name: body})), expected)


@pytest.mark.parametrize("n_fields", [30_003, 250_001])
def test_truncates_very_wide_record_and_preserves_non_leading_bom(
    spark, read, tmp_path, n_fields
):
    body = f'a,b,c\n{BOM}1,2\n3,"4,""",5{",x" * (n_fields - 3)}\n6,7,8'
    expected = [(f"{BOM}1", "2", None), ("3", '4,"', "5"), ("6", "7", "8")]
    assert_same_rows(read(write_files(tmp_path, {"a.csv": body})), expected)
    bodies_df = make_df(spark, [[body]], "body string")
    assert_same_rows(
        collect_sorted(read_bodies(bodies_df, COLUMN_NAMES, []), *COLUMN_NAMES),
        expected,
    )


def test_file_copy_preserves_records_spanning_multiple_reads(read, tmp_path):
    expected = [
        (f"{BOM}{n}", "looks,like,records\n" * n, "ñ" * 300) for n in range(1, 900, 7)
    ]
    folder = write_files(
        tmp_path, {"_long.csv": make_csv_body(*expected, header="a,b,c")}
    )
    assert_same_rows(read(folder), expected)


def test_path_is_not_treated_as_glob(read, tmp_path):
    folder = write_files(
        tmp_path, {"x[1].csv": "a,b,c\nitself", "x1.csv": "a,b,c\nother"}
    )
    assert read(f"{folder}/x[1].csv") == [("itself", None, None)]
    with pytest.raises(FileNotFoundError):
        read(f"{folder}/x*.csv")


def test_read_text_table_preserves_column_names_and_row_order(spark, tmp_path):
    body = make_csv_body(
        ("1", "x\ny"), ("2", None), header="read_path,Sub.Category,,n,N"
    )
    df = read_text_table(
        spark, write_files(tmp_path, {"t.csv": body}), position="place"
    )
    assert df.columns == ["read_path", "Sub.Category", "_c2", "n3", "N4", "place"]
    assert [(*row[:2], row[-1]) for row in collect_sorted(df)] == [
        ("1", "x\ny", 0),
        ("2", None, 1),
    ]


def test_header_width_counts_all_fields_of_first_record(spark, tmp_path):
    widths = {
        "a,b\n1,2,3": 2,
        f'{BOM}\n"a,\n",,\r\n1': 3,
        "x" * 9000 + ",y": 2,
        "\n\n": 0,
        "": 0,
    }
    folder = write_files(
        tmp_path, {f"{n} [x].csv": body for n, body in enumerate(widths)}
    )
    files_df = inspect_input(spark, folder, whole=False).orderBy("path")
    assert [len(file.header) for file in files_df.collect()] == list(widths.values())


@pytest.mark.parametrize("multi_line", [True, False])
def test_rejects_unreadable_files_and_wrong_header_widths(spark, tmp_path, multi_line):
    headers = {
        "good.csv": HEADER,
        "wide 1%.csv": HEADER + ",x",
        "deep/narrow.csv": "a;b",
    }
    bodies = {
        name: make_csv_body(make_order(city=name), header=header)
        for name, header in headers.items()
    }
    folder = write_files(
        tmp_path, bodies | {"empty.csv": "", "_SUCCESS": "", "bad.gz": "no gzip"}
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(make_csv_body(make_order(city="packed")).encode())
    )
    result = read_order_files(spark, folder, multi_line)
    assert collect_sorted(result.records, "city") == [("good.csv",), ("packed",)]
    rejected = {Path(file.path).name: file[1:] for file in result.refused.collect()}
    assert rejected.pop("bad.gz")[0] == "failed"
    assert rejected == {
        name: ("bad_header", f"its header has {width} fields")
        for name, width in {"wide 1%.csv": 22, "narrow.csv": 1, "empty.csv": 0}.items()
    }


def test_rejected_file_is_not_parsed(spark, tmp_path):
    # With CR-only line endings, old.csv is a single record that exceeds Spark's CSV column limit.
    bodies = {
        "good.csv": make_csv_body(make_order()),
        "old.csv": make_csv_body(*[make_order()] * 1100, line_end="\r"),
    }
    result = read_order_files(spark, write_files(tmp_path, bodies))
    assert collect_sorted(result.records, "city") == [("Sampleton",)]


def test_text_table_round_trip(spark, tmp_path):
    rows = [(text, text, text) for text in TEXTS + VALUES]
    write_text_table(
        make_df(spark, rows, "a string, b string, c string"), str(tmp_path)
    )
    expected = [tuple(text or None for text in row) for row in rows]
    assert_same_rows(
        collect_sorted(
            read_by_position(spark, [str(tmp_path)], COLUMN_NAMES), *COLUMN_NAMES
        ),
        expected,
    )
    assert_same_rows(read_text_table(spark, str(tmp_path)).collect(), expected)
