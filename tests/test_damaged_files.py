"""Test corrupt file detection and recovery. All data is synthetic and deliberately corrupted."""

import random

import pytest

from ordersift.plans.file_audits import check_corruption, recover_orders
from ordersift.queries import files
from ordersift.queries.inputs import suspect_files
from tests.builders import make_csv_body, make_df, make_order
from tests.comparison import assert_same_rows, get_query_plan, collect_sorted


def find_first_invalid_byte(raw: bytes) -> int | None:
    try:
        raw.decode()
    except UnicodeDecodeError as error:
        return error.start
    return None


def find_first_quote_error(raw: bytes) -> str | None:
    state = "start"
    for byte in raw.removeprefix(b"\xef\xbb\xbf").decode("latin-1"):
        if state == "quoted":
            state = "closed" if byte == '"' else "quoted"
        elif byte == '"' and state != "plain":
            state = "quoted"
        elif state == "closed" and byte not in ",\r\n":
            return "stray"
        else:
            state = "start" if byte in ",\n" else "plain"
    return "unclosed" if state == "quoted" else None


def expected_damage_result(suspect_id: int, raw: bytes) -> tuple:
    invalid_offset = find_first_invalid_byte(raw)
    quote_error = find_first_quote_error(raw)
    return (
        suspect_id,
        invalid_offset,
        quote_error,
        invalid_offset is None and quote_error is None,
    )


def make_suspect_files_df(spark, *contents: bytes):
    return make_df(
        spark, [(n, "x.csv", raw) for n, raw in enumerate(contents)], "suspect_files"
    )


def test_corruption_check_on_input_tables(spark, tables):
    input_files = suspect_files(spark, tables).collect()
    expected = [
        expected_damage_result(file.suspect_id, bytes(file.raw_bytes))
        for file in input_files
    ]
    assert_same_rows(files.csv_damage_check(spark, tables).collect(), expected)


def test_corruption_check_on_random_and_large_inputs(spark):
    rng = random.Random(3)
    tokens = [b'"'] * 6 + [
        b",",
        b",",
        b"\n",
        b"\r",
        b"a",
        b"\\",
        "ñ€".encode(),
        b"\xef\xbb\xbf",
    ]
    tokens += [
        b"\xc3",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xc0\xaf",
        b"\xf0\x9f\x93\xa6",
    ]
    contents = [b"".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(5000)]
    contents += [
        '"a""é",b\n'.encode() * 100_000 + suffix for suffix in (b"", b'"\xff', b'""x')
    ]
    expected = [
        expected_damage_result(suspect_id, raw)
        for suspect_id, raw in enumerate(contents)
    ]
    assert_same_rows(
        check_corruption(make_suspect_files_df(spark, *contents)).collect(), expected
    )


@pytest.mark.parametrize(
    ("codec", "encoding"),
    [
        ("utf-8-sig", "utf-8"),
        ("cp1252", "windows-1252"),
        ("utf-16", "utf-16"),
        ("utf-16-be", "utf-16"),
    ],
)
def test_detects_encoding_and_decodes_losslessly(spark, codec, encoding):
    raw = make_csv_body(make_order(city="Añil – €"), line_end="\r\n").encode(codec)
    recovered_df = recover_orders(make_suspect_files_df(spark, raw))
    assert collect_sorted(recovered_df, "encoding", "city", "verdict") == [
        (encoding, "Añil – €", "accepted")
    ]


def test_repairs_malformed_quotes_without_affecting_other_records(spark):
    names = [
        '12" shelf, oak',
        "Plain",
        'The "Big", one',
        'Two "lines"\nhere',
        'Rack 19"',
        "Last",
    ]
    body = make_csv_body(*(make_order(product_name=name) for name in names))
    corrupt_bodies = [body.replace('""', '"'), body.replace('""', '\\"')]
    recovered_df = recover_orders(
        make_suspect_files_df(spark, *(text.encode() for text in corrupt_bodies))
    )
    expected = [
        (
            suspect_id,
            record_no,
            name,
            "requoted" if '"' in name else "sound",
            "accepted",
        )
        for suspect_id in (0, 1)
        for record_no, name in enumerate(names, 1)
    ]
    columns = ["suspect_id", "record_no", "product_name", "condition", "verdict"]
    assert collect_sorted(recovered_df, *columns) == expected


def test_recovers_complete_records_from_truncated_file(spark):
    raw = make_csv_body(make_order(), make_order(product_name="Chair, añil")).encode()
    recovered_df = recover_orders(
        make_suspect_files_df(spark, raw[: raw.index("ñ".encode()) + 1], raw[:50])
    )
    assert collect_sorted(
        recovered_df, "record_no", "encoding", "condition", "verdict", "product_name"
    ) == [
        (1, "utf-8", "sound", "accepted", "Plain chair"),
        (2, "utf-8", "short", "unclassified", "Chair, a"),
    ]


@pytest.mark.parametrize("codec", ["utf-16-le", "utf-16-be"])
def test_recovery_tolerates_unpaired_utf16_surrogates(spark, codec):
    body = make_csv_body(make_order(city="a\udc00b😀\ud83dc")) + "😀"
    recovered_df = recover_orders(
        make_suspect_files_df(spark, body.encode(codec, "surrogatepass")[:-1])
    )
    assert collect_sorted(recovered_df, "city") == [("a\ufffdb😀\ufffdc",)]
    assert "Python" not in get_query_plan(recovered_df)


def test_recovery_tolerates_all_corruption_in_input_tables(spark, tables):
    recovered = collect_sorted(
        files.csv_damaged_load(spark, tables), "suspect_id", "record_no", "verdict"
    )
    assert len({record[:2] for record in recovered}) == len(recovered)
