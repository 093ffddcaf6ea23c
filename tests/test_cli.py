"""CLI tests that run in the shared test Spark session. All orders are synthetic."""

import pytest

from ordersift import cli
from tests.builders import (
    REJECTED_OVERRIDES,
    add_to_table,
    make_csv_body,
    entry,
    timestamp_at_hour,
    make_order,
    payload,
    write_files,
)
from tests.comparison import collect_sorted

BODY = make_csv_body(
    make_order(),
    make_order(sales="7", profit="1"),
    make_order(sales="50", **REJECTED_OVERRIDES),
)


@pytest.fixture
def run(spark, tmp_path, awkward_tables, capsys):
    """Return a function that runs a command, expanding '~' to tmp_path, and returns its stdout."""
    write_files(tmp_path / "in", {"lake/bronce/retail/x.csv": BODY})

    def run_command(line: str) -> str:
        argv = (
            line.replace("~", str(tmp_path)).replace("TABLES", awkward_tables).split()
        )
        args = cli.build_parser().parse_args(argv)
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_landing_to_gold(spark, run, tmp_path):
    run("watch --landing ~/in --root ~/lake --checkpoint ~/checkpoint")
    run("consolidate --root ~/lake --output-path ~/silver")
    run("gold --input-path ~/silver --output-path ~/gold")
    monthly_df = spark.read.parquet(f"{tmp_path}/gold/monthly_sales")
    assert collect_sorted(monthly_df, "order_month", "n_lines", "sales") == [
        ("2022-03", 2, 107.5)
    ]


@pytest.mark.parametrize(
    "line",
    [
        "validate --input-path ~/in --reject-path ~/reject --retries 0",
        "stream-records --tables TABLES --reject-path ~/reject --checkpoint ~/checkpoint",
        "queue-requests --tables TABLES --reject-path ~/reject --checkpoint ~/checkpoint",
        "track-quality --tables TABLES --checkpoint ~/checkpoint",
        "scatter --input-path ~/in --target profit --variables sales --grid 4",
        "query --name route_notices --tables TABLES",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_non_empty_dataset(spark, run, tmp_path, line):
    run(f"{line} --output-path ~/out")
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("trial-run --input-path ~/in --output-path ~/s --reject-path ~/r", "North"),
        ("explore --input-path ~/in --output-path ~/out", "52.5"),
        ("categories --input-path ~/in --columns region", "least"),
        ("correlate --input-path ~/in --threshold 0.5", "-0.84"),
        ("sync --landing ~/in --root ~/lake", "1 loaded"),
        ("load-notices --tables TABLES --root ~/lake", "bad_header"),
        ("load-uploads --tables TABLES --root ~/lake", " loaded"),
        ("backfill --tables TABLES --root ~/lake --prefix nothing/", "Nothing to load"),
    ],
    ids=lambda text: text.split()[0],
)
def test_command_prints_expected_output(run, line, shown):
    assert shown in run(line)


def test_pipeline_from_notices_through_queue_to_problem_report(run, tmp_path):
    keys = [
        "bronce/retail/x.csv",
        "bronce/retail/narrow.csv",
        "bronce/retail/absent.csv",
    ]
    add_to_table(
        tmp_path,
        "arrival_notices",
        [(1, timestamp_at_hour(0), payload(*map(entry, keys)))],
    )
    write_files(tmp_path / "in/lake", {keys[1]: "a,b"})
    run(
        "queue-requests --tables ~ --output-path ~/queue --reject-path ~/aside --checkpoint ~/c"
    )
    output = run("load-requests --queue ~/queue --landing ~/in --root ~/lake")
    assert output == "1 bad_header, 1 loaded, 1 missing\n"
    assert "narrow.csv" in run("problems --root ~/lake")


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in help_text
        for name, query in cli.discover_queries().items()
    )
    assert "None" not in help_text
