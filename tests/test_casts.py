"""Tests for casting strings. The values are synthetic, and most are intentionally malformed."""

import random
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from ordersift.functions.casts import cast_text
from tests.builders import make_df
from tests.comparison import assert_same_rows

VALID_INPUTS = {
    "int": {
        "12": 12,
        " 12\t": 12,
        "12.7": 12,
        "-3.9": -3,
        "5.": 5,
        ".5": 0,
        "-.": 0,
        "+007": 7,
    }
    | {"2147483647": 2**31 - 1, "-2147483648.9": -(2**31)},
    "double": {
        "261.96": 261.96,
        " 1.5\n": 1.5,
        "1e3": 1000.0,
        "1.0d": 1.0,
        "-.5F": -0.5,
    }
    | {"nAn": nan, "+inf": inf, "-INFINITY": -inf, "1e999": inf},
    "date": {"11/8/2016": date(2016, 11, 8), "01/2/2021": date(2021, 1, 2)}
    | {"2/29/2024": date(2024, 2, 29), "10/10/1582": date(1582, 10, 10)},
}
INVALID_INPUTS = {
    "int": ["1e3", "2147483648", "1.2.3", "1 2", "-", "3\N{NO-BREAK SPACE}"],
    "double": ["1,234.56", "$5", "20%", "(5)", ".", "1e", "infinite", "1.5dd"],
    "date": [
        "13/1/2015",
        "2/29/2023",
        "1/1/15",
        "1/1/2015 10:00",
        " 1/1/2015",
        "1/1/2015\n",
    ],
}
ALWAYS_INVALID_INPUTS = [
    None,
    "",
    " ",
    "abc",
    "2015-01-01",
    "\N{FULLWIDTH DIGIT THREE}",
]


@pytest.mark.parametrize("type_name", VALID_INPUTS)
@pytest.mark.parametrize(
    ("ansi", "date_policy"), [(True, "EXCEPTION"), (False, "LEGACY")]
)
def test_casts_are_independent_of_session_config(
    spark, set_conf, type_name, ansi, date_policy
):
    set_conf("spark.sql.ansi.enabled", ansi)
    set_conf("spark.sql.legacy.timeParserPolicy", date_policy)
    expected = VALID_INPUTS[type_name] | dict.fromkeys(
        INVALID_INPUTS[type_name] + ALWAYS_INVALID_INPUTS
    )
    input_df = make_df(spark, zip(expected), "text string")
    result = input_df.withColumn("value", cast_text(F.col("text"), type_name))
    assert_same_rows(result.collect(), expected.items())


@pytest.mark.parametrize("type_name", ["int", "double"])
def test_numeric_casts_match_spark_non_ansi_cast(spark, set_conf, type_name):
    set_conf("spark.sql.ansi.enabled", False)
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0119..+-eEdf, \t", k=rng.randint(1, 7)))
        for _ in range(20_000)
    }
    actual = cast_text(F.col("text"), type_name)
    expected = F.col("text").cast(type_name)
    input_df = make_df(spark, zip(texts), "text string")
    assert input_df.filter(expected.isNotNull()).count() > 300
    assert input_df.filter(~actual.eqNullSafe(expected)).collect() == []
