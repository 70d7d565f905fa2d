from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunlake.functions.casts import as_amount, as_date, as_int
from dunlake.functions.measures import content_hash, percentage, risk_level
from dunlake.operators.frames import create_local_df

VALID_AMOUNTS = {
    "12.5": "12.50",
    "+.5": "0.50",
    "7.": "7.00",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "\t3\n": "3.00",
    "1.5e2": "150.00",
    "0e50": "0.00",
    "1e-999999999": "0.00",
    "0" * 50 + "1": "1.00",
    "9" * 16 + ".994": "9" * 16 + ".99",
}
INVALID_AMOUNTS = [
    "12,50",
    "1 2",
    "12 €",
    "abc",
    "NaN",
    "Infinity",
    "١٢",
    "1d",
    ".",
    "e5",
    "1e",
    "1e999999999",
    "\x001",
]
INVALID_AMOUNTS += ["9" * 17, "9" * 16 + ".995", None]
VALID_INTEGERS = {
    "12": 12,
    "12.7": 12,
    "-12.7": -12,
    "-.5": 0,
    "+5.": 5,
    " 7\t": 7,
    "-2147483648.9": -(2**31),
    "0" * 30: 0,
}
INVALID_INTEGERS = ["abc", "12 j", "1e2", "2147483648", "9" * 11, "-", ".", "١٢", None]
VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    "31/01/2025": date(2025, 1, 31),
    "0001-01-01": date(1, 1, 1),
}
INVALID_DATES = [
    "2025-02-30",
    "0000-01-01",
    "01/01/0000",
    "2025-1-5",
    "2025",
    "2025-01-05\n",
    "2025-01-05 10:00",
    None,
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def typed(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def apply_cast(cast, texts):
        df = create_local_df(
            spark, [(text,) for text in texts], "text string"
        ).repartition(2)
        return dict(df.select("text", cast("text")).collect())

    return apply_cast


def test_amounts(typed):
    expected = {
        text: Decimal(amount) for text, amount in VALID_AMOUNTS.items()
    } | dict.fromkeys(INVALID_AMOUNTS)
    assert typed(as_amount, expected) == expected


def test_integers(typed):
    expected = VALID_INTEGERS | dict.fromkeys(INVALID_INTEGERS)
    assert typed(as_int, expected) == expected


def test_dates(typed):
    expected = VALID_DATES | dict.fromkeys(INVALID_DATES)
    assert typed(as_date, expected) == expected


@pytest.mark.parametrize("total", ["decimal(28,2)", "decimal(38,2)"])
def test_percentage_uses_six_decimal_intermediate_and_guards_denominator(spark, total):
    cases = [
        ("1", "3", "33.33"),
        ("49999.95", "1000000000", "0.01"),
        ("-1", "800", "-0.13"),
        ("5", "0", "0"),
    ]
    cases += [("5", "-1", "0"), ("5", None, "0")]
    rows = [[value and Decimal(value) for value in case] for case in cases]
    rates = create_local_df(
        spark, rows, f"part {total}, whole {total}, expected {total}"
    )
    rates = rates.withColumn("rate", percentage("part", "whole"))
    assert dict(rates.dtypes)["rate"] == "decimal(35,2)"
    assert rates.filter("NOT rate <=> expected").isEmpty()


def test_risk_thresholds_are_exclusive(spark):
    expected = {
        -1: "SAIN",
        30: "SAIN",
        31: "FAIBLE",
        90: "FAIBLE",
        91: "MOYEN",
        181: "ELEVE",
        360: "ELEVE",
    }
    expected[361] = "CRITIQUE"
    df = create_local_df(spark, [(value,) for value in expected], "days int")
    assert dict(df.select("days", risk_level(F.col("days"))).collect()) == expected


def test_content_hash_sorts_columns_by_name_and_skips_nulls(spark):
    df = spark.sql("SELECT 5D AS c, 'x' AS a, NULL AS b").select(
        content_hash(["c", "a", "b"]), F.md5(F.lit("x||5.0")), content_hash([])
    )
    actual, expected, no_columns_hash = df.first()
    assert (actual, no_columns_hash) == (expected, "no_data")
