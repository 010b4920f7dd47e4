"""Test column expressions against pure Python implementations on arbitrary text and dates."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from kithdex.functions import dates, fields

BATCH_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def batches(element_strategy: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(element_strategy, min_size=80, max_size=120)


def evaluate(spark, expression, values: list, data_type: str = "STRING") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def plain_integer(text: str) -> int | None:
    if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63:
        return int(text)
    return None


def plain_date(text: str) -> date | None:
    try:
        month, day, year = map(plain_integer, text.split("/")[:3])
        return date(year, month, day)
    except (TypeError, ValueError, OverflowError):
        return None


numerals = st.one_of(
    st.text("019+- .\t", max_size=4),
    st.from_regex(r" ?\+?0{0,2}[0-3]?[0-9] ?", fullmatch=True),
    st.integers(9990, 10_010).map(str),
    st.integers(2**63 - 3, 2**63 + 3).flatmap(
        lambda n: st.sampled_from([f"{n}", f"-{n}"])
    ),
)


@BATCH_SETTINGS
@given(batches(st.text(",|a  ", max_size=5)), st.sampled_from(",|"))
def test_fields(spark, texts, sep):
    expected = [
        [] if set(text) == {sep} else text.rstrip(sep).split(sep) for text in texts
    ]
    assert evaluate(spark, lambda text: fields.fields(text, sep), texts) == expected


@BATCH_SETTINGS
@given(batches(numerals))
def test_integers(spark, texts):
    assert evaluate(spark, fields.integer, texts) == list(map(plain_integer, texts))


@BATCH_SETTINGS
@given(batches(st.lists(numerals, min_size=2, max_size=4).map("/".join)))
def test_birth_dates_and_years(spark, texts):
    texts = [*texts, "2/29/1900", "2/29/2000", "+012/ 031/9999/"]
    assert evaluate(spark, dates.birth_date, texts) == list(map(plain_date, texts))
    years = [plain_integer([*text.split("/"), ""][2]) for text in texts]
    assert evaluate(spark, dates.birth_year, texts) == years


@pytest.mark.parametrize(
    ("born", "as_of", "age"),
    [
        ("1992-02-29", "2021-02-28", 28),
        ("1992-02-29", "2021-03-01", 29),
        ("1992-02-29", "2020-02-29", 28),
        ("1995-12-31", "2020-12-31", 25),
        ("1996-01-01", "2020-12-31", 24),
        ("2021-06-01", "2020-12-31", 0),
        ("2022-06-01", "2020-12-31", -1),
        ("0096-01-02", "2020-12-31", 1924),
    ],
)
def test_age(spark, born, as_of, age):
    as_of_date = date.fromisoformat(as_of)
    birth_dates = [date.fromisoformat(born), None]
    assert evaluate(
        spark, lambda dob: dates.age(dob, as_of_date), birth_dates, "DATE"
    ) == [age, None]
