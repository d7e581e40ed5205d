"""Numbers in the JSON of tool calls: equal ones are written alike, and none changes its value."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from pitboss.llm.tool_calls import with_plain_numbers


def written(spark, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    plain = with_plain_numbers(F.to_json(F.struct(F.parse_json("text").alias("v"))))
    return [r.j[5:-1] for r in rows.select("k", plain.alias("j")).orderBy("k").collect()]


def test_spellings_of_a_number_become_one(spark):
    for want, spellings in {
        "100": ["100", "1E2", "1e+2", "100.0", "100.000", "10.0E1"],
        "-0.00012": ["-0.00012", "-1.2e-4", "-12E-5"],
        "0": ["0", "-0", "0.0", "-0.0", "0E5", "-0e1"],
        "10000000000000000000000000": ["1E25", "10000000000000000000000000"],
        "1E300": ["1E300", "1e300", "10E299", "1" + "0" * 300],
    }.items():
        assert written(spark, spellings) == [want] * len(spellings)


def test_values_survive(spark):
    draw = random.Random(4)
    texts = [f"{draw.choice(['', '-'])}{draw.randrange(10 ** draw.randrange(1, 17))}{draw.choice(['', '.5', '.250', '.0'])}{draw.choice(['', 'e3', 'E-7', 'E+20', 'e-30'])}" for _ in range(300)]
    got = written(spark, texts)
    assert all(float(a) == float(b) for a, b in zip(got, texts))
    by_value = {}
    for text, plain in zip(texts, got):
        assert by_value.setdefault(Decimal(text) + 0, plain) == plain


def test_strings_and_structure_stay(spark):
    value = {"a": ["1.0", 'say "2.50" \\', {"b\"1.0": None}], "c": [True, 1.5, -2], "long": "\\\"1E5 " * 50_000}
    got = written(spark, [json.dumps(value).replace("-2", "-2.0")])[0]
    assert json.loads(got) == value
    assert '"c":[true,1.5,-2]' in got and '"1.0"' in got
