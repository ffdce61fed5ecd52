"""Values just outside what the rules accept, and a model over many categories."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidemark.functions.casts import lenient_cast
from tidemark.functions.dates import parse_date
from tidemark.plans.rules import BEHAVIOUR_JUNK_PATTERN, SSN_PATTERN


def test_line_breaks_and_trailing_junk(spark, ansi):
    df = spark.createDataFrame(
        [("2023-01-05 junk",), ("2023-01-05\n",), ("2023-01-05",), ("2023-01-05 00:00:00",), ("2023-1-5T10:30:00.5+01:00",)], "d string"
    )
    day = dt.date(2023, 1, 5)
    assert [r[0] for r in df.select(parse_date("d")).collect()] == [None, None, day, day, day]
    row = spark.range(1).select(
        lenient_cast(F.lit("."), "int"), lenient_cast(F.lit("1.5d"), "double"), lenient_cast(F.lit(" 1.5 "), "double"),
        F.lit("900-12-3456\n").rlike(SSN_PATTERN), F.lit("12\n").rlike(BEHAVIOUR_JUNK_PATTERN), F.lit("12").rlike(BEHAVIOUR_JUNK_PATTERN),
    ).first()
    assert tuple(row) == (None, None, 1.5, False, False, True)
