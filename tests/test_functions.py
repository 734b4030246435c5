import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faretap.functions import is_customer, parse_service_day, parse_tap_time, standardize_body_number

BODY_CASES = [
    ("KLG4590", "KLG-4590"),
    ("KLG-4590", "KLG-4590"),
    ("LGS4315-", "LGS-4315"),
    ("KLG5036_B", "KLG-5036"),
    ("BRT53_A", "BRT-053"),
    (" brt 7 ", "BRT-007"),
    ("\tab 5\n", "AB-005"),
    ("AB12-34", "AB-1234"),
    ("AB12 34", "AB-012"),
    ("A-B 5", "AB-005"),
    ("AB CD 5", "CD-005"),
    ("12AB3", "AB-003"),
    ("AB0007", "AB-0007"),
    ("1234", "1234"),
    ("n/a-x ", "N/A-X"),
    ("  ", ""),
    (None, None),
    ("abc53_A", "ABC-053"),
    ("BIS4396", "BIS-4396"),
]


def python_rule(v):
    """Plain-Python statement of the body-number rule, used as a brute force."""
    if v is None:
        return None
    s = v.upper().strip()
    cleaned = re.sub(r"[^A-Z0-9\s]", "", s)
    m = re.search(r"([A-Z]+)\s*([0-9]+)", cleaned)
    if m:
        return f"{m.group(1)}-{m.group(2).zfill(3)}"
    return s


def test_body_number_evaluates_each_step_at_most_twice(spark):
    df = spark.createDataFrame([("KLG 45",)], "v string").select(standardize_body_number("v").alias("s"))
    assert df._jdf.queryExecution().analyzed().toString().lower().count("upper(") in (1, 2)


def test_body_number_vectors(spark):
    df = spark.createDataFrame([(a,) for a, _ in BODY_CASES], "v string")
    got = [r[0] for r in df.select(standardize_body_number("v")).collect()]
    assert got == [b for _, b in BODY_CASES]


_alphabet = st.sampled_from(list("ABKLGabz019 -_/\t") + [" ", " "])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=_alphabet, max_size=12), min_size=1, max_size=20))
def test_body_number_matches_python_rule_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    std = df.select(standardize_body_number("v").alias("s"))
    got = [r[0] for r in std.collect()]
    assert got == [python_rule(v) for v in values]
    again = [r[0] for r in std.select(standardize_body_number("s")).collect()]
    assert again == got


def test_tap_time_parsing(spark):
    cases = [
        ("2026-05-01 07:41:37", dt.datetime(2026, 5, 1, 7, 41, 37)),
        ("2026-05-01 07:41:37.5", dt.datetime(2026, 5, 1, 7, 41, 37, 500000)),
        ("2026-05-01 07:41:37.123456", dt.datetime(2026, 5, 1, 7, 41, 37, 123456)),
        ("2026-05-01 07:41:37.1234567", None),
        (" 2026-05-01 07:41:37", None),
        ("2026-05-01 07:41:37\n", None),
        ("2026-02-29 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2026-05-01 24:00:00", None),
        ("31/05/2026 07:15", None),
        ("not-a-time", None),
        ("NULL", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_tap_time("v")).collect()]
    assert got == [b for _, b in cases]
    assert dict(df.select(parse_tap_time("v")).dtypes)[df.select(parse_tap_time("v")).columns[0]] == "timestamp_ntz"


def test_customer_flag(spark):
    df = spark.createDataFrame([("S",), ("s",), (" S",), ("F",), ("P",), (None,)], "v string")
    assert [r[0] for r in df.select(is_customer("v")).collect()] == [True, True, False, False, False, False]


def test_service_day_parses_and_fails_on_bad_text(spark):
    good = spark.createDataFrame([("5/1/2026",), ("05/01/2026",), ("12/31/2026",), (None,)], "v string")
    assert [r[0] for r in good.select(parse_service_day("v")).collect()] == [
        dt.date(2026, 5, 1), dt.date(2026, 5, 1), dt.date(2026, 12, 31), None,
    ]
    for bad in ["2/30/2026", "2026-05-01", "5/1/26"]:
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception, match="unparseable assignment date"):
            df.select(parse_service_day("v")).collect()
