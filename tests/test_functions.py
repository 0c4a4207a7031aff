"""Edge cases of the column functions, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regloom.functions import coerce, dates, text


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_col(spark, ["“a”\t«b»", "l'eau", "“”", None, "",
                          "  x  \n y  ", "Ley `80´"], text.clean_text)
    assert got == ["a b", "leau", "", None, "", "x y", "Ley 80"]


def test_sentence_case(spark):
    got = one_col(spark, ["POR la AGENCIA", "¿QUÉ", "", "a", "ßIGMA", "école MAISON"],
                  text.sentence_case)
    # The sharp s has no single-character upper case, so it stays.
    assert got == ["Por la agencia", "¿qué", "", "A", "ßigma", "École maison"]


def test_white_space_is_the_set_that_python_strips(spark):
    marks = [chr(c) for c in range(1, 0x3100) if not 0xD800 <= c < 0xE000]
    assert one_col(spark, [f"{m}a{m}" for m in marks], text.strip_ws) == [f"{m}a{m}".strip() for m in marks]
    assert one_col(spark, [f"a{m}b" for m in marks], text.single_spaced) == [" ".join(f"a{m}b".split()) for m in marks]
    assert one_col(spark, ["a b", " a  b ", "a \t\u2003b\u00a0", None], text.single_spaced) == ["a b", " a b ", "a b ", None]


def test_sentence_case_lowers_each_letter_by_itself(spark):
    assert one_col(spark, ["aİB", "ΟΔΟΣ", None], text.sentence_case) == ["Aib", "Οδοσ", None]


def test_absolute_link(spark):
    df = spark.createDataFrame([("/a",), ("a.pdf",), ("HTTP://x",), ("http://y",), ("https://z",)], "h string")
    got = [r[0] for r in df.select(text.absolute_link(F.col("h"), F.lit("https://o.example"))).collect()]
    assert got == ["https://o.example/a", "https://o.example" + "a.pdf", "https://o.exampleHTTP://x",
                   "http://y", "https://z"]


def test_classify_rtype(spark):
    got = one_col(spark, ["RESOLUCIÓN 1", "Decreto que deroga la resolucion 2", "Circular 3",
                          "decreto 4", "resoluciones varias"], text.classify_rtype)
    assert got == [15, 15, 14, 14, 15]


@pytest.mark.parametrize("attr,span,cell,expected", [
    (None, "9/7/2022", None, "2022-07-09"),
    (None, "07/2022", None, "07/2022"),
    (None, "TBD", None, ""),
    (None, None, "9/7/2022", "9/7/2022"),
    ("2022-07-29T00:00:00-05:00", "29/07/2022", None, "2022-07-29"),
    ("", "29/07/2022", None, ""),
    (None, "31/02/2022", None, "2022-02-31"),
    (None, "25.05.2025", None, "25.05.2025"),
    (None, None, None, None),
    (None, "1/2/3/4", None, "1/2/3/4"),
])
def test_normalise_date_text(spark, attr, span, cell, expected):
    df = spark.createDataFrame([(attr, span, cell)], "a string, s string, c string")
    got = df.select(dates.normalise_date_text(F.col("a"), F.col("s"), F.col("c"))).first()[0]
    assert got == expected


def test_coerce_date(spark):
    values = ["2022-7-9", "2022-07-29 1:2:3", "2022-02-30", "2022", "2022-07-29T00:00:00", "0000-01-01",
              " 2022-07-29 ", "2022-07-29\t\t10:11:12", "07/2022", "2022-07-29 24:00:00", None, "2024-02-29"]
    got = one_col(spark, values, dates.coerce_date)
    assert got == [dt.datetime(2022, 7, 9), dt.datetime(2022, 7, 29, 1, 2, 3), None, None, None, None,
                   dt.datetime(2022, 7, 29), dt.datetime(2022, 7, 29, 10, 11, 12), None, None, None,
                   dt.datetime(2024, 2, 29)]


def test_lenient_timestamp(spark):
    values = ["2025-05-08", "2025-05-08 10:00:00", "  2025-05-08 junk", "2025-05-08T00:00:00",
              "2025-02-31", "TBD", "", None, "2025-05-08 10:00:00 more"]
    got = one_col(spark, values, dates.lenient_timestamp)
    assert got == [dt.datetime(2025, 5, 8), dt.datetime(2025, 5, 8, 10), dt.datetime(2025, 5, 8), None, None,
                   None, None, None, dt.datetime(2025, 5, 8)]


def test_wall_clock_and_offset(spark):
    values = ["2022-07-29T00:00:00-05:00", "2022-07-29T10:20:30", "2022-07-29T10:20:30Z", "", "29/07/2022",
              "2022-02-30T00:00:00+01:00"]
    assert one_col(spark, values, dates.wall_clock) == [dt.datetime(2022, 7, 29), dt.datetime(2022, 7, 29, 10, 20, 30),
                                                        dt.datetime(2022, 7, 29, 10, 20, 30), None, None, None]
    assert one_col(spark, values, dates.utc_offset) == ["-05:00", None, "Z", None, None, "+01:00"]


def test_coerce_integer(spark):
    values = ["+7", "1_000", "15.0", "1e3", "", " 42 ", "-3", "1__0", "9223372036854775808", "007", None]
    assert one_col(spark, values, coerce.coerce_integer) == [7, 1000, None, None, None, 42, -3, None, None, 7, None]


def test_coerce_boolean(spark):
    values = ["YES", "1", "n", "0", "t", "sí", "", " True ", "no", None, "y es"]
    assert one_col(spark, values, coerce.coerce_boolean) == [True, True, False, False, None, None, None, True,
                                                             False, None, None]


def test_coerce_url(spark):
    values = ["http://a.co", "https://a.co/resolución.pdf", "https://a.co/a%20b", "http://localhost/x",
              "http://a.b", "ftp://a.co", "HTTP://a.co", " https://a.co/x ", "https://a.co/a b"]
    got = one_col(spark, values, coerce.coerce_url)
    assert got == ["http://a.co", "https://a.co/resolución.pdf", None, None, None, None, None,
                   "https://a.co/x", None]


def test_matches_at_start(spark):
    df = spark.createDataFrame([("abc",), ("cab",), (None,), ("",), ("x" * 65,), ("x" * 66,),
                                ("RESOLUCIÓN 5",), ("resolución 5",), ("a\n",)], "v string")
    ab = [r[0] for r in df.select(coerce.matches_at_start(F.col("v"), "ab")).collect()]
    assert ab == [True, False, True, False, False, False, False, False, False]
    length = [r[0] for r in df.select(coerce.matches_at_start(F.col("v"), "^.{1,65}$")).collect()]
    assert length == [True, True, True, False, True, False, True, True, True]
    folded = [r[0] for r in df.select(
        coerce.matches_at_start(F.col("v"), "(?i)^(resoluci[oó]n|decreto)")).collect()]
    assert folded[6:8] == [True, True]


def test_python_patterns_match_as_in_python(spark):
    import re

    from regloom.functions.coerce import matches_at_start
    texts = ["ab", "ab\n", "aa", "a_b", "\\Z", "x", "2024"]
    for pattern in (r"ab\Z", r"(?P<n>a)(?P=n)", r"(?P<first_part>a)_b", r"\\Z", r"\d{4}$", r"a|b", r"(?i)AB", r"[^a]"):
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        found = {r.t: r.m for r in rows.select("t", matches_at_start(F.col("t"), pattern).alias("m")).collect()}
        assert found == {t: re.match(pattern, t) is not None for t in texts}, pattern


def test_case_and_line_break_edges(spark):
    from regloom.functions import dates, text
    row = spark.createDataFrame([("aİΣ", "2024-01-02T03:04:05\n")], "s string, d string").select(
        text.sentence_case(F.col("s")).alias("s"), dates.wall_clock(F.col("d")).alias("d")).first()
    assert row.s == "Aiσ" and row.d is None


def test_feed_jobs_read_only_what_they_need(spark, sf001):
    from regloom.plans import feed
    for job in (feed.absolute_link, feed.late_feed_rows, feed.extraction_tallies):
        assert "summary_raw:string" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
