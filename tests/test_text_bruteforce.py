"""The chart text parsers against a plain-Python statement of the same rules, on random text.

The random labels and tooltips below are made up for the test; many are
deliberately malformed.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.functions.text import parse_date_label, parse_tooltip

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Unicode white space: tab to carriage return, space, next line, no-break space, the
# U+2000-U+200A spaces, line and paragraph separators, narrow and medium spaces, ideographic space.
WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")
WS_CLASS = "[" + re.escape(WS) + "]"
LABEL = re.compile(rf"^{WS_CLASS}*([A-Za-z]{{3}}){WS_CLASS}+([0-9]{{1,2}}){WS_CLASS}+([0-9]{{4}}){WS_CLASS}*$")
NUM = r"[+-]?[0-9][0-9,]*(?:\.[0-9]+)?"
TIP = re.compile(rf"Open:{WS_CLASS}*({NUM}).*?High:{WS_CLASS}*({NUM}).*?Low:{WS_CLASS}*({NUM})"
                 rf".*?Close:{WS_CLASS}*({NUM})", re.DOTALL)


def expected_date(label):
    m = LABEL.match(label) if label is not None else None
    if not m or m.group(1).lower() not in MONTHS:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
    except ValueError:
        return None


def expected_tooltip(text):
    m = TIP.search(text) if text is not None else None
    if not m:
        return (None, None, None, None)
    return tuple(float(g.replace("+", "").replace(",", "")) for g in m.groups())


spaces = st.text(alphabet=" \n\t\xa0\u2003\u3000", min_size=0, max_size=2)
month = st.sampled_from(["Jan", "jun", "SEP", "Feb", "Xyz", "January", "Ma", "dec"])
day = st.sampled_from(["1", "05", "29", "30", "31", "0", "123", ""])
year = st.sampled_from(["2024", "2023", "0999", "24", "20245"])
labels = st.builds(lambda a, m, b, d, c, y, e: a + m + b + d + c + y + e,
                   spaces, month, spaces, day, spaces, year, spaces)


@SETTINGS
@given(st.lists(st.one_of(labels, st.none(), st.text(max_size=12)), min_size=1, max_size=40))
def test_date_labels_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_date_label(F.col("t")).alias("d")).collect()}
    assert got == {i: expected_date(t) for i, t in enumerate(texts)}


number = st.sampled_from(["1", "+2,060", "-3", "75.170", ".5", "1e3", "2,050.5", "12.", "N/A", "+-1", "007"])
label_word = st.sampled_from(["Open:", "High:", "Low:", "Close:", "open:", "Vol:"])
filler = st.sampled_from(["", " ", "\n", " (+0.2%) ", "x", "\xa0"])
pieces = st.lists(st.tuples(label_word, filler, number, filler), min_size=0, max_size=6)
tooltips = pieces.map(lambda ps: "".join(a + b + c + d for a, b, c, d in ps))
ordered = st.tuples(number, number, number, number, filler).map(
    lambda t: f"Open: {t[0]}{t[4]}High: {t[1]}\nLow:{t[2]} Close: {t[3]}")


@SETTINGS
@given(st.lists(st.one_of(tooltips, ordered, st.none()), min_size=1, max_size=40))
def test_tooltips_match_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = parse_tooltip(F.col("t"))
    got = {r.i: (r.o, r.h, r.l, r.c) for r in df.select(
        "i", parsed["open"].alias("o"), parsed["high"].alias("h"), parsed["low"].alias("l"),
        parsed["close"].alias("c")).collect()}
    assert got == {i: expected_tooltip(t) for i, t in enumerate(texts)}
