"""The export time parser against a plain-Python reading of the same text."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.functions.timeparse import parse_export_time


def python_parse(text):
    """Wall-clock time of exact export text, else None."""
    if text is None or len(text) != 22:
        return None
    mm, dd, yyyy, hh, mi, ss, ampm = text[0:2], text[3:5], text[6:10], text[11:13], text[14:16], text[17:19], text[20:22]
    seps = (text[2], text[5], text[10], text[13], text[16], text[19])
    if seps != ("/", "/", " ", ":", ":", " ") or ampm not in ("AM", "PM"):
        return None
    fields = (mm, dd, yyyy, hh, mi, ss)
    if not all(f.isascii() and f.isdigit() for f in fields):
        return None
    h = int(hh)
    if not 1 <= h <= 12:
        return None
    try:
        return datetime.datetime(int(yyyy), int(mm), int(dd), h % 12 + (12 if ampm == "PM" else 0), int(mi), int(ss))
    except ValueError:
        return None


field = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
year = st.integers(min_value=0, max_value=9999).map(lambda v: f"{v:04d}")
ampm = st.sampled_from(["AM", "PM", "am", "XM"])
well_formed = st.builds(lambda m, d, y, h, mi, s, a: f"{m}/{d}/{y} {h}:{mi}:{s} {a}",
                        field, field, year, field, field, field, ampm)
texts = st.one_of(well_formed, st.text(max_size=24), st.none(),
                  well_formed.map(lambda t: " " + t[1:]), well_formed.map(lambda t: t.replace("/", "-", 1)),
                  well_formed.map(lambda t: t + "\n"))


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_python(spark, values):
    # Generated text, well formed or not; none of it is real data.
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_export_time("s")).collect()]
    assert got == [python_parse(v) for v in values]
