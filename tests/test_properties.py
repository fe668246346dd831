"""Property tests: random lines against a plain-Python reading of the line rules.

All generated lines are made up for the tests.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logscope.operators.parse import parse_lines
from logscope.operators.stats import log_stats

KEY = "logs/shop.2026-05-04.1200.w0.log"
LANDED = dt.datetime(2026, 5, 4, 13, 0, tzinfo=dt.timezone.utc)

PIECES = ["12:00:01.000", "23:59:59.999", "24:00:00.000", "12:60:00.000", "1:02:03.004", "12:00:01",
          "12:00:01.000Z", " ", "  ", "\t", "[t]", "[pool 1]", "[run-main-0]", "[", "]", "WARN",
          "ERROR", "INFO ", "warn", "a.B", "-", " - ", "-x", "\r", "é", "注文", "✅", "x", " ", "\x0b"]

TIME = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}")
LAYOUT = re.compile(r"([^ \t\n\x0b\f\r]+) \[([^\]]*)\] +([A-Z]+) +([^ \t\n\x0b\f\r]+) - ?(.*)", re.S)


def expected(line):
    """The standard line rules, written independently in Python."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip(" \t") == "":
        return line, "blank", None
    if "[run-main-0]" in line:
        return line, "header", None
    if not TIME.fullmatch(line.split(" ", 1)[0]):
        return line, "bad_timestamp", None
    m = LAYOUT.fullmatch(line)
    if not m:
        return line, "bad_layout", None
    return line, "event", (m.group(2), m.group(3), m.group(4), m.group(5))


lines_strategy = st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=lines_strategy)
def test_random_lines_follow_the_rules(spark, lines):
    content = "\n".join(lines) + ("\n" if lines else "")
    df = spark.createDataFrame([(KEY, LANDED, content)], "object_key string, landed_at timestamp, content string")
    got = [(r.line, r.kind, (r.thread, r.level, r.logger, r.message) if r.kind == "event" else None)
           for r in parse_lines(df).orderBy("line_no").collect()]
    assert got == [expected(line) for line in lines]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(cut=st.integers(min_value=0, max_value=40), seed=st.integers(min_value=0, max_value=10))
def test_statistics_do_not_depend_on_how_lines_are_divided(spark, cut, seed):
    lines = [f"12:00:{(i * 7 + seed) % 60:02d}.{i:03d} [t] {'WARN' if i % 3 else 'INFO'} a.B - m{i}"
             for i in range(40)]
    whole = spark.createDataFrame([(KEY, LANDED, "\n".join(lines) + "\n")],
                                  "object_key string, landed_at timestamp, content string")
    parts = spark.createDataFrame(
        [("logs/shop.2026-05-04.1200.a.log", LANDED, "\n".join(lines[:cut][::-1]) + "\n"),
         ("logs/shop.2026-05-04.1200.b.log", LANDED, "\n".join(lines[cut:]))],
        "object_key string, landed_at timestamp, content string")
    a = sorted(tuple(r) for r in log_stats(whole).collect())
    b = sorted(tuple(r) for r in log_stats(parts).collect())
    assert a == b
    assert sum(r[3] for r in a) == 40
