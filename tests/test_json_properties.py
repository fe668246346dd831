"""Notice and statistics-record validation against Python's json module.

Bodies are generated for the tests: JSON objects with fields of random types
and text with escapes and non-ASCII characters, plus truncated bodies.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logscope.sources.notices import ingest_notices
from logscope.sources.stat_topic import decode_stat_records

AT = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1

text = st.text(alphabet=st.sampled_from(list("ab/._ -\"\\\t\nüé注✅") + [" ", "\x01"]), max_size=12)
uuid_like = st.sampled_from(["123e4567-e89b-12d3-a456-426614174000", "123E4567-E89B-12D3-A456-426614174000",
                             "1-1-1-1-1", "not-a-uuid", ""])
scalar = st.one_of(st.none(), st.booleans(), st.integers(min_value=-(2 ** 70), max_value=2 ** 70),
                   st.floats(allow_nan=False, allow_infinity=False), text, uuid_like)
value = st.one_of(scalar, st.lists(scalar, max_size=2), st.dictionaries(text, scalar, max_size=2))


def maybe_truncate(body, cut):
    return body if cut is None else body[:cut]


@st.composite
def notice_bodies(draw):
    fields = {}
    if draw(st.booleans()):
        fields["appId"] = draw(st.one_of(uuid_like, value))
    if draw(st.booleans()):
        fields["key"] = draw(st.one_of(text, value))
    fields.update(draw(st.dictionaries(st.sampled_from(["x", "note"]), scalar, max_size=1)))
    body = json.dumps(fields, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 2])))
    if draw(st.integers(0, 9)) == 0:
        body = draw(st.sampled_from(["", "[1]", "null", "\"s\"", "{bad"]))
    return maybe_truncate(body, draw(st.one_of(st.none(), st.integers(0, 20))) if draw(st.integers(0, 9)) == 0 else None)


def expected_notice(body):
    try:
        parsed = json.loads(body)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(parsed, dict):
        return "bad_json", None, None
    if parsed.get("appId") is None or parsed.get("key") is None:
        return "missing_field", None, None
    app_id, key = parsed["appId"], parsed["key"]
    if not isinstance(app_id, str) or not UUID.fullmatch(app_id):
        return "Not UUID", None, None
    if not isinstance(key, str):
        return "bad_type", None, None
    return None, app_id.lower(), key


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(bodies=st.lists(notice_bodies(), min_size=1, max_size=25))
def test_notice_validation_agrees_with_python_json(spark, bodies):
    df = spark.createDataFrame([(i, AT, b) for i, b in enumerate(bodies)],
                               "notice_id long, received_at timestamp, body string")
    got = {r.notice_id: (r.error, r.app_id, r.key) for r in ingest_notices(df).collect()}
    for i, body in enumerate(bodies):
        assert got[i] == expected_notice(body), body


FIELDS = ("app", "windowstart", "windowend", "numLogs", "numErrors", "flagErrors")


@st.composite
def stat_values(draw):
    record = {}
    for name in FIELDS:
        if draw(st.integers(0, 12)) == 0:
            continue
        good = st.text(max_size=6) if name == "app" else st.integers(min_value=LONG_MIN, max_value=LONG_MAX)
        record[name] = draw(st.one_of(good, good, good, value))
    body = json.dumps(record, ensure_ascii=draw(st.booleans()))
    kind = draw(st.integers(0, 14))
    if kind == 0:
        return None
    if kind == 1:
        return body[: draw(st.integers(0, max(0, len(body) - 1)))]
    return body


def expected_record(value_text):
    if value_text is None:
        return "tombstone"
    try:
        parsed = json.loads(value_text)
    except ValueError:
        return "bad_json"
    if not isinstance(parsed, dict):
        return "bad_json"
    if any(parsed.get(f) is None for f in FIELDS):
        return "missing_field"
    if not isinstance(parsed["app"], str):
        return "bad_type"
    for f in FIELDS[1:]:
        v = parsed[f]
        if isinstance(v, bool) or not isinstance(v, int) or not LONG_MIN <= v <= LONG_MAX:
            return "bad_type"
    return None


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(stat_values(), min_size=1, max_size=25))
def test_statistics_record_decoding_agrees_with_python_json(spark, values):
    df = spark.createDataFrame([(0, i, AT, v) for i, v in enumerate(values)],
                               "topic_partition int, topic_offset long, published_at timestamp, value string")
    got = {r.topic_offset: r for r in decode_stat_records(df).collect()}
    for i, v in enumerate(values):
        assert got[i].error == expected_record(v), v
        if got[i].error is None:
            parsed = json.loads(v)
            assert tuple(getattr(got[i], f) for f in FIELDS) == tuple(parsed[f] for f in FIELDS)


def test_text_after_the_value_is_not_json(spark):
    # Made up for the test: one good body and bodies with something after the object.
    good = '{"appId": "00000000-0000-0000-0000-000000000001", "key": "logs/a.log"}'
    bodies = [good, " " + good + "\n", good + " more", good + "}", good + "]", good + good, good + "," + good, ""]
    notices = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                                    "notice_id long, received_at timestamp, body string")
    errors = [r.error for r in ingest_notices(notices).orderBy("notice_id").collect()]
    assert errors == [None, None] + ["bad_json"] * 6
