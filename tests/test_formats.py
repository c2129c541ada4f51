"""Message parsing, stored-state decoding and encoding, with small hand-made inputs.

All messages and states below are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from burstguard.functions import wire
from burstguard.sources.tables import CLICK_MESSAGES_SCHEMA
from burstguard.streaming import sources

MESSAGES = [
    ('{"type":"click","ip":"1.1.1.1","event_time":1704067200000,"url":"http://ads.com"}', True, "1.1.1.1", 1704067200000),
    ('{"type":"click","ip":"1.1.1.1","event_time":1704067200000,"url":"u","extra":[1]}', True, "1.1.1.1", 1704067200000),
    ('{ "url": "u", "event_time": "1704067200000", "ip": "1.1.1.1", "type": "click" }', True, "1.1.1.1", 1704067200000),
    ('{"type":"click","ip":"1.1.1.1","event_time":"-12","url":"u"}', True, "1.1.1.1", -12),
    ('{"type":"click","ip":"1.1.1.1","event_time":1704067200000}', False, "1.1.1.1", 1704067200000),
    ('{"type":"click","ip":null,"event_time":1,"url":"u"}', False, None, 1),
    ('{"type":"click","ip":7,"event_time":1,"url":"u"}', False, "7", 1),
    ('{"type":"click","ip":"x","event_time":"soon","url":"u"}', False, "x", None),
    ('{"type":"click","ip":"x","event_time":1000.5,"url":"u"}', False, "x", None),
    ('{"type":"click","ip":"x","event_time":"","url":"u"}', False, "x", None),
    ('{"type":"click","ip":"x","event_time":99999999999999999999,"url":"u"}', False, "x", None),
    ("{}", False, None, None),
]
NOT_OBJECTS = ['{"type"', "", None, "[]", '"click"', "null", "not json at all", '{"a":1} trailing']


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_strict_and_lenient_parsing(spark):
    values = [m[0] for m in MESSAGES] + NOT_OBJECTS
    df = frame(spark, values).withColumn("v", wire.parsed("value")).withColumn("failure", wire.strict_failure())
    rows = {r.value: r for r in df.select("value", "failure", *wire.lenient_fields(F.col("v"))).collect()}
    for value, valid, ip, event_time in MESSAGES:
        r = rows[value]
        assert (r.failure is None) == valid, value
        assert (r.ip, r.event_time) == (ip, event_time), value
    for value in NOT_OBJECTS:
        assert rows[value].failure, value
        assert rows[value].type is None and rows[value].ip is None


def test_click_json_round_trip(spark, odd):
    from burstguard.sources.tables import read_click_log

    clicks = read_click_log(spark, odd)
    encoded = clicks.select("type", "ip", "event_time", "url", wire.encode_click().alias("message"))
    for r in encoded.collect():
        assert list(json.loads(r.message).keys()) == ["type", "ip", "event_time", "url"]
        assert json.loads(r.message) == {"type": r.type, "ip": r.ip, "event_time": r.event_time, "url": r.url}


STATES = [
    ('{"recentClicks":[3,1,2],"botDetection":{"isBot":true,"detectionTime":2}}', ([1, 2, 3], True, 2)),
    ('{"botDetection":{"isBot":false},"recentClicks":["5","-4"]}', ([-4, 5], False, None)),
    ('{"recentClicks":[],"botDetection":{"isBot":true,"detectionTime":null},"x":1}', ([], True, None)),
    ('{"recentClicks":[1,1],"botDetection":{"isBot":"yes"}}', None),
    ('{"recentClicks":[1.5],"botDetection":{"isBot":false}}', None),
    ('{"recentClicks":[1]}', None),
    ('{"recentClicks":[1],"botDetection":{"isBot":true,"detectionTime":"7"}}', None),
    ("null", None),
    ("", None),
    ('{"recentClicks":[1', None),
]


def test_only_one_whole_json_object_is_a_message(spark):
    good = '{"type":"click","ip":"1","event_time":"5","url":"u"}'
    texts = {good: True, f" \t\n{good}\r\n": True, good + good: False, good + " junk}": False, good + "}": False, f"{good},{good}": False, f"[{good}]": False, "": False, "{}": True, "7": False}
    texts |= {good + '],"end"] junk': False, good + '],"end"]': False, good + '],"x"],{}': False}
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    found = {r.value: r.ok for r in df.select("value", wire.parsed("value").isNotNull().alias("ok")).collect()}
    assert found == texts


def test_event_time_text_has_nothing_after_its_digits(spark):
    df = spark.createDataFrame([('{"event_time":"5\\n"}',), ('{"event_time":"-5"}',)], "value string")
    assert [r[0] for r in df.select(wire.integer_time(wire.parsed("value"))).collect()] == [None, -5]


def test_lenient_numbers_keep_their_digits(spark):
    texts = {'{"x":[ {"ip" : 1.50}, 2],"y":{"ip":{}},"ip":1.5}': "1.5", '{"u":"a}{\\"ip\\":2","ip":0.10, "v":"]"}': "0.10", '{"x":{"ip":1.50},"ip":1.5}': "1.5", '{"ip":1.50,"x":{"ip":1.5}}': "1.50", '{"ip":1.50}': "1.50", '{"ip":1e3}': "1e3", '{"ip":7}': "7", '{"ip":"a\\tb"}': "a\tb", '{"ip":null}': None}
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    assert {r.value: r.ip for r in df.select("value", wire.lenient_click()["ip"].alias("ip")).collect()} == texts


def test_messages_are_parsed_in_generated_code(spark):
    """Functions over lists run row by row in Spark's interpreter, several times slower."""
    messages = spark.createDataFrame([], CLICK_MESSAGES_SCHEMA)
    plan = sources.strict_click_stream(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction" not in plan


def test_compact_clicks_skip_the_json_parser_and_others_do_not(spark):
    """Messages made up for the test: the first two are compact, the others only look like it."""
    click = '{"type":"click","ip":"10.0.0.1","event_time":1748822400289,"url":"https://a.example/?q={1,2}"}'
    texts = [
        click, '{"type":"","ip":":,","event_time":0,"url":","}',
        click + "}", click + "\n", " " + click, click.replace("click", r"cl\u0069ck"), click.replace("click", "cl\tick"), click.replace("click", "clíck"),
        click.replace("1748822400289", "01"), click.replace("1748822400289", "9" * 19), click.replace("1748822400289", '"17"'),
        click.replace('"url"', '"ip"'), click.replace("}", ',"url":"again"}'), click.replace('"10.0.0.1"', "10"), None,
    ]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, value string")
    assert [r.n for r in rows.where(wire.compact_parts(F.col("value")).isNotNull()).collect()] == [0, 1]

    parsed = rows.withColumn("v", wire.parsed())
    want = {r.n: tuple(r)[1:] for r in parsed.select("n", wire.strict_failure(), *[wire.field_text(F.col("v"), c) for c in wire.TEXT_FIELDS], wire.integer_time(F.col("v"))).collect()}
    found = {r.n: tuple(r)[1:] for r in wire.with_checked_click(rows).select("n", "click.failure", "click.type", "click.ip", "click.url", "click.event_time").collect()}
    assert {n for n, row in want.items() if row[0] is None} >= {0, 1, 3, 4, 5, 7, 10}
    assert all(found[n][0] == row[0] and (row[0] is not None or found[n] == row) for n, row in want.items())
    lenient = rows.select("n", wire.lenient_click().alias("click")).collect()
    assert sorted(map(str, wire.with_lenient_click(rows).select("n", "click").collect())) == sorted(map(str, lenient))
