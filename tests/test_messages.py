from datetime import datetime, timezone

from pyspark.sql import functions as F

from riskstream.functions.json import is_json_object
from riskstream.functions.time import parse_iso_timestamp, utc_date
from riskstream.operators import messages as msg


def _parse(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, json_str string")
    return {r["id"]: r for r in msg.parse_transactions(df, keep=["id"]).collect()}


def test_malformed_messages_give_null_rows(spark):
    texts = ['{"test":"hello","ts":1700000000.5}', "not json", '{"transaction_id":"a"', "{}", "null",
             "[1,2,3]", "", None, '[{"transaction_id":"x"}]']
    rows = _parse(spark, texts)
    for r in rows.values():
        assert all(r[c] is None for c in msg.TRANSACTION_COLUMNS), r


def test_field_type_rules(spark):
    rows = _parse(spark, [
        '{"transaction_id":"t","Amount":5,"amount":"12.5","user_id":7,"is_high_risk_country":"true","labels":[]}',
        '{"transaction_id":"u","amount":12,"is_high_risk_country":false,"merchant":"a, \\"b\\"\\n c"}',
        '{"transaction_id":"v","amount":NaN}',
        '{"transaction_id":"w","amount":"NaN","user_id":null,"extra":1}',
    ])
    assert rows[0]["amount"] is None and rows[0]["user_id"] == "7"
    assert rows[0]["is_high_risk_country"] is None and rows[0]["labels"] == "[]"
    assert rows[1]["amount"] == 12.0 and rows[1]["is_high_risk_country"] is False
    assert rows[1]["merchant"] == 'a, "b"\n c'
    assert rows[2]["amount"] != rows[2]["amount"]
    assert rows[3]["amount"] != rows[3]["amount"] and rows[3]["user_id"] is None


def test_event_time_forms(spark):
    cases = {
        "2025-01-02T03:04:05.123456Z": datetime(2025, 1, 2, 3, 4, 5, 123456, tzinfo=timezone.utc),
        "2025-01-02T05:04:05+02:00": datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc),
        "2025-03-22T15:25:22.171+02:00": datetime(2025, 3, 22, 13, 25, 22, 171000, tzinfo=timezone.utc),
        "2025-01-02T03:04:05Z": datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc),
        "2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc),
        "2025-01-02": datetime(2025, 1, 2, tzinfo=timezone.utc),
        "2025-01-02T03:04": datetime(2025, 1, 2, 3, 4, tzinfo=timezone.utc),
        "nope": None, "yesterday": None, "": None, "03/18/2025 10:00": None,
        "2025-02-30": None, "2025": None, "2025-03": None, " 2025-01-02": None,
        "2025-01-02T03:04:05.1234567Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["us"] for r in df.select("t", F.unix_micros(parse_iso_timestamp("t")).alias("us")).collect()}
    for text, expected in cases.items():
        want = None if expected is None else int(expected.timestamp() * 1_000_000)
        assert got[text] == want, text


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-01-02 23:30:00",)], "t string")
        r = df.select(F.unix_micros(parse_iso_timestamp("t")).alias("us"),
                      utc_date(parse_iso_timestamp("t")).alias("d")).first()
        assert r["us"] == int(datetime(2025, 1, 2, 23, 30, tzinfo=timezone.utc).timestamp() * 1_000_000)
        assert str(r["d"]) == "2025-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_object_detection(spark):
    cases = {'{"a":1}': True, "{}": True, '{"amount":NaN}': True, "[1]": False, "null": False,
             "": False, "x": False, '{"a":': False, '"s"': False, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["o"] for r in df.select("v", is_json_object("v").alias("o")).collect()}
    assert got == cases


def test_decode_keeps_text_exactly(spark):
    df = spark.createDataFrame([(1, bytearray(b"")), (2, None), (3, bytearray(" {\"a\":\"é\"} ".encode()))],
                               "record_id long, value binary")
    got = {r["record_id"]: r["json_str"] for r in msg.decode(df, keep=["record_id"]).collect()}
    assert got == {1: "", 2: None, 3: ' {"a":"é"} '}


def test_quarantine_split(spark):
    df = spark.createDataFrame([(1, 0, 10, bytearray(b'{"transaction_id":"a"}')), (2, 0, 11, None),
                                (3, 0, 12, bytearray(b"[1]")), (4, 0, 13, bytearray(b"{}")),
                                (5, 0, 14, bytearray(b""))],
                               "record_id long, kafka_partition int, kafka_offset long, value binary")
    good, bad = msg.split_quarantine(df)
    assert sorted(r["record_id"] for r in good.collect()) == [1, 4]
    reasons = {r["record_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "null_value", 3: "not_json_object", 5: "not_json_object"}


def test_transaction_message_round_trip(spark, sf_small):
    from riskstream.plans.history_jobs import stored
    rows = stored(spark, sf_small)
    messages = msg.encode_transactions(rows, keep=["transaction_id", "score", "ts"]).withColumnRenamed(
        "transaction_id", "orig_id").withColumnRenamed("ts", "orig_ts").withColumnRenamed("value", "json_str")
    back = msg.with_event_time(msg.parse_transactions(messages, keep=["orig_id", "score", "orig_ts"]))
    bad = back.where(~F.col("orig_id").eqNullSafe(F.col("transaction_id"))
                     | ~F.col("orig_ts").eqNullSafe(F.col("ts")))
    assert bad.count() == 0


def test_only_one_whole_object_counts(spark):
    rows = _parse(spark, ['{"user_id":"u"}\n ', '{"user_id":"u"}{"b":2}', '{"user_id":"u"} x}', '{"user_id":"u"},{"b":2}',
                          ' {"user_id":"u", "labels":[1,{"a":2}]} ', '{"user_id":"u"}]', '{"user_id":"u"},{}', "{'user_id':'u'}"])
    assert [rows[i]["user_id"] for i in range(8)] == ["u", None, None, None, "u", None, None, None]
    assert rows[4]["labels"] == '[1,{"a":2}]'


def test_quoted_infinity_is_no_number(spark):
    rows = _parse(spark, ['{"amount":"Infinity"}', '{"amount" : "-INF"}', '{"amount":Infinity}', '{"amount":1e3,"merchant":"\\"amount\\":\\""}'])
    assert [rows[i]["amount"] for i in range(4)] == [None, None, float("inf"), 1000.0]
