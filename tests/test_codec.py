"""The JSON codec, price text and 32-bit wrap."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickflow.functions.arithmetic import wrap_int32
from tickflow.operators import decode
from tickflow.operators.decode import with_decoded
from tickflow.plans import feed

# A made-up good message; each case below changes it.
GOOD = (
    '{"symbol":"APPL","name":"Apple","currency":"USD","stockExchange":"NASDAQ",'
    '"price":100.5,"volume":10,"last_trade_time":"2024-01-01 00:00:00"}'
)

CASES = [
    ("unchanged", GOOD, True),
    ("extra field", GOOD.replace('"volume":10', '"volume":10,"feedSeq":7'), True),
    ("whole-number price", GOOD.replace("100.5", "100"), True),
    ("keys reordered", '{"volume":10,"price":100.5,"symbol":"APPL","name":"Apple","currency":"USD",'
     '"stockExchange":"NASDAQ","last_trade_time":"2024-01-01 00:00:00"}', True),
    ("volume above 2^31", GOOD.replace('"volume":10', '"volume":20000000000'), True),
    ("volume missing", GOOD.replace(',"volume":10', ""), False),
    ("key spelt stockexchange", GOOD.replace("stockExchange", "stockexchange"), False),
    ("volume as text", GOOD.replace('"volume":10', '"volume":"ten"'), False),
    ("volume with fraction", GOOD.replace('"volume":10', '"volume":10.0'), False),
    ("price in quotes", GOOD.replace("100.5", '"100.5"'), False),
    ("symbol a number", GOOD.replace('"APPL"', "123"), False),
    ("symbol null", GOOD.replace('"APPL"', "null"), False),
    ("time with T", GOOD.replace("2024-01-01 00:00:00", "2024-01-01T00:00:00"), False),
    ("impossible date", GOOD.replace("2024-01-01", "2024-01-32"), False),
    ("february 30", GOOD.replace("2024-01-01", "2025-02-30"), False),
    ("time as a number", GOOD.replace('"2024-01-01 00:00:00"', "1704067200"), False),
    ("cut off", GOOD[:20], False),
    ("empty string", "", False),
    ("null message", None, False),
    ("not JSON", "PING", False),
    ("array", "[]", False),
    ("JSON null", "null", False),
    ("text after the object", GOOD + " trailing", False),
    ("brace after the object", GOOD + "}", False),
    ("comma after the object", GOOD + ",", False),
    ("two objects", GOOD + GOOD, False),
    ("two objects with a comma", GOOD + "," + GOOD, False),
    ("white space around", f"  {GOOD}\n", True),
]


@pytest.mark.parametrize("label,value,good", CASES, ids=[c[0] for c in CASES])
def test_decode_accepts_exactly_good_messages(spark, label, value, good):
    row = with_decoded(spark.createDataFrame([(value,)], "value string")).first()
    assert (row.reason is None) == good, (label, row.reason)
    if good:
        assert row.symbol == "APPL" and row.name == "Apple"


def test_decode_keeps_strings_as_given(spark):
    value = GOOD.replace('"Apple"', '"Apple \\u00e9 "')
    row = with_decoded(spark.createDataFrame([(value,)], "value string")).first()
    assert row.name == "Apple é "


@pytest.mark.parametrize(
    "volumes,wrapped", [([2147483647, 1], -2147483648), ([4294967301], 5), ([5, 6], 11), ([-1], -1)]
)
def test_wrap_int32(spark, volumes, wrapped):
    df = spark.createDataFrame([(v,) for v in volumes], "v bigint")
    row = df.agg(wrap_int32(F.sum(F.col("v").cast("decimal(38,0)"))).alias("w")).first()
    assert row.w == wrapped


def test_decoded_and_quarantined_split_the_messages(spark):
    tables = data_dir("sf0.01")
    good = feed.decode_tick_messages(spark, tables).select("topic", "partition", "offset")
    bad = feed.quarantine_bad_messages(spark, tables)
    assert bad.where(F.col("reason").isNull()).count() == 0
    keys = bad.select("topic", "partition", "offset")
    assert good.intersect(keys).count() == 0
    everything = feed.drop_repeated_messages(spark, tables).select("topic", "partition", "offset")
    assert good.unionByName(keys).exceptAll(everything).count() == 0
    assert everything.count() == good.count() + keys.count()


def test_plain_wire_texts_are_read_as_parsed_ones(spark, monkeypatch):
    tick = '{"symbol":"%s","name":"Zé","currency":"","stockExchange":"N","price":%s,"volume":%s,"last_trade_time":"%s"}'
    times = ("2024-02-29 23:59:59", "2023-02-29 10:00:00", "0000-01-01 00:00:00", "2024-01-01 24:00:00", "2024-01-01 10:00:60")
    plain = [tick % ("A,:b", price, 7, times[0]) for price in ("0", "112.02", "16777217", "0.1", "123456789.12345678")]
    plain += [tick % ("A", "1.5", volume, time) for volume in (0, 123456789012345678) for time in times]
    # The same texts with a space need the parser.
    texts = [(i, text) for i, text in enumerate(plain)] + [(i, text.replace("{", "{ ")) for i, text in enumerate(plain)]
    found = with_decoded(spark.createDataFrame(texts, "id int, value string")).drop("value").distinct()
    assert found.count() == len(plain)
    other = [tick % ("A", "01", 1, times[0]), tick % ("A", "1", "1.0", times[0]), tick % ("A\\", "1", 1, times[0]), plain[0] + "1"]
    assert with_decoded(spark.createDataFrame([(t,) for t in other], "value string")).where("reason IS NULL").count() == 0
    # Plain texts are not parsed.
    monkeypatch.setattr(decode, "parse_json", lambda value: F.raise_error(F.lit("parsed")).cast("variant"))
    assert with_decoded(spark.createDataFrame(texts[:5], "id int, value string")).where("reason IS NULL").count() == 5
