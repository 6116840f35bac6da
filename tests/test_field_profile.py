"""Fields and value types of messages, odd numbers and repeated names included. All texts are made up."""

from __future__ import annotations

from tickflow.operators.decode import with_object_fields

LONG = "9" * 45
TEXTS = {
    '{"a":1,"a":"x","b":null,"c":100.0,"d":1e2,"e":-5}': [
        ("a", "integer"), ("a", "string"), ("b", "null"), ("c", "decimal"), ("d", "decimal"), ("e", "integer")
    ],
    '{"h":12345678901234567890,"i":%s,"j":%s.0,"k":12345678901234567890.0}' % (LONG, LONG): [
        ("h", "integer"), ("i", "integer"), ("j", "decimal"), ("k", "decimal")
    ],
    '{"o":{"z":1},"l":[1,"2"],"t":true,"s":"12","S":""}': [
        ("S", "string"), ("l", "array"), ("o", "object"), ("s", "string"), ("t", "boolean")
    ],
    ' {"\\u0061" : 2} ': [("a", "integer")],
    '{"a":1,"a":2}': [("a", "integer")],
    "{}": [],
} | dict.fromkeys(['{"a":1} x', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1', "{'a':1}", '{"a":NaN}', "[]", "[{}]", "null", "5", "PING", ""])


def test_types_of_fields(spark):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([*TEXTS, None])], "n int, value string")
    found = {row.n: row.fields and [tuple(f) for f in row.fields] for row in with_object_fields(rows).collect()}
    for place, (text, expected) in enumerate(TEXTS.items()):
        assert found[place] == expected, text
    assert found[len(TEXTS)] is None
