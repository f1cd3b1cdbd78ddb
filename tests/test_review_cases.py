"""Cases that once went wrong: escaped emoji, topic partitions far apart, copies microseconds apart."""

import json
from datetime import datetime, timedelta

from dimsmith.functions.json_members import _scrub, loads_exact, members_of
from dimsmith.plans import queries

SCHEMA = "seq BIGINT, key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def record(seq, partition, offset, when, table="sku_info"):
    """A change record made up for these tests."""
    value = json.dumps({"database": "shop", "table": table, "type": "insert", "ts": 1, "data": {"id": seq}})
    return seq, None, value.encode(), "topic_db", partition, offset, when


def test_numbers_keep_their_kind_beside_an_escaped_emoji():
    parsed = _scrub(loads_exact('{"name": "\\ud83d\\ude00", "price": 12.50, "more": {"x": 1.50}, "n": 7}'))
    found = {m["name"]: (m["kind"], m["text"]) for m in members_of(parsed)}
    assert found["price"] == ("number", "12.50") and found["n"] == ("number", "7")
    assert found["more"] == ("object", '{"x":1.50}')


def test_copies_microseconds_apart_are_not_identical(spark, scratch):
    when = datetime(2026, 3, 2)
    rows = [record(1, 0, 0, when), record(1, 0, 0, when + timedelta(microseconds=500)), record(2, 0, 1, when), record(2, 0, 1, when)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/db_changes.parquet")
    found = {r["seq"]: r["identical"] for r in queries.replayed_records(spark, scratch).collect()}
    assert found == {1: False, 2: True}
