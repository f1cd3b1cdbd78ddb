"""Hand-written histories with odd records, checked cell by cell.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from dimsmith.operators import rules
from dimsmith.plans.dimension_job import DimensionPlan

CHANGE_SCHEMA = ("seq BIGINT, key BINARY, value BINARY, topic STRING, partition INT, "
                 "offset BIGINT, timestamp TIMESTAMP")
T0 = dt.datetime(2026, 3, 2)


def rule(op, source, sink, columns, pk=None, extend=None, before=None):
    image = {"source_table": source, "source_type": "ALL", "sink_table": sink, "sink_type": "dim",
             "sink_columns": columns, "sink_pk": pk, "sink_extend": extend}
    if op == "d":
        return json.dumps({"before": image, "after": None, "op": "d"})
    return json.dumps({"before": before, "after": image, "op": op, "ts_ms": 1})


def changes_df(spark, rows):
    out = []
    for i, (seq, value) in enumerate(rows):
        raw = value if isinstance(value, (bytes, type(None))) else value.encode("utf-8")
        out.append((seq, None, raw, "topic_db", 0, i, T0 + dt.timedelta(seconds=seq)))
    return spark.createDataFrame(out, CHANGE_SCHEMA)


def rules_df(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, value STRING")


GOLDEN_RULES = [
    (1, rule("r", "base_dic", "dim_base_dic", "dic_code,dic_name,sort_no", "dic_code")),
    (10, rule("c", "base_trademark", "dim_base_trademark", "id,tm_name")),
    (50, rule("u", "base_trademark", "dim_brand", "id,tm_name,logo_url", "id")),
    (70, rule("d", "base_dic", "dim_base_dic", "dic_code,dic_name,sort_no", "dic_code")),
]

GOLDEN_EVENTS = [
    (5, '{"table":"base_trademark","type":"insert","data":{"id":11,"tm_name":"early"}}'),
    # An insert with a column that its rule does not list, then an update of one listed column.
    (20, '{"table":"base_trademark","type":"insert","data":{"id":40,"tm_name":"Birch","founded":1987}}'),
    (21, '{"table":"base_trademark","type":"update","data":{"id":40,"tm_name":"Birch & Sons"}}'),
    (22, '{"table":"order_info","type":"insert","data":{"id":1}}'),
    (23, '{"table":"base_trademark","type":"delete","data":{"id":13,"tm_name":"gone"}}'),
    (24, '{"table":"base_trademark","type":"bootstrap-start","data":{}}'),
    (25, None),
    (30, '{"table":"base_dic","type":"insert","data":{"dic_code":"a","dic_name":"Alpha","sort_no":1}}'),
    (31, '{"table":"base_dic","type":"update","data":{"dic_code":"a","sort_no":2}}'),
    (32, '{"table":"base_dic","type":"insert","data":{"dic_code":"b","dic_name":"Beta","sort_no":3}}'),
    (33, '{"table":"base_dic","type":"update","data":{"dic_code":"b","dic_name":null}}'),
    (34, '{"table":"base_dic","type":"insert","data":{"dic_code":"c","dic_name":"O\'Neil","sort_no":4}}'),
    (60, '{"table":"base_trademark","type":"update","data":{"id":40,"tm_name":"new","logo_url":"u"}}'),
    (80, '{"table":"base_dic","type":"update","data":{"dic_code":"a","dic_name":"late"}}'),
]

GOLDEN_TABLES = {
    "dim_base_trademark": {("40", "id"): "40", ("40", "tm_name"): "Birch & Sons",
                           ("13", "id"): "13", ("13", "tm_name"): "gone"},
    "dim_base_dic": {("a", "dic_code"): "a", ("a", "dic_name"): "Alpha", ("a", "sort_no"): "2",
                     ("b", "dic_code"): "b", ("b", "dic_name"): None, ("b", "sort_no"): "3",
                     ("c", "dic_code"): "c", ("c", "dic_name"): "O'Neil", ("c", "sort_no"): "4"},
    "dim_brand": {("40", "id"): "40", ("40", "tm_name"): "new", ("40", "logo_url"): "u"},
}


def as_tables(rows):
    out = {}
    for r in rows:
        out.setdefault(r.sink_table, {})[(r.pk, r.column_name)] = r.cell_value
    return out


def golden_plan(spark):
    return DimensionPlan(changes_df(spark, GOLDEN_EVENTS), rules_df(spark, GOLDEN_RULES))


def test_golden_batch(spark):
    plan = golden_plan(spark)
    assert as_tables(plan.cells.collect()) == GOLDEN_TABLES
    rejects = {r.seq: r.reason for r in plan.rejects.collect()}
    assert rejects == {24: "no_key"}


def test_odd_payloads(spark):
    rows = [
        (100, '{"table":"t","data":{"id":1,"a":12.50,"b":12345678901234567890.123,"c":true,'
              '"d":[1, 2],"e":"","f":{"x": 1.50},"g":"  Ünïcödé \\t"}}'),
        (101, b"\xff\x41"),
        (102, "{bad"), (103, "[1]"), (104, "42"), (105, "null"), (106, ""),
        (107, "{'table':'t'}"), (108, '{"table":"t","data":{"id":2}} trailing'),
        (109, '{"table":"t"}'), (110, '{"table":"t","data":null}'),
    ]
    plan = DimensionPlan(changes_df(spark, rows),
                         rules_df(spark, [(1, rule("r", "t", "dim_t", "id,a,b,c,d,e,f,g"))]))
    cells = as_tables(plan.cells.collect())["dim_t"]
    assert cells[("1", "a")] == "12.50"
    assert cells[("1", "b")] == "12345678901234567890.123"
    assert cells[("1", "c")] == "true"
    assert cells[("1", "d")] == "[1,2]"
    assert cells[("1", "e")] is None
    assert json.loads(cells[("1", "f")]) == {"x": 1.5}
    assert cells[("1", "g")] == "  Ünïcödé \t"
    assert plan.decoded.where("seq = 101").first().text == "�A"
    rejects = {r.seq: r.reason for r in plan.rejects.collect()}
    assert rejects == {101: "not_json", 102: "not_json", 103: "not_json", 104: "not_json",
                       105: "not_json", 106: "not_json", 107: "not_json", 108: "not_json",
                       109: "no_data", 110: "no_data"}


def test_rule_edge_cases(spark):
    rs = rules_df(spark, [
        (1, rule("r", "a", "dim_a", "id, name")),
        (2, rule("r", "b", "dim_b", "id,name,,")),
        (3, rule("c", "c", "dim_c", "id,x", pk="")),
        (4, rule("c", "d", "dim_d", "id,x", pk="id,x")),
        (5, rule("c", "e", "dim_e", "id,x", pk="y")),
        (6, rule("c", "f", "dim_f", None)),
        (7, "not json"),
        (8, None),
        (9, rule("u", "g2", "dim_g", "id,v", before={"source_table": "g"})),
        (10, rule("r", "g", "dim_g", "id,v")),
        (11, rule("c", "h", "dim_g", "id,w")),
    ])
    rej = {r.seq: r.reason for r in rules.rule_rejects(rs).collect()}
    assert rej == {3: "bad_key", 4: "bad_key", 5: "bad_key", 6: "no_columns", 7: "not_json"}
    cur = {r.source_table: r.sink_table for r in rules.current_rules(rs).collect()}
    assert cur == {"a": "dim_a", "b": "dim_b", "g2": "dim_g", "g": "dim_g", "h": "dim_g"}
    schema = {}
    for r in rules.target_schemas(rs).orderBy("sink_table", "position").collect():
        schema.setdefault(r.sink_table, []).append(r.column_name)
    assert schema["dim_a"] == ["id", " name"]
    assert schema["dim_b"] == ["id", "name"]
    assert schema["dim_g"] == ["id", "v", "w"]
    events = changes_df(spark, [
        (20, '{"table":"a","data":{"id":1,"name":"n"," name":"m"}}'),
        (21, '{"table":"b","data":{"id":1,"name":"n"}}'),
        (22, '{"table":"g","data":{"id":1,"v":"x"}}'),
        (23, '{"table":"h","data":{"id":1,"w":"y","sink_table":"evil"}}'),
    ])
    got = as_tables(DimensionPlan(events, rs).cells.collect())
    assert got["dim_a"] == {("1", "id"): "1", ("1", " name"): "m"}
    assert got["dim_b"] == {("1", "id"): "1", ("1", "name"): "n"}
    assert got["dim_g"] == {("1", "id"): "1", ("1", "v"): "x", ("1", "w"): "y"}


def test_previous_in_group_with_small_chunks(spark):
    import random
    from dimsmith.operators import scan
    rng = random.Random(3)
    rows = [(s, rng.choice(["hot", "hot", "hot", "a", "b"]), rng.choice(["x", "y", None])) for s in range(400)]
    df = spark.createDataFrame(rows, "seq BIGINT, key STRING, value STRING")
    got = {r.seq: (r.prev_seq, r.prev_value)
           for r in scan.previous_in_group(df, ["key"], "seq", ["value"], rows_per_chunk=9).collect()}
    last = {}
    for seq, key, value in rows:
        assert got[seq] == last.get(key, (None, None))
        last[key] = (seq, value)


def test_target_key_drift(spark, scratch):
    import os
    from dimsmith.plans import queries as q
    rules_df(spark, [
        (1, rule("r", "u", "dim_u", "id,login,name")),
        (2, rule("u", "u", "dim_u", "id,login,name", pk="login")),
        (3, rule("c", "v", "dim_u", "id,login")),
    ]).write.parquet(os.path.join(scratch, "rule_changes.parquet"))
    got = [tuple(r) for r in q.target_key_drift(spark, scratch).collect()]
    assert got == [("dim_u", "id", "u", 2, "login")]
