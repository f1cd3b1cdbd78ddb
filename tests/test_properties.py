"""Random histories: the Spark plan and the sequential model agree.

All records are generated for the test.
"""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimsmith.plans.dimension_job import DimensionPlan
from tests.model import Model

SOURCES = ["t1", "t2", "t3"]
TARGETS = ["dim_a", "dim_b"]
COLUMNS = ["id", "x", "y", "z"]
VALUES = ['"v"', '""', "null", "12.50", "7", "true", '[1, 2]', '{"k": 1.0}', '" sp "']

rule_step = st.fixed_dictionaries({
    "kind": st.just("rule"),
    "op": st.sampled_from(["r", "c", "u", "d"]),
    "source": st.sampled_from(SOURCES),
    "sink": st.sampled_from(TARGETS),
    "columns": st.lists(st.sampled_from(COLUMNS + ["", " x"]), min_size=0, max_size=5),
    "pk": st.sampled_from([None, None, "id", "x", "", "id,x"]),
})
event_step = st.fixed_dictionaries({
    "kind": st.just("event"),
    "table": st.sampled_from(SOURCES + ["other"]),
    "id": st.sampled_from(['1', '2', '"1"', '"a"', "null", '""', None]),
    "cols": st.dictionaries(st.sampled_from(COLUMNS[1:] + ["sink_table"]), st.sampled_from(VALUES), max_size=4),
    "type": st.sampled_from(["insert", "update", "delete", "bootstrap-insert"]),
    "broken": st.sampled_from([False] * 8 + [True]),
    "replay": st.sampled_from([False] * 6 + [True]),
})
history = st.lists(st.one_of(rule_step, event_step, event_step, event_step), min_size=1, max_size=40)


def event_text(e):
    if e["broken"]:
        return '{"table":"t1","data":{"id":1'
    members = [] if e["id"] is None else [f'"id":{e["id"]}']
    members += [f'"{k}":{v}' for k, v in e["cols"].items()]
    return f'{{"table":"{e["table"]}","type":"{e["type"]}","data":{{{",".join(members)}}}}}'


def rule_text(r):
    image = {"source_table": r["source"], "source_type": "ALL", "sink_table": r["sink"], "sink_type": "dim",
             "sink_columns": ",".join(r["columns"]) if r["columns"] else None, "sink_pk": r["pk"],
             "sink_extend": None}
    if r["op"] == "d":
        return json.dumps({"before": image, "after": None, "op": "d"})
    return json.dumps({"before": None, "after": image, "op": r["op"]})


def write_tables(steps, folder):
    changes, rules = [], []
    for i, s in enumerate(steps):
        seq = (i + 1) * 10
        if s["kind"] == "rule":
            rules.append({"seq": seq, "value": rule_text(s)})
        else:
            rec = {"seq": seq, "key": None, "value": event_text(s).encode("utf-8"), "topic": "topic_db",
                   "partition": 0, "offset": i, "timestamp": None}
            changes.append(rec)
            if s["replay"]:
                changes.append(dict(rec))
    ch_schema = pa.schema([("seq", pa.int64()), ("key", pa.binary()), ("value", pa.binary()),
                           ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                           ("timestamp", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pylist(changes, schema=ch_schema), f"{folder}/db_changes.parquet")
    pq.write_table(pa.Table.from_pylist(rules, schema=pa.schema([("seq", pa.int64()), ("value", pa.string())])),
                   f"{folder}/rule_changes.parquet")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history)
def test_random_histories_match_model(spark, steps):
    folder = tempfile.mkdtemp(prefix="dimsmith-hist-")
    write_tables(steps, folder)
    model = Model.load(folder)
    plan = DimensionPlan(spark.read.parquet(os.path.join(folder, "db_changes.parquet")),
                         spark.read.parquet(os.path.join(folder, "rule_changes.parquet")))
    got = {(r.sink_table, r.pk, r.column_name): r.cell_value for r in plan.cells.collect()}
    assert got == model.dim_sync()
    rejects = {r.seq: r.reason for r in plan.rejects.collect()}
    assert rejects == {s: why for s, (why, _t) in model.rejects.items()}
