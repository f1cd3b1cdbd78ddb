"""The dimension job's Spark plans against the sequential model, on whole small tables."""

import pytest

from dimsmith.operators import scan
from dimsmith.plans import queries as q
from tests.conftest import data_dir
from tests.model import Model

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = data_dir(request.param)
    return folder, Model.load(folder)


def test_dim_sync_matches_model(spark, case):
    folder, model = case
    got = {(r.sink_table, r.pk, r.column_name): r.cell_value for r in q.dim_sync(spark, folder).collect()}
    assert got == model.dim_sync()


def test_upsert_rows_record_setting_seq(spark, case):
    folder, model = case
    got = {(r.sink_table, r.pk, r.column_name): (r.cell_value, r.set_seq)
           for r in q.upsert_rows(spark, folder).collect()}
    assert got == model.cells


def test_route_events_matches_model(spark, case):
    folder, model = case
    got = {r.seq: (r.source_table, r.rule_seq, r.sink_table) for r in q.route_events(spark, folder).collect()}
    want = {s: (t, v["valid_from"], v["sink_table"]) for s, (t, v) in model.routed.items()}
    assert got == want


def test_rejects_match_model(spark, case):
    folder, model = case
    rows = q.dim_rejects(spark, folder).collect()
    got = {r.seq: (r.reason, r.source_table) for r in rows}
    assert got == model.rejects
    for r in rows:
        assert r.value == model.decoded[r.seq]


def test_rule_folds_match_model(spark, case):
    folder, model = case
    versions = {(r.source_table, r.valid_from): (r.valid_to, r.sink_table, r.key_column)
                for r in q.rule_versions(spark, folder).collect()}
    assert versions == {(v["source_table"], v["valid_from"]): (v["valid_to"], v["sink_table"], v["key_column"])
                        for v in model.versions}
    current = {r.source_table: r.version_seq for r in q.current_rules(spark, folder).collect()}
    assert current == {v["source_table"]: v["valid_from"] for v in model.versions if v["valid_to"] is None}
    rejects = {r.seq: r.reason for r in q.rule_rejects(spark, folder).collect()}
    assert rejects == {s: r[2] for s, r in model.rule_rejects.items()}


def test_snapshot_as_of_median(spark, case):
    folder, _ = case
    s = q.median_change_seq(spark, folder)
    seqs = sorted({r.seq for r in spark.read.parquet(f"{folder}/db_changes.parquet").select("seq").collect()})
    assert s == seqs[(len(seqs) - 1) // 2]
    got = {(r.sink_table, r.pk, r.column_name): r.cell_value for r in q.dim_snapshot_as_of(spark, folder).collect()}
    assert got == Model.load(folder, upto=s).dim_sync()


def test_deleted_and_conflicts(spark, case):
    folder, model = case
    last = {}
    sources = {}
    for seq, t, pk, _kept, typ, src in sorted(model.writes):
        last[(t, pk)] = (seq, typ, src)
        sources.setdefault((t, pk), set()).add(src)
    want = {k: (s, src) for k, (s, typ, src) in last.items() if typ == "delete"}
    got = {(r.sink_table, r.pk): (r.delete_seq, r.source_table) for r in q.deleted_but_kept(spark, folder).collect()}
    assert got == want
    got = {(r.sink_table, r.pk): (list(r.sources), r.last_source)
           for r in q.dim_key_conflicts(spark, folder).collect()}
    assert got == {k: (sorted(v), last[k][2]) for k, v in sources.items() if len(v) > 1}


def test_kth_smallest_is_exact(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 9, 9, 3, -7, 2 ** 40, 9]], "v long")
    values = sorted([5, 1, 9, 9, 3, -7, 2 ** 40, 9])
    for k in range(1, len(values) + 1):
        assert scan.kth_smallest(df, "v", k) == values[k - 1]


def test_running_max_before(spark):
    import random
    rng = random.Random(7)
    rows = [(i * 3 + rng.randint(0, 2), rng.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    got = {r.seq: r.m for r in scan.running_max_before(df, "seq", "ts", "m", rows_per_chunk=37).collect()}
    best = None
    for seq, ts in sorted(rows):
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_plan_broadcasts_rules_and_parses_once(spark):
    plan = q._plan(spark, data_dir("sf0.001"))
    text = plan.cells._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert text.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in text
    # Only the columns the job uses are read from the change topic.
    assert "ReadSchema: struct<seq:bigint,value:binary,offset:bigint>" in text


def test_row_history_same_with_small_chunks(spark):
    from dimsmith.operators import upsert
    plan = q._plan(spark, data_dir("odd"))
    whole = {(r.sink_table, r.pk, r.valid_from): (r.valid_to, r.data)
             for r in upsert.row_versions(plan.write_cells).collect()}
    chunked = {(r.sink_table, r.pk, r.valid_from): (r.valid_to, r.data)
               for r in upsert.row_versions(plan.write_cells, rows_per_chunk=7).collect()}
    assert chunked == whole
