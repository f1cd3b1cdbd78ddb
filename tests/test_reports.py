"""Report queries against direct Python computations over the same small tables."""

import collections

import pyarrow.parquet as pq
import pytest

from dimsmith.plans import queries as q
from tests.conftest import data_dir
from tests.model import Model, Num, kind_and_cell

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = data_dir(request.param)
    model = Model.load(folder)
    raw = pq.read_table(f"{folder}/db_changes.parquet").to_pylist()
    first = {}
    for r in raw:
        first.setdefault(r["seq"], r)
    return folder, model, raw, first


def changelog(model, first):
    """(seq, database, table, type, ts, data, timestamp) of every JSON-object record."""
    out = []
    for seq, obj in sorted(model.objects.items()):
        if obj is None:
            continue
        text = lambda v: None if v is None else (v if isinstance(v, str) else kind_and_cell(v)[1])
        data = obj.get("data")
        cells = {k: kind_and_cell(v)[1] for k, v in data.items()} if isinstance(data, dict) else None
        out.append((seq, text(obj.get("database")), text(obj.get("table")), text(obj.get("type")),
                    obj.get("ts"), cells, first[seq]["timestamp"]))
    return out


def int_ts(ts):
    """ts as epoch seconds when it is a JSON integer, else None."""
    return int(ts) if isinstance(ts, Num) and ts.lstrip("-").isdigit() else None


def test_change_volume(spark, case):
    folder, model, _raw, first = case
    want = collections.Counter()
    for seq, db, tn, typ, _ts, _d, ts in changelog(model, first):
        hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        want[(hour, db, tn, typ)] += 1
    got = {(r.hour.replace(tzinfo=None), r.database, r.table_name, r.type): r.records
           for r in q.change_volume(spark, folder).collect()}
    assert got == dict(want)


def test_late_records(spark, case):
    folder, model, _raw, first = case
    best = None
    want = {}
    for seq, _db, tn, _typ, ts, _d, _t in changelog(model, first):
        t = int_ts(ts)
        if t is None:
            continue
        if best is not None and t < best:
            want[seq] = (tn, t, best - t)
        best = t if best is None else max(best, t)
    got = {r.seq: (r.table_name, r.ts, r.lag_seconds) for r in q.late_records(spark, folder).collect()}
    assert got == want


def test_hot_keys_and_collisions(spark, case):
    folder, model, _raw, first = case
    counts = collections.Counter()
    dbs = collections.defaultdict(set)
    last_db = {}
    for seq, db, tn, _typ, _ts, data, _t in changelog(model, first):
        if data is None or data.get("id") is None:
            continue
        counts[(tn, data["id"])] += 1
        if db is not None:
            dbs[(tn, data["id"])].add(db)
        last_db[(tn, data["id"])] = db
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))[:20]
    got = [(r.rank, r.table_name, r.id, r.records) for r in q.hot_keys_topk(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, k[0], k[1], n) for i, (k, n) in enumerate(ranked)]
    want = {k: (sorted(v), counts[k], last_db[k]) for k, v in dbs.items() if len(v) > 1}
    got = {(r.table_name, r.id): (list(r.databases), r.records, r.last_database)
           for r in q.cross_database_collisions(spark, folder).collect()}
    assert got == want
    total = sum(counts.values())
    heavy = {k for k, n in counts.items() if n >= 0.01 * total}
    got = {(r.table_name, r.id) for r in q.approx_hot_keys(spark, folder).collect()}
    assert heavy <= got and all(counts[k] >= 0.005 * total for k in got)


def test_routing_report_and_rule_usage(spark, case):
    folder, model, _raw, _first = case
    report = collections.defaultdict(lambda: [0, 0, 0, 0])
    for seq, obj in model.objects.items():
        if obj is None or not isinstance(obj.get("table"), str):
            continue
        t = obj["table"]
        report[t][0] += 1
        if seq in model.routed:
            report[t][1] += 1
            if seq in model.rejects:
                report[t][3] += 1
        elif any(v["source_table"] == t and v["valid_from"] > seq for v in model.versions):
            report[t][2] += 1
    got = {r.source_table: [r.records, r.routed, r.dropped_early, r.rejected]
           for r in q.routing_report(spark, folder).collect()}
    assert got == {k: v for k, v in report.items()}
    usage = {(v["source_table"], v["valid_from"]): [0, 0, None, None] for v in model.versions}
    for seq, (_t, v) in sorted(model.routed.items()):
        u = usage[(v["source_table"], v["valid_from"])]
        u[0] += 1
        u[1] += seq in model.rejects
        u[2] = seq if u[2] is None else u[2]
        u[3] = seq
    got = {(r.source_table, r.valid_from): [r.routed, r.rejected, r.first_seq, r.last_seq]
           for r in q.rule_usage(spark, folder).collect()}
    assert got == usage


def test_null_rates(spark, case):
    folder, model, _raw, _first = case
    cells = model.dim_sync()
    rows = collections.defaultdict(set)
    filled = collections.Counter()
    for (t, pk, c), v in cells.items():
        rows[t].add(pk)
        if v is not None:
            filled[(t, c)] += 1
    want = {}
    for t, s in model.targets.items():
        if t not in rows:
            continue
        for c in s["columns"]:
            if c != s["key"]:
                want[(t, c)] = (len(rows[t]), filled[(t, c)])
    got = {(r.sink_table, r.column_name): (r.rows, r.filled) for r in q.dim_null_rates(spark, folder).collect()}
    assert got == want


def test_change_feed(spark, case):
    folder, model, _raw, _first = case
    s = q.median_change_seq(spark, folder)
    before = Model.load(folder, upto=s).dim_sync()
    after = model.dim_sync()
    old_rows = {(t, pk) for (t, pk, _c) in before}
    feed = collections.defaultdict(list)
    for (t, pk, c), v in after.items():
        if (t, pk, c) not in before or before[(t, pk, c)] != v:
            feed[(t, pk)].append(c)
    want = {k: ("update" if k in old_rows else "insert", sorted(cs, key=lambda x: x.encode()))
            for k, cs in feed.items()}
    got = {(r.sink_table, r.pk): (r.change_type, list(r.changed_columns))
           for r in q.dim_change_feed(spark, folder).collect()}
    assert got == want


def test_replays_and_partitions(spark, case):
    folder, _model, raw, _first = case
    by_seq = collections.defaultdict(list)
    for r in raw:
        by_seq[r["seq"]].append(tuple(sorted(r.items())))
    want = {s: (len(rs), len(set(rs)) == 1) for s, rs in by_seq.items() if len(rs) > 1}
    got = {r.seq: (r.copies, r.identical) for r in q.replayed_records(spark, folder).collect()}
    assert got == want
    parts = collections.defaultdict(list)
    for r in raw:
        parts[r["partition"]].append(r)
    got = {r.partition: (r.records, r.distinct_offsets, r.repeats) for r in q.partition_progress(spark, folder).collect()}
    assert got == {p: (len(rs), len({x["offset"] for x in rs}), len(rs) - len({x["offset"] for x in rs}))
                   for p, rs in parts.items()}


def test_invalid_utf8(spark, case):
    folder, _model, _raw, first = case
    want = {}
    for seq, r in first.items():
        v = r["value"]
        if v is None:
            continue
        try:
            v.decode("utf-8")
        except UnicodeDecodeError:
            text = v.decode("utf-8", "replace")
            want[seq] = text.count("�") - v.count(b"\xef\xbf\xbd")
    got = {r.seq: r.replacements for r in q.invalid_utf8_records(spark, folder).collect()}
    assert got == want


def test_bootstrap_runs(spark, case):
    folder, model, _raw, first = case
    log = changelog(model, first)
    runs = []
    for seq, db, tn, typ, *_ in log:
        if typ == "bootstrap-start":
            end = next((s for s, d, t, ty, *_ in log if s > seq and d == db and t == tn
                        and ty == "bootstrap-complete"), None)
            n = sum(1 for s, d, t, ty, *_ in log if d == db and t == tn and ty == "bootstrap-insert"
                    and s > seq and (end is None or s < end))
            runs.append((db, tn, seq, end, n))
    got = sorted(tuple(r) for r in q.bootstrap_runs(spark, folder).collect())
    assert got == sorted(runs)


def test_payload_profile(spark, case):
    folder, model, _raw, _first = case
    prof = collections.defaultdict(lambda: [0, None])
    for seq, obj in model.objects.items():
        if obj is None or not isinstance(obj.get("table"), str) or not isinstance(obj.get("data"), dict):
            continue
        for k, v in obj["data"].items():
            kind, cell = kind_and_cell(v)
            p = prof[(obj["table"], k, kind)]
            p[0] += 1
            if cell is not None:
                p[1] = max(p[1] or 0, len(cell))
    got = {(r.source_table, r.column_name, r.kind): [r.records, r.max_chars]
           for r in q.payload_schema_profile(spark, folder).collect()}
    assert got == {k: v for k, v in prof.items()}


def test_bootstrap_reconcile(spark, case):
    folder, model, _raw, first = case
    log = changelog(model, first)
    want = {}
    for seq, db, tn, typ, *_ in log:
        if typ != "bootstrap-start":
            continue
        end = next((s for s, d, t, ty, *_ in log if s > seq and d == db and t == tn
                    and ty == "bootstrap-complete"), None)
        before = Model.load(folder, upto=seq - 1).dim_sync()
        meta = {s: (d, t) for s, d, t, *_ in log}
        for wseq, sink, pk, kept, wtype, _src in sorted(model.writes):
            if wtype != "bootstrap-insert" or meta.get(wseq) != (db, tn):
                continue
            if not (wseq > seq and (end is None or wseq < end)):
                continue
            for c, v in kept.items():
                present = (sink, pk, c) in before
                stored = before.get((sink, pk, c))
                if not present or stored != v:
                    want[(seq, sink, pk, c)] = (stored, present, v)
    got = {(r.start_seq, r.sink_table, r.pk, r.column_name): (r.stored_value, r.present, r.reloaded_value)
           for r in q.bootstrap_reconcile(spark, folder).collect()}
    assert got == want
