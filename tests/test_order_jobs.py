"""Order reports, hourly sales, the topic archive and backfills against direct computations."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from dimsmith.operators import scan
from dimsmith.streaming.archive import run_topic_archive
from tests.conftest import data_dir
from tests.model import Model, kind_and_cell


def money(texts):
    """The exact sum of plain decimal texts in cents, None without any."""
    import re
    found = [Decimal(t) for t in texts if t is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t)]
    return sum(found).quantize(Decimal("0.01"), ROUND_HALF_UP) if found else None


@pytest.mark.parametrize("chunk", [5, 10_000])
def test_latest_before_matches_a_scan(spark, chunk):
    rng = random.Random(9)
    writes = [(rng.choice(["hot", "hot", "b", None]), s, *[None if rng.random() < .5 else f"{c}{s}" for c in "xy"]) for s in range(0, 300, 2)]
    probes = [(rng.choice(["hot", "hot", "b", "c", None]), rng.randint(0, 320), i) for i in range(200)]
    found = scan.latest_before(spark.createDataFrame(probes, "k STRING, seq BIGINT, n INT"), spark.createDataFrame(writes, "k STRING, seq BIGINT, x STRING, y STRING"),
                               ["k"], "seq", ["x", "y"], rows_per_chunk=chunk).collect()
    want = []
    for k, seq, n in probes:
        last = lambda c: next((w[c] for w in reversed(writes) if k is not None and w[0] == k and w[1] < seq and w[c] is not None), None)
        want.append((k or "", seq, n, last(2), last(3)))
    assert sorted((r["k"] or "", r["seq"], r["n"], r["x"], r["y"]) for r in found) == sorted(want)


def current_rows(model):
    """Rows of the source tables by (database, table, id), replayed one record after another."""
    text = lambda obj, name: None if name not in obj else obj[name] if isinstance(obj[name], str) else kind_and_cell(obj[name])[1]
    rows = {}
    for _, obj in sorted(model.objects.items()):
        if obj is None or not isinstance(obj.get("data"), dict) or obj.get("type") not in ("insert", "update", "delete", "bootstrap-insert"):
            continue
        data = {k: kind_and_cell(v)[1] for k, v in obj["data"].items()}
        if data.get("id") is None:
            continue
        key = (text(obj, "database"), text(obj, "table"), data["id"])
        if obj["type"] == "delete":
            rows.pop(key, None)
        else:
            rows.setdefault(key, {}).update(data)
    return rows


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd"), Model.load(data_dir("odd"))


def hourly(records):
    """Hourly sales of order-line records (key, value), replayed one after another."""
    lines = {}
    for _, key, value in sorted(records):
        lines[key] = None if value is None else json.loads(value)
    groups = defaultdict(list)
    for line in filter(None, lines.values()):
        try:
            hour = datetime.strptime(line.get("create_time") or "", "%Y-%m-%d %H:%M:%S").replace(minute=0, second=0)
        except ValueError:
            hour = None
        groups[hour, line.get("province_id")].append(line)
    return {k: (len(g), len({x.get("order_id") for x in g} - {None}), money([x.get("split_total_amount") for x in g])) for k, g in groups.items()}


def sales(df):
    return {(r["hour"], r["province_id"]): (r["lines"], r["orders"], r["amount"]) for r in df.collect()}


def test_archive_resumes_without_loss_or_doubles(spark, scratch):
    # Topic records made up for this test; partition 2 has nothing after the start time.
    begin = datetime(2026, 3, 2, 23)
    rows = [(4 * i + p, p, 10 * i, begin + timedelta(minutes=10 * i - (35 if i == 7 else 0)), None if i == 6 else b"\xff%d" % i)
            for i in range(12) for p in range(3) if p < 2 or i < 4]
    schema = "seq BIGINT, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    for run, part in enumerate([[r for r in rows if r[0] < 24], [r for r in rows if r[0] >= 16]], 1):  # the second repeats some
        spark.createDataFrame(part + part[-2:], schema).coalesce(1).write.parquet(f"{scratch}/in/{run}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        found = run_topic_archive(spark, stream, f"{scratch}/archive", f"{scratch}/job", begin + timedelta(minutes=40), run)
    want = [(s, p, o, t.date(), 1 if s < 24 else 2, v) for s, p, o, t, v in rows if o >= 40]
    got = [(r.seq, r.partition, r.offset, r.day, r.run, r.value and bytes(r.value)) for r in found.collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
