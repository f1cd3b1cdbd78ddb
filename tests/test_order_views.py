"""Wide order lines and payment timeouts, kept from a stream, against a replay of one record after another."""

import json
import random
from datetime import datetime, timedelta

import pytest
from dimsmith.streaming.orders import TIMEOUT, WIDE_LINE, read_published, run_order_timeouts, run_wide_lines
from tests.model import Model
from tests.test_order_jobs import current_rows


def time(text):
    try:
        return datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def wide(rows):
    found = set()
    for (db, table, row_id), line in rows.items():
        if table == "order_detail":
            header = rows.get((db, "order_info", line.get("order_id")), {})
            found.add((db, row_id, *map(line.get, ("order_id", "sku_id", "sku_num", "split_total_amount")),
                       *map(header.get, ("user_id", "province_id", "order_status"))))
    return found


def unpaid(rows, clock):
    found = set()
    for (db, table, order), header in rows.items():
        deadline = time(header.get("expire_time"))
        if table == "order_info" and deadline and deadline < clock:
            paid = [time(p.get("create_time")) for (d, t, _), p in rows.items() if (d, t, p.get("order_id")) == (db, "payment_info", order)]
            first = min((t for t in paid if t), default=None)
            if first is None or first > deadline:
                found.add((db, order, deadline, first))
    return found


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_order_views_in_slices_and_restarts(spark, scratch):
    # Orders, lines and payments made up for this test: few ids, so most are revised, deleted and written again.
    rng, begin = random.Random(5), datetime(2026, 3, 2)
    at = lambda seq: begin + timedelta(minutes=seq)
    records, objects = [], {}
    for seq in range(300):
        table = rng.choice(["order_info", "order_detail", "payment_info"])
        data = {"id": str(rng.randint(0, 12)), "order_id": rng.choice([*map(str, range(13)), None])} | {
            "order_info": {"expire_time": rng.choice([str(at(rng.randint(0, 400))), "soon", None]), "user_id": f"u{seq}", "order_status": "1"},
            "order_detail": {"sku_id": f"s{rng.randint(0, 2)}", "sku_num": None}, "payment_info": {"create_time": str(at(rng.randint(0, 400)))}}[table]
        if rng.random() < .3:
            data.pop("order_id")
        objects[seq] = {"database": rng.choice(["shop", None]), "table": table, "type": rng.choice(["insert", "update", "delete"]), "data": data}
        records.append((seq, 0, seq, at(seq), json.dumps(objects[seq]).encode()))
    records.append((300, 0, 300, at(350), None))  # says nothing but the time
    schema = "seq BIGINT, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    slices = [records[:90], records[180:240], records[60:200], records[240:300], records[300:]]  # one comes early, some repeat
    stream = lambda: (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                      .option("recursiveFileLookup", "true").parquet(f"{scratch}/in"))
    seen = {}
    for i, part in enumerate(slices):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch}/in/s{i}")
        seen |= {r[0]: r for r in part}
        if i in (0, 3, 4):
            run_wide_lines(spark, stream(), f"{scratch}/lines", f"{scratch}/lines-job", buckets=3)
            run_order_timeouts(spark, stream(), f"{scratch}/alerts", f"{scratch}/alerts-job", buckets=3)
            model = Model.__new__(Model)
            model.objects = {s: objects[s] for s in seen if s in objects}
            rows = current_rows(model)
            assert rows_of(read_published(spark, f"{scratch}/lines", WIDE_LINE)) == wide(rows)
            assert rows_of(read_published(spark, f"{scratch}/alerts", TIMEOUT)) == unpaid(rows, max(r[3] for r in seen.values()))
    # The last record touches no order, yet alerts are raised as the clock moves on; no line changes.
    assert spark.read.parquet(f"{scratch}/alerts/batch=4").where("value IS NOT NULL").count() > 0
    assert spark.read.parquet(f"{scratch}/lines/batch=4").count() == 0
