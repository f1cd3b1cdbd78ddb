"""Work per task stays bounded as the input grows."""

import pyarrow as pa
from pyspark.sql import functions as F

from dimsmith.functions import json_members
from dimsmith.operators import records as rec


def test_parser_holds_few_parsed_texts_at_a_time():
    texts = [None, "[1]"] + [f'{{"type": "insert", "data": {{"id": {i}, "price": 1.50}}}}' for i in range(2_500)]
    pieces = list(json_members.parsed_pieces([pa.array(texts)], ["type"], ["data"]))
    assert max(map(len, pieces)) <= json_members.ROWS_AT_ONCE
    rows = [r for piece in pieces for r in piece.to_pylist()]
    assert rows[0] == {"is_object": None, "type": None, "data": None}
    assert rows[1] == {"is_object": False, "type": None, "data": None}
    assert [r["data"][0]["text"] for r in rows[2:]] == [str(i) for i in range(2_500)]
    assert rows[-1]["data"][1] == {"name": "price", "kind": "number", "text": "1.50"}


def test_records_of_one_full_split_are_dealt_over_all_cores(spark, scratch):
    # One row group that the reader counts as many splits, all but one of them empty.
    spark.range(4_000).select(F.col("id").alias("seq"), F.sha2(F.col("id").cast("string"), 512).alias("value")).coalesce(1).write.parquet(scratch + "/t")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, "30000")
    try:
        table = spark.read.parquet(scratch + "/t")
        assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        sizes = [r["count"] for r in rec.spread(table).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4_000 and max(sizes) < 1_000


def test_parts_of_a_larger_input_are_not_larger(spark, monkeypatch):
    monkeypatch.setattr(rec, "ROWS_PER_PART", 100)
    for n in (2_000, 8_000):
        sizes = [r["count"] for r in rec.spread(spark.range(n).withColumnRenamed("id", "seq")).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == n and max(sizes) < 200
