"""Topic readers and writers: round trips, and streams equal to their batch forms."""

import pytest
from pyspark.sql import functions as F
from dimsmith.plans import queries as q
from dimsmith.streaming import topic_jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def growing(spark, folder, scratch, name):
    """The table's rows arrive in two parts; yields after each the topic as a stream so far."""
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    middle = table.approxQuantile("seq", [0.5], 0.0)[0]
    for i, part in enumerate((F.col("seq") <= middle, F.col("seq") > middle)):
        table.where(part).coalesce(1).write.parquet(f"{scratch}/{name}/{i}")
        yield spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/{name}")


def test_upsert_topic_write_marks_deletes(spark, folder):
    out = topic_jobs.upsert_topic_write(spark, folder)
    log = q.changelog_table(spark, folder).where(
        (F.col("table_name") == "cart_info") & F.col("type").isin("insert", "update", "delete")
        & F.col("data")["id"].isNotNull())
    assert rows(out.select("seq", "deleted")) == rows(log.select("seq", (F.col("type") == "delete")))
    for r in out.where("NOT deleted").collect():
        assert r.data["id"] == r.id
