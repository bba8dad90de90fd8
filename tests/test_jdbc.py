"""JDBC reads against an in-process Derby database (no server).

Patron rows are made up for the test.
"""

import tempfile
import uuid
from datetime import datetime, timezone

from noticekit.sources.jdbc import export_snapshot, read_jdbc_table
from noticekit.sources.snapshot import read_table
from tests.helpers import assert_same, spark_rows


def _db():
    return f"jdbc:derby:memory:noticekit{uuid.uuid4().hex[:8]};create=true"


def test_partitioned_read_matches_rows(spark):
    url = _db()
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(i, 100 + i, 2, 10 + i % 3, "en-US" if i % 2 else None, i % 5 == 0, t, t) for i in range(1, 41)]
    source = spark.createDataFrame(rows, "id bigint, card bigint, profile int, home_ou bigint, locale string, "
                                         "deleted boolean, create_date timestamp, expire_date timestamp")
    source.write.jdbc(url, "USR_TABLE", mode="overwrite", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    got = read_jdbc_table(spark, url, "USR_TABLE", name="usr", num_partitions=4,
                          properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert got.rdd.getNumPartitions() == 4
    assert [f.name for f in got.schema.fields][:3] == ["id", "card", "profile"]
    assert_same(spark_rows(got), spark_rows(source))
    out = tempfile.mkdtemp(prefix="export-")
    export_snapshot(spark, url, out, tables=["usr"], table_names={"usr": "USR_TABLE"},
                    properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, num_partitions=2)
    assert_same(spark_rows(read_table(spark, out, "usr")), spark_rows(source))
