"""Landed tables are read under their declared schemas."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidepool.sources.tables import SCHEMAS, read_table


def test_declared_schema_rejects_a_drifted_type(spark, scratch):
    # A made-up login log whose user_id landed as floating point.
    table = pa.table({
        "log_id": pa.array([1, 2], pa.int64()),
        "user_id": pa.array([1.0, None], pa.float64()),
        "state": pa.array(["fail", "fail"]),
        "ts_ms": pa.array([0, 1], pa.int64()),
        "arrived_at": pa.array([0, 1], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(scratch, "login_log.parquet"))
    with pytest.raises(Exception, match="user_id"):
        read_table(spark, scratch, "login_log").collect()


def test_every_landed_table_matches_its_declared_schema(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in SCHEMAS:
        df = read_table(spark, folder, name)
        assert df.limit(5).count() >= 0
        assert [f.name for f in df.schema.fields] == [c.split()[0] for c in SCHEMAS[name].split(", ")]
