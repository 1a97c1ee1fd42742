"""The load job, catalog registration and exports keep every report row intact."""

import os
import threading

import pytest

SCALES = ["sf0.01", "odd"]


def root_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_append_with_changed_type_is_refused(spark, tmp_path):
    from outbreak_analytics.sinks.evolving import SchemaConflict, write_evolving

    path = str(tmp_path / "evolving")
    write_evolving(spark, spark.createDataFrame([(1,)], "confirmed long"), path)
    with pytest.raises(SchemaConflict):
        write_evolving(spark, spark.createDataFrame([(1,)], "confirmed int"), path, mode="append")
    write_evolving(spark, spark.createDataFrame([(2, 3)], "confirmed long, deaths long"), path, mode="append")
    back = spark.read.option("mergeSchema", "true").parquet(path)
    assert sorted(back.columns) == ["confirmed", "deaths"]
    assert back.count() == 2
