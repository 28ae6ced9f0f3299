"""Tests for cleaning up intermediate results and preserving explicit session config."""

import pytest
from pyspark.errors import SparkRuntimeException

from newsloom.operators import joins
from newsloom.sources import files
from newsloom.sources.scratch import IterationCheckpoint, job_scratch, with_known_size


def is_materialized(df):
    return any(files.exists(df.sparkSession, path) for path in df.inputFiles())


def test_only_latest_checkpoint_is_retained_until_job_ends(spark):
    with job_scratch(spark):
        checkpoint = IterationCheckpoint()
        first, _ = checkpoint.replace(spark.range(4), total="sum(id)")
        second, metrics = checkpoint.replace(
            first.selectExpr("id + 1 AS id"), total="sum(id)"
        )
        assert metrics == {"total": 10} and second.count() == 4
        assert is_materialized(second) and not is_materialized(first)
    assert not is_materialized(second)


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpoint = IterationCheckpoint()
    df, _ = checkpoint.replace(spark.range(4), total="sum(id)")
    with pytest.raises(SparkRuntimeException):
        checkpoint.replace(
            df.selectExpr("if(id < 0, id, raise_error('stop')) id"), total="sum(id)"
        )
    assert df.count() == 4


@pytest.mark.parametrize("chosen, expected", [(None, "true"), ("false", "false")])
def test_large_lookup_does_not_override_explicit_session_config(
    spark, chosen, expected
):
    session = spark.newSession()
    session.conf.unset(joins.SPLIT_SKEW_SETTING)
    if chosen:
        session.conf.set(joins.SPLIT_SKEW_SETTING, chosen)
    large_df = with_known_size(session.range(2), joins.BROADCAST_BYTES + 1)
    assert joins.lookup(session.range(3), large_df, "id", "inner").count() == 2
    assert session.conf.get(joins.SPLIT_SKEW_SETTING) == expected
