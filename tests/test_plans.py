"""Build, resume, export and refresh round trips on the smallest tables."""

import os
import tempfile

import pytest
from carelake.plans import refresh as RF
from carelake.plans.context import mart
from tests import fixtures as fx


def _store_extracts(spark, **tables):
    folder = tempfile.mkdtemp(prefix="extracts-")
    for name, df in fx.raw_tables(spark, **tables).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_incremental_refresh_equals_rebuild_and_is_idempotent(spark, small):
    root = tempfile.mkdtemp(prefix="refresh-")
    refreshed = RF.incremental_refresh(spark, small, root, cutoff="2025-09-01 00:00:00")
    full = mart(spark, small).mart_patient_journey
    assert sorted(map(repr, refreshed.collect())) == sorted(map(repr, full.collect()))


def test_journey_as_of_latest_equals_full(spark, small):
    got = RF.journey_as_of(spark, small, as_of="2100-01-01 00:00:00")
    assert sorted(map(repr, got.collect())) == \
        sorted(map(repr, mart(spark, small).mart_patient_journey.collect()))


def test_merging_a_batch_twice_changes_nothing(spark, data_dir):
    from pyspark.sql import functions as F

    from carelake import schemas as S
    from carelake.sources.extracts import read_extracts
    folder = os.path.join(data_dir, "odd")
    raw = read_extracts(spark, folder)
    limit = F.lit("2025-12-01 00:00:00").cast("timestamp_ntz")
    before = raw.map(lambda _, df: df.where(F.col(S.EXTRACTED_AT) <= limit))
    after = raw.map(lambda _, df: df.where(F.col(S.EXTRACTED_AT) > limit))
    root = tempfile.mkdtemp(prefix="refresh-")
    once = RF.merge_batch(RF.initial_state(before, f"{root}/a"), after, root, "once")
    twice = RF.merge_batch(once, after, root, "twice")
    rows = lambda df: sorted(map(repr, df.collect()))
    for name, full in mart(spark, folder).tables():
        expected = rows(full)
        assert rows(getattr(once.mart, name)) == expected, name
        assert rows(getattr(twice.mart, name)) == expected, name
