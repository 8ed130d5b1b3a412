"""Stored tables and markers survive a stop at any point, and results follow the extracts."""

import pytest

from carelake import jobs, schemas as S
from carelake.plans import load, refresh
from carelake.session import scratch_path
from carelake.sources import storage

from fixtures import PATIENTS, raw_tables


def _write(tables, folder):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_marker_is_never_seen_half_written(spark, monkeypatch):
    root = scratch_path(spark, "marker")
    storage.write_marker(spark, f"{root}/m", "first")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(storage, "replace_file", stop)
    with pytest.raises(RuntimeError):
        storage.write_marker(spark, f"{root}/m", "second")
    assert storage.read_marker(spark, f"{root}/m") == "first"
    assert storage.list_names(spark, root) == ["m"]


def test_sources_are_replaced_together(spark, monkeypatch):
    root = scratch_path(spark, "sources")
    counts = {r.table_name: r.rows_loaded for r in load.store_sources(raw_tables(spark), root).collect()}
    assert counts[S.PATIENTS] == 4
    write, seen = storage.materialize, []

    def stop_late(df, path):
        seen.append(path)
        if len(seen) == 4:
            raise RuntimeError("stopped")
        return write(df, path)

    monkeypatch.setattr(storage, "materialize", stop_late)
    with pytest.raises(RuntimeError):
        load.store_sources(raw_tables(spark, patients=PATIENTS[:1]), root)
    assert load.stored_sources(spark, root).patients.count() == 4


def test_a_replaced_extract_shows_in_the_same_session(spark):
    folder = scratch_path(spark, "extracts")
    _write(raw_tables(spark), folder)
    assert jobs.dim_patient(spark, folder).count() == 4
    _write(raw_tables(spark, patients=PATIENTS[:2]), folder)
    assert jobs.dim_patient(spark, folder).count() == 2


def test_merging_continues_after_the_last_day(spark):
    import datetime as dt

    folder, target = scratch_path(spark, "extracts"), scratch_path(spark, "current")
    _write(raw_tables(spark), folder)
    assert refresh.merge_source_batches(spark, folder, target).count() == 12
    later = raw_tables(spark, extracted_at=dt.datetime(2026, 6, 2)).encounters.where("encounter_id = 'E01'")
    later.write.mode("append").parquet(f"{folder}/{S.ENCOUNTERS}.parquet")
    for _ in range(2):
        merged = refresh.merge_source_batches(spark, folder, target)
        assert merged.count() == 12
        assert merged.where("encounter_id = 'E01'").first().extracted_at == dt.datetime(2026, 6, 2)


def test_late_rows_are_merged_and_a_stopped_merge_continues(spark, monkeypatch):
    import datetime as dt

    folder, target = scratch_path(spark, "extracts"), scratch_path(spark, "current")
    path = f"{folder}/{S.ENCOUNTERS}.parquet"
    row = lambda key, *when: raw_tables(spark, extracted_at=dt.datetime(2026, 7, *when)).encounters.where(
        f"encounter_id = '{key}'")
    for key, day in (("E01", 1), ("E02", 2), ("E03", 3)):
        row(key, day).write.mode("append").parquet(path)
    commit, commits = storage.write_marker, []

    def stop_at_third(spark, path, text):
        commits.append([line[:10] for line in text.split("\n")])
        if len(commits) == 3:
            raise RuntimeError("stopped")
        commit(spark, path, text)

    monkeypatch.setattr(storage, "write_marker", stop_at_third)
    with pytest.raises(RuntimeError):
        refresh.merge_source_batches(spark, folder, target)
    assert refresh.merge_source_batches(spark, folder, target).count() == 3
    days = ["2026-07-01", "2026-07-02", "2026-07-03"]
    assert commits == [days[:1], days[:2], days, days[:2], days]
    row("E04", 3, 5).write.mode("append").parquet(path)
    row("E05", 1, 5).write.mode("append").parquet(path)
    merged = refresh.merge_source_batches(spark, folder, target)
    assert sorted(r.encounter_id for r in merged.collect()) == ["E01", "E02", "E03", "E04", "E05"]


def test_the_merge_target_has_one_row_per_key(spark, small):
    target = scratch_path(spark, "current")
    merged = refresh.merge_source_batches(spark, small, target)
    tables = [n for n in storage.list_names(spark, target) if not n.startswith("_")]
    assert len(tables) == 1
    stored = spark.read.parquet(f"{target}/{tables[0]}")
    assert stored.count() == stored.select("encounter_id").distinct().count() == merged.count()
