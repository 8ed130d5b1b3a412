"""Hot-key slicing, approximate summaries and model quality."""

import os

import pytest
from pyspark.sql import functions as F

from carelake.operators import approx, integrity, mart, models, pathways, training
from carelake.operators.sequencing import hot_keys, with_following_first
from carelake.plans import context as C
from carelake.sources import loading, storage
from carelake.sources.extracts import SourceTables
from tests import fixtures


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    raw = C.raw_sources(spark, os.path.join(data_dir, "odd"))
    return raw, loading.loaded_sources(raw)


def _same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_sliced_windows_equal_plain_windows(odd):
    raw, src = odd
    hot = C.hot_patients(raw, hot_rows=4)  # every patient above 4 rows is sliced
    assert hot
    fact = mart.fact_encounter(src.encounters, src.claims)
    assert _same(mart.mart_readmission_30d(fact), mart.mart_readmission_30d(fact, hot))
    assert _same(pathways.care_episodes(src.encounters), pathways.care_episodes(src.encounters, hot))
    assert _same(integrity.overlapping_encounters(src.encounters),
                 integrity.overlapping_encounters(src.encounters, hot))
    assert _same(pathways.patient_timeline(src.encounters, src.lab_orders),
                 pathways.patient_timeline(src.encounters, src.lab_orders, hot))
    assert _same(pathways.emergency_revisit_72h(src.encounters),
                 pathways.emergency_revisit_72h(src.encounters, hot))


def test_quantiles_within_rank_error(odd):
    _, src = odd
    stay = ((F.unix_micros(F.col("discharge_datetime").cast("timestamp"))
             - F.unix_micros(F.col("admit_datetime").cast("timestamp"))) / 3.6e9)
    values = {}
    for r in src.encounters.select("encounter_type", stay.alias("s")).collect():
        values.setdefault(r.encounter_type, []).append(r.s)
    for r in approx.los_quantiles_approx(src.encounters).collect():
        xs = sorted(values[r.encounter_type])
        n = len(xs)
        assert r.encounters == n
        for q, est in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            at_most = sum(1 for x in xs if x <= est)
            below = sum(1 for x in xs if x < est)
            assert at_most >= (q - 0.01) * n - 1e-9 and below <= (q + 0.01) * n + 1e-9


def test_city_key_folds_spelling(spark):
    from carelake.functions.expressions import city_key
    # Made-up spellings of one invented city name.
    df = spark.createDataFrame([("Ribeirão do Vale",), ("ribeirao  do vale ",),
                                ("RIBEIRÃO DO VALE",), (None,)], "c string")
    keys = [r.k for r in df.select(city_key("c").alias("k")).collect()]
    assert keys[:3] == ["ribeirao do vale"] * 3 and keys[3] is None


def test_stay_model_explains_held_out_stays(spark, data_dir):
    raw = C.raw_sources(spark, os.path.join(data_dir, "sf0.01"))
    src = loading.loaded_sources(raw)
    m = C.mart_from_raw(raw)
    rows = models.length_of_stay_model(src, m).where("held_out").collect()
    ys = [r.stay_hours for r in rows]
    mean = sum(ys) / len(ys)
    sse = sum((r.stay_hours - r.predicted_stay_hours) ** 2 for r in rows)
    sst = sum((y - mean) ** 2 for y in ys)
    assert 1 - sse / sst > 0.3  # held-out R squared


def test_denial_model_scores_every_claim(spark, data_dir):
    raw = C.raw_sources(spark, os.path.join(data_dir, "sf0.001"))
    src = loading.loaded_sources(raw)
    scored = models.claim_denial_model(src)
    assert scored.count() == src.claims.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_sliced_global_ranking_equals_one_window(odd):
    from pyspark.sql import Window

    from carelake.operators.sequencing import with_position
    _, src = odd
    rows = src.claims.select(F.lit(0).alias("_all"), "claim_id", "allowed_amount")
    order = [F.col("allowed_amount").desc(), F.col("claim_id").asc()]
    n = rows.count()
    sliced = with_position(rows, ["_all"], order, "rank", hot=[(0, n)])
    plain = rows.withColumn("rank", F.row_number().over(Window.partitionBy("_all").orderBy(*order)))
    assert _same(sliced, plain)


def _counting(df, counter):
    """``df`` with every row counted each time that it is computed."""
    def count(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_models_compute_their_rows_once(spark, data_dir):
    raw = C.raw_sources(spark, os.path.join(data_dir, "sf0.001"))
    src = loading.loaded_sources(raw)
    journey = C.mart_from_raw(raw).mart_patient_journey
    read = spark.sparkContext.accumulator(0)
    models.patient_segments_kmeans(_counting(journey, read))
    assert read.value == journey.count()
    for fit in (models.claim_denial_model, models.high_utilizer_forecast,
                lambda s: models.length_of_stay_model(s, C.mart_from_raw(raw))):
        read = spark.sparkContext.accumulator(0)
        fit(SourceTables(src.patients, _counting(src.encounters, read), src.lab_orders, src.claims)).collect()
        assert read.value == src.encounters.count()


def test_first_following_value_of_a_patient_with_many_rows(spark):
    # At one look at every later row for each row, this would take over a billion steps.
    n = 60_000
    rows = spark.range(n).select(F.lit("P").alias("p"), "id", F.when(F.col("id") == n - 1, F.col("id")).alias("v"))
    plan = with_following_first(rows, ["p"], ["id"], F.col("v"), "next")
    assert "unboundedfollowing" not in plan._jdf.queryExecution().executedPlan().toString().lower()
    assert plan.where(F.col("next") == n - 1).count() == n - 1


def test_training_rows_of_a_patient_with_many_rows_are_sliced(spark, odd):
    assert hot_keys(spark.range(300_000).select(F.lit("P").alias("p")), ["p"]) == [("P", 300_000)]
    raw, src = odd
    flags = mart.mart_readmission_30d(mart.fact_encounter(src.encounters, src.claims))
    hot = C.hot_patients(raw, hot_rows=4, lab_orders=True)
    assert _same(training.readmission_training_table(raw, src.encounters, flags),
                 training.readmission_training_table(raw, src.encounters, flags, hot))


def test_each_source_table_is_loaded_once(spark, tmp_path):
    raw = fixtures.raw_tables(spark)
    read = spark.sparkContext.accumulator(0)
    counted = SourceTables(_counting(raw.patients, read), raw.encounters, raw.lab_orders, raw.claims)
    loaded = loading.loaded_sources(counted, lambda name, df: storage.materialize(df, f"{tmp_path}/{name}"))
    assert [df.count() for _, df in loaded.items()] == [df.count() for _, df in loading.loaded_sources(raw).items()]
    assert read.value == raw.patients.count()


def test_rejected_rows_are_the_same_from_stored_tables(spark, odd):
    raw, src = odd
    rejected = loading.load_sources(raw).rejected
    assert rejected.count() and _same(rejected, loading.load_sources(raw, src).rejected)


def test_whole_rows_meet_only_ids_without_a_parent(spark, odd, tmp_path):
    raw, src = odd
    plans = {}

    def keep(name, df):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return storage.materialize(df, f"{tmp_path}/{name}")

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16KB")  # less than the ids of all encounters
    try:
        loaded = loading.loaded_sources(raw, keep)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plans["src_lab_orders"] + plans["src_claims"]
    assert all(_same(df, src.table(name)) for name, df in loaded.items())
