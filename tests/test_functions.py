"""Category path parsing, predicates and the declared tests."""

import pytest


from clickmarts.functions import columns as C
from clickmarts.operators import checks
from clickmarts.plans.publish import example_models, run_declared_tests

PATHS = [
    ("a.b.c", "a", "b", "c"),
    ("a.b", "a", "Unknown", "b"),
    ("a", "Unknown", "Unknown", "Unknown"),
    ("a.b.c.d", "Unknown", "Unknown", "Unknown"),
    ("", "Unknown", "Unknown", "Unknown"),
    (None, "Unknown", "Unknown", "Unknown"),
    ("a.", "a", "Unknown", ""),
    (".b", "", "Unknown", "b"),
    ("a..c", "a", "", "c"),
]


def test_category_paths(spark):
    df = spark.createDataFrame([(p[0],) for p in PATHS], "category_code string")
    got = df.select("category_code", C.product_category().alias("c"), C.product_sub_category().alias("s"),
                    C.product_name().alias("n")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(PATHS, key=str)


def test_valid_session_and_brand(spark):
    df = spark.createDataFrame([("s",), (" ",), ("",), (None,)], "user_session string")
    assert sorted(r[0] for r in df.where(C.valid_session()).collect()) == [" ", "s"]
    b = spark.createDataFrame([("x",), ("",), (None,)], "brand string")
    assert sorted(r[0] for r in b.select(C.brand_or_unknown()).collect()) == ["", "Unknown", "x"]


@pytest.mark.parametrize("values,unique,not_null", [
    ([1, None], 0, 1),
    ([1, 1, None, None], 1, 2),
])
def test_checks(spark, values, unique, not_null):
    df = spark.createDataFrame([(v,) for v in values], "id bigint")
    dup = checks.check_unique(df, "id").collect()
    assert len(dup) == unique
    if unique:
        assert tuple(dup[0]) == (1, 2)
    assert checks.check_not_null(df, "id").count() == not_null


def test_declared_tests(spark):
    first, second = example_models(spark)
    assert sorted(r.id is None for r in first.collect()) == [False, True]
    fact = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "event_id string")
    got = {(r.model, r.test): (r.failures, r.passed) for r in run_declared_tests(fact, spark).collect()}
    assert got == {
        ("silver_events", "unique"): (1, False),
        ("silver_events", "not_null"): (1, False),
        ("example_first_model", "unique"): (0, True),
        ("example_first_model", "not_null"): (1, False),
        ("example_second_model", "unique"): (0, True),
        ("example_second_model", "not_null"): (0, True),
    }


def test_reading_tables_bounds_scans_but_keeps_a_sessions_own_bound(spark):
    from clickmarts.session import ensure_utc
    setting = "spark.sql.files.maxPartitionBytes"
    plain, chosen = spark.newSession(), spark.newSession()
    chosen.conf.set(setting, "16m")
    assert [ensure_utc(session).conf.get(setting) for session in (plain, chosen)] == ["32m", "16m"]
