"""The one-scan column profile."""

from clickmarts.operators.profile import profile_columns, text_form
from clickmarts.plans.quality import profile_landed_events
from tests.fixtures import golden_landed


def profile_row(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "paid string")
    rows = profile_columns(df).collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_profile_text_values(spark):
    assert profile_row(spark, ["NaN", "nan", "", " ", "view", None, None]) == ("paid", 7, 6, 6, 0, 4, 2, 2, 1)


def test_profile_only_nulls(spark):
    assert profile_row(spark, [None, None]) == ("paid", 2, 1, 1, None, None, 2, 0, 0)


def test_profile_empty_input(spark):
    assert profile_row(spark, []) == ("paid", 0, 0, 0, None, None, 0, 0, 0)


def test_profile_one_scan(spark, scratch_dir):
    path = f"{scratch_dir}/profile_input"
    golden_landed(spark).write.mode("overwrite").parquet(path)
    plan = profile_landed_events(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    # The input table is read by a single scan, whatever the number of columns.
    assert plan.count("FileScan parquet") == 1


def test_landed_text_forms(spark):
    df = spark.createDataFrame([(0.0,), (12.5,), (189.99,), (12345678.5,), (float("nan"),)], "price double")
    got = [r[0] for r in df.select(text_form(df, "price")).collect()]
    assert got == ["0.0", "12.5", "189.99", "12345678.5", "NaN"]


def test_landed_profile_counts(spark):
    rows = {r.column_name: r for r in profile_landed_events(golden_landed(spark)).collect()}
    assert rows["user_session"].null_count == 1 and rows["user_session"].empty_count == 1
    assert rows["brand"].null_count == 3
    assert rows["source_file"].distinct_values_count == 1
    assert rows["product_id"].id_distinct_count == 7 and rows["brand"].id_distinct_count is None
    assert rows["event_time"].min_length == 19
