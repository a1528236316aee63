"""CSV exports read as text and typed, and the profile of the text read."""

import datetime as dt
import os

import pytest

from clickmarts.operators.profile import profile_columns
from clickmarts.plans import gold, silver
from clickmarts.sources.csv_events import read_event_csv, read_text_csv

# The hand-made fixture as an export file (empty field = missing value).
GOLDEN_CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-10-01 00:00:00 UTC,view,1,10,tech.audio.headset,acme,100.00,1,s1
2019-10-01 00:00:05 UTC,cart,1,10,tech.audio.headset,acme,100.00,1,s1
2019-10-01 00:00:09 UTC,purchase,1,10,tech.audio.headset,acme,80.00,1,s1
2019-10-01 23:59:59 UTC,view,2,20,tech.phone,,50.00,2,s2
2019-10-02 00:00:00 UTC,purchase,2,20,tech.phone,,50.00,2,s2
2019-10-02 08:00:00 UTC,view,3,30,,bolt,10.00,1,s3
2019-10-02 08:00:00 UTC,view,3,30,,bolt,10.00,1,s3
2019-10-02 09:00:00 UTC,view,4,40,home.kitchen.oven.gas,bolt,20.00,3,s4
2019-10-02 09:00:01 UTC,remove_from_cart,5,50,toys,bolt,,4,s4
2019-10-03 10:00:00 UTC,purchase,6,20,,core,5.00,5,
2019-10-03 11:00:00 UTC,purchase,2,20,tech.phone,,50.00,5,""
2019-10-03 12:00:00 UTC,view,,10,tech.audio.headset,acme,100.00,2,s5
"""

PROFILE = {
    "event_time": (12, 11, None, 23, 23, 0, 0, 0),
    "event_type": (12, 4, None, 4, 16, 0, 0, 0),
    "product_id": (12, 7, 7, 1, 1, 1, 0, 0),
    "category_id": (12, 5, 5, 2, 2, 0, 0, 0),
    "category_code": (12, 5, None, 4, 21, 3, 0, 0),
    "brand": (12, 4, None, 4, 4, 3, 0, 0),
    "price": (12, 7, None, 4, 6, 1, 0, 0),
    "user_id": (12, 5, 5, 1, 1, 0, 0, 0),
    "user_session": (12, 6, None, 2, 2, 2, 0, 0),
}


@pytest.fixture(scope="module")
def export_dir(scratch_dir):
    folder = os.path.join(scratch_dir, "csv_exports", "2019")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "2019-Oct.csv"), "w") as handle:
        handle.write(GOLDEN_CSV)
    with open(os.path.join(folder, "notes.txt"), "w") as handle:
        handle.write("not an export")
    return os.path.dirname(folder)


def test_profile_of_text_read(spark, export_dir):
    rows = {r.column_name: tuple(r)[1:] for r in profile_columns(read_text_csv(spark, export_dir)).collect()}
    assert rows == PROFILE


def test_typed_read_feeds_the_reports(spark, export_dir):
    raw = read_event_csv(spark, export_dir)
    assert raw.count() == 12
    events = silver.valid_events(raw)
    days = [tuple(r) for r in gold.gold_high_traffic_days(events).collect()]
    assert days == [(dt.date(2019, 10, 2), 5), (dt.date(2019, 10, 1), 4), (dt.date(2019, 10, 3), 1)]
    top = [tuple(r) for r in gold.gold_most_popular_brand(events, silver.silver_product(raw)).collect()]
    assert top == [("acme", 2, 2, 2, 540.0)]
