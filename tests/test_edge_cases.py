"""A small hand-made warehouse with every awkward case, and its expected tables
worked out by hand. All names, ids and texts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from reviewmart.plans import locations
from reviewmart.plans.warehouse import Warehouse
from reviewmart.schemas import ATTRIBUTES, BUSINESS_SCHEMA, CHECKIN_SCHEMA, COMPLIMENT_COLUMNS, REVIEW_SCHEMA, TIP_SCHEMA
from reviewmart.schemas import USER_SCHEMA


def _business(bid, city, address, categories, parking, attributes=True):
    attrs = None
    if attributes:
        values = {a: None for a in ATTRIBUTES}
        values.update(BusinessParking=parking, WiFi="u'no'", Alcohol="'full_bar'", BikeParking="True",
                      RestaurantsPriceRange2="2", Ambience="{'romantic': False, u'casual': True, 'divey': None}")
        attrs = Row(**values)
    return (bid, f"name {bid}", address, city, "ST", "12345", 1.0, 2.0, 4.0, 3, 1, attrs, categories,
            Row(Monday="9:30-17:0", Tuesday="0:0-0:0", Wednesday=None, Thursday="22:0-2:0", Friday="x",
                Saturday=None, Sunday=None))


def _user(uid, friends, elite, counter, hot, cool, funny, useful):
    counters = {c: counter for c in COMPLIMENT_COLUMNS}
    counters["compliment_hot"] = hot
    return (uid, f"First {uid}", 5, "2015-03-04 10:00:00", useful, funny, cool, elite, friends, 2, 4.5,
            *[counters[c] for c in COMPLIMENT_COLUMNS])


@pytest.fixture(scope="module")
def wh(spark):
    businesses = spark.createDataFrame(
        [
            _business("b1", "Lyon", "1 Rue A", "Bars, Food", "{'garage': True, 'lot': None}"),
            _business("b2", "Lyon", "1 Rue A", "Food,Food , ", "{}"),
            _business("b3", "Paris", "2 Rue B", None, None, attributes=False),
            _business("b1", "Lyon", "1 Rue A", "Bars, Food", "{'garage': True, 'lot': None}"),  # repeated line
        ],
        BUSINESS_SCHEMA,
    )
    users = spark.createDataFrame(
        [
            _user("u1", "u2, u3, u2", "2019,20,20", 1, 1, 1, 2, 3),
            _user("u2", "u1", "", 0, None, 0, 0, 0),
            _user("u3", "None", None, 0, 0, 0, 0, 0),
        ],
        USER_SCHEMA,
    )
    checkins = spark.createDataFrame(
        [
            ("b1", "2021-12-31 09:00:00, 2021-12-31 18:30:00, 2022-01-01 10:00:00"),
            ("b2", None),
            ("b3", ""),
            ("bx", "2022-01-01 08:00:00"),
            ("by", "2022-01-01 09:00:00,2019-02-30 10:00:00"),
        ],
        CHECKIN_SCHEMA,
    )
    reviews = spark.createDataFrame(
        [
            ("r1", "u1", "b1", 5.0, " 2", 1, 0, "great", "2022-01-01 12:00:00"),
            ("r2", "u2", "b1", 4.0, "1.0", 0, 0, "good", " 2022-01-03 12:00:00"),
            ("r3", "u1", "b2", 2.0, "None", None, None, None, "2022-01-03T13:00:00"),
            ("r4", "ux", "b1", 1.0, "1", 0, 0, "bad", "2022-02-01 12:00:00"),
            ("r5", "u1", "bx", 1.0, "1", 0, 0, "bad", "2022-02-02 12:00:00"),
            ("r6", "u2", "b2", None, "", 0, 0, "", "2017-02-29 12:00:00"),
            ("r1", "u1", "b1", 5.0, " 2", 1, 0, "great", "2022-01-01 12:00:00"),
        ],
        REVIEW_SCHEMA,
    )
    tips = spark.createDataFrame(
        [("b1", " 3", "2022-03-01 10:00:00", 'say "hi", then\nleave', "u1"), ("b1", "x", "soon", None, "u9")],
        TIP_SCHEMA,
    )
    return Warehouse({"businesses": businesses, "users": users, "checkins": checkins, "reviews": reviews,
                      "tips": tips})


def test_friend_edges_keep_repeats(wh):
    rows = sorted(tuple(r) for r in wh.staged["staged_friends"].collect())
    assert rows == [("u1", "u2"), ("u1", "u2"), ("u1", "u3"), ("u2", "u1")]


def test_elite_years_keep_split_tokens(wh):
    rows = sorted(tuple(r) for r in wh.staged["staged_elite"].collect())
    assert rows == [("u1", 20), ("u1", 20), ("u1", 2019)]


def test_user_counts(wh):
    got = {r.user_id: (r.friend_count, r.elite_year_count, r.compliment_count, r.reaction_count)
           for r in wh.dim_user.collect()}
    assert got == {"u1": (3, 3, 11, 6), "u2": (1, 0, None, 0), "u3": (0, 0, 0, 0)}


def test_locations_are_not_merged(wh):
    assert wh.dim_location.count() == 3
    keys = {r.business_id: r.location_key for r in wh.dim_location.collect()}
    assert keys == {r.business_id: r.business_key for r in wh.dim_business.collect()}


def test_checkin_fact(wh):
    rows = sorted(((r.business_id or ""), r.date_key or 0, r.visit_count) for r in wh.fact_checkin.collect())
    assert rows == [("", 0, 1), ("", 20220101, 2), ("b1", 20211231, 2), ("b1", 20220101, 1), ("b3", 0, 1)]
    assert wh.fact_checkin.select("checkin_key").distinct().count() == 5


def test_review_fact_keeps_known_reviews(wh):
    got = {r.review_id: (r.date_key, r.useful) for r in wh.fact_review.collect()}
    assert got == {"r1": (20220101, 2), "r2": (20220103, None), "r3": (20220103, None), "r6": (None, None)}


def test_calendar(wh):
    got = {r.date: (r.date_key, r.year, r.week, r.iso_year) for r in wh.dim_date.collect()}
    assert got == {
        dt.date(2021, 12, 31): (20211231, 2021, 52, 2021),
        dt.date(2022, 1, 1): (20220101, 2022, 52, 2021),
        dt.date(2022, 1, 3): (20220103, 2022, 1, 2022),
    }


def test_tip_fact(wh):
    rows = wh.fact_tip.collect()
    assert len(rows) == 1
    assert (rows[0].compliment_count, rows[0].date_key, rows[0].text) == (3, 20220301, 'say "hi", then\nleave')


def test_attributes_cleaned(wh):
    got = {r.business_id: r for r in wh.dim_attributes.collect()}
    b1 = got["b1"]
    assert b1.WiFi is None and b1.Alcohol == "full_bar" and b1.BikeParking is True
    assert b1.RestaurantsPriceRange2 == 2
    assert b1.BusinessParking == {"garage": True, "lot": None}
    assert b1.Ambience == {"romantic": False, "casual": True, "divey": None}
    assert got["b2"].BusinessParking == {}
    assert got["b3"].BusinessParking is None and got["b3"].BikeParking is None


def test_location_questions(wh):
    top = sorted((r.city, r.business_id, r.avg_stars, r.rank)
                 for r in locations.top_businesses_per_location(wh.fact_review, wh.businesses).collect())
    assert top == [("Lyon", "b1", 4.5, 1), ("Lyon", "b2", 2.0, 2)]
    parking = {r.city: r.parking_count for r in locations.parking_per_location(wh.businesses).collect()}
    assert parking == {"Lyon": 1, "Paris": 0}
    cats = {r.city: r.category_count for r in locations.categories_per_location(wh.businesses).collect()}
    assert cats == {"Lyon": 2, "Paris": 0}
    visitors = {r.city: (r.visit_count, r.reviewer_count)
                for r in locations.visitors_per_location(wh.fact_checkin, wh.fact_review, wh.businesses).collect()}
    assert visitors == {"Lyon": (3, 2), "Paris": (1, 0)}


def test_weekly_hours(wh):
    from reviewmart.plans.businesses import business_weekly_hours

    got = {r.business_id: (r.open_days, r.weekly_minutes) for r in business_weekly_hours(wh.businesses).collect()}
    # 9:30-17:0 is 450 minutes, 0:0-0:0 is 1440, 22:0-2:0 wraps to 240; "x" is unparseable.
    assert got == {"b1": (3, 2130), "b2": (3, 2130), "b3": (3, 2130)}


def test_staged_dates(spark):
    df = spark.createDataFrame(
        [("2014",), (" 2016-02-29 10:00:00 ",), ("2016-02-30 11:00:00",), ("n/a",), ("",), (None,),
         ("2020-05-06T07:08:09",), ("2020-05-06x",)],
        "member_since string",
    )
    from reviewmart.functions import parse_staged_date

    got = [r[0] for r in df.select(parse_staged_date("member_since", bare_year=True)).collect()]
    assert got == [dt.date(2014, 1, 1), dt.date(2016, 2, 29), None, None, None, None, dt.date(2020, 5, 6), None]
