"""Recipes, dimensions and reports on small rows written for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from starling.operators import profile
from starling.operators import transforms as T
from starling.operators.union import union_fragments
from starling.plans import recipes as R
from starling.plans import warehouse as W
from starling.sources.ingest import ingest_folder, ingest_lenient
from starling.sources.store import TableStore

DAY = dt.datetime(2021, 3, 4)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def cards(spark):
    return spark.createDataFrame(
        [("U1", "Ann", 41, "Northbank", "c"), ("U1", "Ann", 41, "Northbank", "c"),
         ("U1", "Ann", 42, None, "c"), ("U2", None, None, " Summit Bank ", "c")],
        "user_id string, name string, credit_card_number bigint, issuing_bank string, "
        "source_file string")


def users(spark):
    columns = ("user_id", "creation_date", "name", "street", "state", "city", "country",
               "birthdate", "gender", "device_address", "user_type", "source_file")
    rows = [("U2", "2021-03-04T00:00:00", " Bo ", "2 Elm", "S", "C", "Viet Nam", "3/4/2021", "m",
             "aa", "basic", "u"),
            ("U1", None, "Ann", "1 Oak", "S", "C", None, "2021-02-30", "f", "bb", "premium", "u")]
    return spark.createDataFrame([*rows, rows[0]], ", ".join(f"{c} string" for c in columns))


CLEAN_USERS = [
    ("U1", None, "Ann", "1 Oak", "S", "C", "UNKNOWN", None, "f", "bb", "premium", "u"),
    ("U2", DAY, " Bo ", "2 Elm", "S", "C", "Viet Nam", DAY, "m", "aa", "basic", "u")]


def merchants(spark):
    return spark.createDataFrame(
        [("M2", DAY, "Shop", None, "S", "C", "Viet Nam", "(555) 010-0199", "m"),
         ("M1", None, "Stall", "1 Oak", "S", "C", "Peru", None, "m")],
        "merchant_id string, creation_date timestamp_ntz, name string, street string, "
        "state string, city string, country string, contact_number string, source_file string")


def staff(spark):
    return spark.createDataFrame(
        [(0, "S1", "Ann", "junior ", "1 Oak", "S", "C", "Viet Nam", "n/a", "2021-03-04 00:00:00", "s"),
         (7, "S1", "Ann", "junior ", "1 Oak", "S", "C", "Viet Nam", "n/a", "2021-03-04 00:00:00", "s")],
        "row_index bigint, staff_id string, name string, job_level string, street string, "
        "state string, city string, country string, contact_number string, creation_date string, "
        "source_file string")


def campaigns(spark):
    return spark.createDataFrame(
        [('0\tCAMPAIGN2\tflash\t"Big day"\t10pct', "c"), ('0\tCAMPAIGN2\tflash\t"Big day"\t10pct', "d"),
         ("1\tCAMPAIGN1\tplain\t5%", "c")], "campaign_line string, source_file string")


def test_cards_and_users(spark):
    assert rows_of(R.clean_user_credit_card(cards(spark))) == [
        ("U1", "Ann", 41, "NORTH BANK", "c"), ("U1", "Ann", 42, "UNKNOWN", "c"),
        ("U2", "UNKNOWN", None, " SUMMIT BANK ", "c")]
    cleaned = R.clean_user_data(users(spark))
    assert rows_of(cleaned) == CLEAN_USERS
    assert cleaned.columns[:2] == ["USER_ID", "CREATION_DATE"]


def test_a_table_without_a_recipe_is_filled_after_its_dates(spark):
    assert rows_of(R.clean_default(users(spark))) == CLEAN_USERS
    assert R.recipe_for("customer", "customer_extra") is R.clean_default
    assert R.recipe_for("customer", "user_data_2") is R.clean_user_data


def test_jobs(spark):
    jobs = spark.createDataFrame([(0, "U1", "Bus driver", None, "j"), (1, "U1", "Bus driver", None, "j")],
                                 "row_index bigint, user_id string, job_title string, "
                                 "job_level string, source_file string")
    assert rows_of(R.clean_user_job(jobs)) == [("U1", "Bus driver", "UNKNOWN", "j")]


def test_merchants_and_staff(spark):
    assert rows_of(R.clean_merchant_data(merchants(spark))) == [
        ("M1", None, "Stall", "1 Oak", "S", "C", "Peru", None, "m"),
        ("M2", DAY, "Shop", "UNKNOWN", "S", "C", "Viet Nam", 5550100199, "m")]
    assert rows_of(R.clean_staff_data(staff(spark))) == [
        ("S1", "Ann", "junior ", "1 Oak", "S", "C", "Vietnam", None, DAY, "s")]


def test_campaigns_and_their_use(spark):
    cleaned = R.clean_campaign_data(campaigns(spark))
    assert cleaned.columns == ["CAMPAIGN_ID", "CAMPAIGN_NAME", "CAMPAIGN_DESCRIPTION", "DISCOUNT"]
    found = {r[0]: tuple(r)[2:] for r in cleaned.collect()}
    assert found == {"CAMPAIGN2": ("Big day", 0.1), "CAMPAIGN1": ("UNKNOWN", 0.05)}
    uses = spark.createDataFrame(
        [(0, "3/4/2021", None, "O1", "5 days", None, "t"), (1, None, "C1", "O2", None, 1, "t")],
        "row_index bigint, transaction_date string, campaign_id string, order_id string, "
        "estimated_arrival string, availed bigint, source_file string")
    cleaned = R.clean_campaign_transactions(uses)
    assert cleaned.columns == ["TRANSACTION_DATE", "CAMPAIGN_ID", "ORDER_ID", "AVAILED", "SOURCE_FILE",
                               "ESTIMATED_ARRIVAL_DAYS"]
    assert rows_of(cleaned) == [(None, "C1", "O2", 1, "t", 0),
                                (DAY.date(), "UNKNOWN", "O1", None, "t", 5)]


def test_dimensions_are_numbered_by_natural_key(spark):
    profiles = W.join_user_profile(R.clean_user_data(users(spark)),
                                   R.clean_user_credit_card(cards(spark)))
    dims = {"dim_user": W.dim_user(profiles),
            "dim_merchant": W.dim_merchant(R.clean_merchant_data(merchants(spark))),
            "dim_staff": W.dim_staff(R.clean_staff_data(staff(spark))),
            "dim_campaign": W.dim_campaign(R.clean_campaign_data(campaigns(spark)))}
    assert [(r.USER_REFERENCE_NUMBER, r.USER_ID, r.USER_CREDIT_CARD_NUMBER, r.USER_ISSUING_BANK,
             r.USER_JOB_TITLE) for r in dims["dim_user"].orderBy("USER_REFERENCE_NUMBER").collect()] == [
        (1, "U1", 41, "NORTH BANK", None), (2, "U1", 42, "UNKNOWN", None),
        (3, "U2", None, " SUMMIT BANK ", None)]
    assert rows_of(dims["dim_merchant"]) == [
        (1, "M1", "Stall", "1 Oak", "C", "S", "Peru", None, None),
        (2, "M2", "Shop", "UNKNOWN", "C", "S", "Viet Nam", 5550100199, DAY)]
    assert rows_of(dims["dim_staff"]) == [
        (1, "S1", "Ann", "junior ", "1 Oak", "C", "S", "Vietnam", None, DAY)]
    assert [tuple(r)[:2] + (r.CAMPAIGN_DISCOUNT,) for r in
            dims["dim_campaign"].orderBy("CAMPAIGN_REFERENCE_NUMBER").collect()] == [
        (-1, "CAMPAIGN00000", 0.0), (1, "CAMPAIGN1", 0.05), (2, "CAMPAIGN2", 0.1)]
    assert rows_of(W.unknown_members(dims)) == [
        ("dim_campaign", -1, "CAMPAIGN00000", "No Campaign", "No Campaign", 0.0)]
    assert rows_of(W.check_keys(dims)) == [
        ("dim_campaign", 3, 0, 0, 0, 0, True), ("dim_merchant", 2, 0, 0, 0, 0, True),
        ("dim_staff", 1, 0, 0, 0, 0, True), ("dim_user", 3, 0, 0, 0, 1, True)]


def test_broken_keys_fail_the_check(spark):
    broken = spark.createDataFrame([(1, "M1"), (1, "M2"), (None, "M2"), (3, None)],
                                   "MERCHANT_REFERENCE_NUMBER bigint, MERCHANT_ID string")
    assert rows_of(W.check_keys({"dim_merchant": broken})) == [("dim_merchant", 4, 1, 1, 1, 1, False)]


def test_money_dates_and_types_are_reported(spark):
    df = spark.createDataFrame([("12", "2021-02-30", 1), ("£3", None, 2)],
                               "price string, day string, n bigint")
    assert rows_of(T.detect_currency(df)) == [("day", False), ("price", True)]
    assert rows_of(profile.bad_dates(df, "t")) == [("t", "day", True), ("t", "n", False),
                                                   ("t", "price", False)]
    assert rows_of(profile.data_types(df, "t")) == [
        ("t", "day", "string"), ("t", "n", "bigint"), ("t", "price", "string")]
    dates = spark.createDataFrame([("2021-03-04 05:06:07",), ("2021-02-31",)], "transaction_date string")
    assert rows_of(T.parse_transaction_date(dates)) == [(None,), (DAY.date(),)]


def test_fragments_are_stacked_by_column_name(spark):
    first = spark.createDataFrame([(1, "x"), (1, "x")], "a bigint, b string")
    second = spark.createDataFrame([("y", 2.5)], "b string, a double")
    stacked = union_fragments({"t_2": second, "t_1": first})
    assert stacked.columns == ["a", "b", "original_table_name"]
    assert rows_of(stacked) == [(1.0, "x", "t_1"), (1.0, "x", "t_1"), (2.5, "y", "t_2")]
    with pytest.raises(ValueError):
        union_fragments({"t_1": first, "t_2": second.drop("a")})


def test_a_folder_with_a_broken_file(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "Order Data-1.csv").write_text("a,b\n1,x\n2,y\n")
    (feed / "notes.txt").write_text("skip me")
    (feed / "OLD.CSV").write_text("a\n1\n")
    store = TableStore(spark, str(tmp_path / "store"))
    assert rows_of(ingest_folder(spark, str(feed), store, "strict")) == [
        ("order_data_1", "Order Data-1.csv", 2, 3)]
    (feed / "bad.json").write_text("{not json")  # damaged on purpose
    with pytest.raises(Exception):
        ingest_folder(spark, str(feed), store, "strict")
    assert rows_of(ingest_lenient(spark, str(feed), store, "lenient")) == [
        ("OLD.CSV", "skipped", None, None), ("Order Data-1.csv", "loaded", "order_data_1", 2),
        ("bad.json", "failed", None, None), ("notes.txt", "skipped", None, None)]
    assert rows_of(store.read("lenient", "order_data_1")) == [
        (1, "x", "Order Data-1.csv"), (2, "y", "Order Data-1.csv")]
