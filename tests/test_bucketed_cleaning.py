"""Tests for cleaning observations as they are written to a bucketed warehouse table."""

import re

from quarterwatch.plans import silver
from quarterwatch.plans.warehouse import DEFINITIONS
from quarterwatch.sources.raw_tables import RawTables
from tests.compare import assert_same_rows
from tests.rows import (
    make_df,
    make_raw_observation,
    lines,
    get_physical_plan,
    collect_sorted_tuples,
)

build_silver_observations = DEFINITIONS["silver_observations"].build


def get_shuffle_keys(df):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*?)\)", get_physical_plan(df)
        )
    ]


def test_cleaning_and_bucketing_share_one_shuffle(spark, data_dir, sql):
    cleaned_df = build_silver_observations(
        RawTables(spark, data_dir)["observations_raw"]
    )
    assert get_shuffle_keys(cleaned_df) == [["series_id"]]
    assert_same_rows(cleaned_df, sql["silver_observations"])


def test_skewed_input_is_deduplicated_before_bucketing(spark, monkeypatch):
    monkeypatch.setattr(silver, "MAX_BUCKET_ROWS", 100)
    hot_key_rows = [
        make_raw_observation("hot" + " " * (value % 5), 2020, "Q01", value)
        for value in range(101)
    ]
    cleaned_df = build_silver_observations(
        make_df(spark, "observations_raw", hot_key_rows + lines("quiet", [1, 2]))
    )
    assert get_shuffle_keys(cleaned_df) == [list(silver.OBSERVATION_KEY)]
    assert collect_sorted_tuples(cleaned_df, "series_id", "value") == [
        ("hot", 100.0),
        ("quiet", 1.0),
        ("quiet", 2.0),
    ]
