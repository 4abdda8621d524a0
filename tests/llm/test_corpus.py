import pytest
from pyspark.sql.functions import input_file_name

from quarterwatch.llm.corpus import with_row_key
from tests.llm.corpora import EDGE_CASE_IDS, EDGE_CASE_TEXTS, make_documents_df
from tests.rows import collect_sorted_tuples


def test_unique_ids_are_used_as_row_keys(spark):
    assert collect_sorted_tuples(
        with_row_key(make_documents_df(spark, EDGE_CASE_TEXTS)), "key", "doc_id"
    ) == sorted((row[0],) * 2 for row in EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    ("missing_first", "expected"),
    [(False, (1, 1, 2, 2, None, None)), (True, (None, None, 1, 1, 2, 2))],
)
def test_null_and_duplicate_ids_get_unique_ascending_keys(
    spark, missing_first, expected
):
    keys, doc_ids = zip(
        *collect_sorted_tuples(
            with_row_key(make_documents_df(spark, EDGE_CASE_IDS), missing_first),
            "key",
            "doc_id",
        )
    )
    assert len(set(keys)) == len(EDGE_CASE_IDS) and doc_ids == expected


def test_key_assignment_for_duplicate_rows_is_distributed_across_tasks(spark):
    keyed_df = with_row_key(
        spark.range(4000, numPartitions=4).selectExpr("7L AS doc_id", "'same' AS text")
    )
    assert keyed_df.select("key").distinct().count() == 4000
    assert keyed_df.select(input_file_name()).distinct().count() > 1
