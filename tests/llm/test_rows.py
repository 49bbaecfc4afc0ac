from careroll.llm import rows
from careroll.llm.rows import first_copy_key, add_row_keys, key_and_measure_rows
from careroll.operators import skew
from tests.llm.support import documents, make_edge_case_rows, get_physical_plan
from tests.support import assert_rows, collect_tuples


def test_duplicate_rows_get_unique_keys_with_or_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_TASK", 10)
    df = documents(
        spark, make_edge_case_rows() + [(8, "ten", "a")] * 10 + [(9, "many", "a")] * 35
    )
    keyed_df, row_stats_df = key_and_measure_rows(df)
    keyed_rows = keyed_df.collect()
    assert len({row.key for row in keyed_rows}) == df.count()
    assert_rows(keyed_df.select("row.*"), collect_tuples(df))
    assert_rows(row_stats_df, [(row.key,) for row in keyed_rows])
    first_copies_df = keyed_df.filter(keyed_df.key == first_copy_key(keyed_df.key))
    assert_rows(first_copies_df.select("row.*"), collect_tuples(df.distinct()))

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert_rows(add_row_keys(df.repartition(5)), list(map(tuple, keyed_rows)))


def test_unique_rows_are_keyed_without_shuffle(spark):
    assert "Exchange" not in get_physical_plan(add_row_keys(spark.range(100)))
