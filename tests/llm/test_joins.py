from pyspark.sql import functions as F

from fleetmart.llm.joins import join_lookup, find_rows_with_duplicate_keys
from tests.compare import assert_rows_equal
from tests.llm.corpus import assert_other_columns_preserved, documents


def test_returns_duplicate_key_rows_with_group_aggregates(spark):
    rows = [
        *(("hot", n) for n in range(5, 500)),
        ("pair", 3),
        ("pair", 3),
        ("unnamed", None),
    ]
    rows += [("unnamed", 8), ("alone", 1), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "key string, doc_id long")
    aggregates = {"hot": (495, 5), "pair": (2, 3), "unnamed": (2, 8)}
    assert_rows_equal(
        find_rows_with_duplicate_keys(df, "key", least=F.min("doc_id")),
        [(key, doc_id, *aggregates[key]) for key, doc_id in rows if key in aggregates],
    )


def test_skewed_key_is_spread_across_partitions_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS doc_id"
    )
    partition_counts_df = (
        find_rows_with_duplicate_keys(skewed_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 3000 and max_partition_rows < 750


def test_join_lookup_adds_values_and_preserves_all_rows(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, None)], clashing=True
    )
    lookup_df = spark.createDataFrame([(1, 7), (3, 8), (None, 9)], "key long, note int")
    joined_df = join_lookup(docs_df, F.col("doc_id"), lookup_df, "found")
    assert_rows_equal(
        joined_df.select("doc_id", "found"), [(1, 7), (1, 7), (2, None), (None, None)]
    )
    assert_other_columns_preserved(joined_df)
