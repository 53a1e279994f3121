import pytest
from pyspark.sql import functions as F

from coverlens.operators.joins import as_of_lookup, lookup_join, require_unique
from coverlens.operators.numbering import (
    mark_best,
    number_rows,
    repeat_rows,
    top_ranked,
)
from tests.support import make_df, rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 6000, numPartitions=20).selectExpr(key_expr)


@pytest.fixture
def names(spark):
    return spark.range(-1, 3000).selectExpr(
        "nullif(id, -1) AS key", "string(id) AS name"
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in rows(df.groupBy(F.spark_partition_id().alias("task")).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, how):
    salted_df = lookup_join(skewed, names, ["key"], how, rows_per_slice=50)
    assert rows(salted_df) == rows(skewed.join(names, "key", how))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_salted_lookup_supports_null_safe_join(skewed, names):
    salted_df = lookup_join(skewed, names, ["key"], match_nulls=True, rows_per_slice=50)
    assert rows(salted_df.filter("key IS NULL")) == [(None, "-1")] * 2000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_spreads_hot_key_across_partitions(spark, skewed, names):
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    assert largest_partition_share(skewed.join(names, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(lookup_join(skewed, names, ["key"], rows_per_slice=50))
        < 1 / 6
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_spreads_hot_key_from_single_input_partition(spark, names):
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    facts = (
        spark.range(6000)
        .selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
        .repartition("key")
    )
    assert (
        largest_partition_share(lookup_join(facts, names, ["key"], rows_per_slice=50))
        < 1 / 6
    )


def test_small_dimension_is_broadcast(skewed, names, capsys):
    lookup_join(skewed, names, ["key"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_as_of_lookup_returns_effective_version(spark):
    versions = make_df(
        spark,
        "key string, code string, since date",
        [
            ("a", "v1", "2020-01-01"),
            ("a", "v3", "2021-01-01"),
            ("a", "v2", "2021-01-01"),
            ("a", "v9", None),
            (None, "v8", "2000-01-01"),
        ],
    )
    days = [None, "2019-12-31", "2020-01-01", "2020-12-31", "2021-01-01", "2021-01-01"]
    facts = make_df(
        spark, "key string, day date", [(None, "2020-06-01")] + [("a", d) for d in days]
    )
    joined_df = as_of_lookup(facts, versions, ["key"], at="day", valid_from="since")
    assert [row[2] for row in rows(joined_df)] == [
        None,
        None,
        None,
        "v1",
        "v1",
        "v3",
        "v3",
    ]


def test_require_unique_reports_duplicate_key(spark):
    require_unique(spark.range(3), ["id"])
    with pytest.raises(ValueError, match="'id': 2"):
        require_unique(spark.range(3).union(spark.range(2, 4)), ["id"])


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("count", [0, 1, 1000])
def test_rows_are_numbered_without_gaps_across_partitions(spark, count):
    numbered_df, total = number_rows(
        spark.range(count).repartition(7), [F.desc("id")], "no", start=10
    )
    assert total == count
    assert rows(numbered_df, "no", "id") == [
        (10 + i, count - 1 - i) for i in range(count)
    ]


def test_top_ranked_and_mark_best(spark):
    scores = make_df(
        spark, "kind string, k int, score int", [("a", 2, 9), ("a", 1, 9), ("b", 3, 1)]
    )
    assert rows(top_ranked(scores, [F.desc("score"), "k"], 2), "position", "k") == [
        (1, 1),
        (2, 2),
    ]
    flagged_df = mark_best(scores, ["kind"], "score DESC, k")
    assert rows(flagged_df, "k", "best") == [(1, True), (2, False), (3, True)]


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts = make_df(spark, "key string, n bigint", [("many", 1001), ("one", 1)])
    copies = repeat_rows(counts, "n", chunk=10)
    assert rows(copies) == [("many", i) for i in range(1, 1002)] + [("one", 1)]
    assert largest_partition_share(copies) < 1 / 3
