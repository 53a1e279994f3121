from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coverlens.operators import (
    correlation,
    date_columns,
    distributions,
    grouping,
    profiling,
    quantiles,
    reshape,
)
from coverlens.operators.correlation import correlate_columns, correlate_with_targets
from coverlens.operators.encoding import level_totals
from coverlens.plans.loading import infer_date_columns
from tests.support import parse_date, make_df, rows, write_source

NAN = float("nan")


def make_single_column_df(spark, data_type, values):
    return make_df(spark, f"x {data_type}", [(value,) for value in values])


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("count", [2, 7, 3000])
def test_quartiles_are_exact_when_one_value_dominates(spark, count):
    values = np.random.default_rng(count).normal(size=count)
    values[::3] = 0.25
    ((_, *actual),) = rows(
        quantiles.describe_numbers(
            make_single_column_df(spark, "double", values), ["x"]
        )
    )
    expected = [
        count,
        values.mean(),
        values.std(ddof=1),
        *np.percentile(values, range(0, 101, 25)),
    ]
    assert actual == pytest.approx(expected, rel=1e-12)


def test_describe_numbers_handles_single_value_and_all_missing_columns(spark):
    df = make_df(spark, "one decimal(9,2), none double", [("0.10", None), (None, NAN)])
    assert rows(quantiles.describe_numbers(df, df.columns)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 0.1, None, *[0.1] * 5),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    amounts = ["-0.21", "-0.20", "0.10", "0.20", "0.20", "0.20", "0.30", "0.60", "0.61"]
    box_stats = quantiles.box_statistics(
        make_single_column_df(spark, "decimal(9,2)", amounts), ["x"]
    ).first()
    assert tuple(box_stats) == ("x", 0.1, 0.2, 0.3, -0.2, 0.6, 1, 1)


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([1, 2, 3, 4, 5], {"XS": 2, "S": 1, "M": 1, "L": 1}),
        ([7, 7, 7, 9], {"XS": 3, "L": 1}),
    ],
)
def test_quartile_buckets_include_upper_bound(spark, values, sizes):
    df = make_single_column_df(spark, "int", values).selectExpr("x", "1 AS hit")
    buckets_df = quantiles.rates_by_quartile(df, ["x"], {"rate": "hit"})
    assert dict(rows(buckets_df, "size_class", "rows")) == sizes


@pytest.mark.parametrize(
    ("kind", "values", "counts"),
    [
        (
            "decimal(9,2)",
            ["0.00", "0.03", "0.07", "0.10", None],
            {1: 1, 4: 1, 8: 1, 10: 1},
        ),
        ("double", [0.0, 0.95, 1.0, NAN], {1: 1, 10: 2}),
        ("int", [4, 4], {6: 2}),
    ],
)
def test_histogram_bins(spark, kind, values, counts):
    bins = rows(
        distributions.histogram(make_single_column_df(spark, kind, values), ["x"]),
        "bin_no",
        "rows",
    )
    assert bins == [(bin_no, counts.get(bin_no, 0)) for bin_no in range(1, 11)]


def test_kernel_density_covers_empty_ranges_and_skips_constant_groups(spark):
    values = np.append(np.random.default_rng(1).normal(size=3000), 1000.0)
    records = [(None, value) for value in [*values, NAN]] + [("flat", 1.0)] * 3
    curve = distributions.kernel_density(
        make_df(spark, "g string, x double", records), "x", ["g"], 50
    )
    curve = curve.toPandas().sort_values("point_no")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(values.min(), values.max(), 50)[:, None] - values) / bandwidth
    expected = np.exp(-(z**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert curve.g.isna().all() and (curve.density == 0).any()
    assert curve.density.to_numpy() == pytest.approx(expected, rel=1e-9, abs=1e-300)


def test_nan_is_missing_but_empty_string_is_not(spark):
    df = make_df(spark, "a double, b string", [(NAN, ""), (None, "NA"), (1.0, "x")])
    assert rows(profiling.profile_missing_values(df)) == [
        ("a", 3, 2, 66.7, 1),
        ("b", 3, 0, 0.0, None),
    ]


def test_describe_text_breaks_mode_ties_by_smallest_value(spark):
    df = make_df(spark, "a string, b string", [("y", None), ("x", None), (None, None)])
    assert rows(profiling.describe_text(df)) == [
        ("a", 2, 2, "x", 1, 0.5),
        ("b", 0, 0, None, 0, None),
    ]


@pytest.mark.parametrize(
    ("name", "levels"), [("n", ["1", "10", "1"]), ("t", ["a", "b", "a"])]
)
def test_compare_missing_handles_numeric_only_or_string_only_columns(
    spark, name, levels
):
    df = make_df(
        spark, "gap int, n int, t string", [(1, 1, "a"), (1, 5, "b"), (None, 9, "a")]
    )
    comparison_df = profiling.compare_missing(df, "gap", [name])
    assert rows(comparison_df, "gap_missing", "level", "share") == list(
        zip([False, False, True], levels, [0.5, 0.5, 1.0], strict=True)
    )


def test_correlations_use_pairwise_complete_rows(spark):
    df = make_df(
        spark,
        "a int, b int, constant double, empty int",
        [(1, 2, 0.1, None), (2, 4, 0.1, None), (3, 6, 0.1, None), (9, None, 0.1, None)],
    ).repartition(3)
    by_pair = {row[:2]: row[2:] for row in rows(correlate_columns(df, df.columns))}
    assert len(by_pair) == 6
    assert by_pair["a", "b"] == (3, pytest.approx(1), True)
    assert by_pair["a", "constant"] == (4, None, False)
    assert by_pair["a", "empty"] == (0, None, False)
    features_df = df.selectExpr("a", "b AS z", "-b AS minus", "constant")
    ranked_df = correlation.top_correlations(
        correlate_with_targets(features_df, features_df.columns[1:], ["a"])
    )
    assert rows(ranked_df, "position", "feature") == [(1, "minus"), (2, "z")]


def test_correlations_are_stable_with_large_offsets_and_outliers_in_incomplete_rows(
    spark,
):
    noise = np.random.default_rng(0).normal(size=(2, 500))
    a, b = 1e9 + noise[0], noise.sum(axis=0)
    df = make_df(spark, "a double, b double", [*zip(a, b, strict=True), (1e18, None)])
    (actual,) = rows(correlate_columns(df.repartition(7), df.columns), "correlation")
    assert actual == (pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-8),)


def test_correlate_levels_handles_high_cardinality_columns(spark):
    code_expr = "if(id < 100, 'hit', string(id)) AS code"
    df = spark.range(8000).selectExpr(code_expr, "int(id < 200) AS target")
    correlations_df = correlation.correlate_levels(
        level_totals(df, ["code"], ["target"], {}), ["target"]
    )
    expected = np.corrcoef(np.arange(8000) < 100, np.arange(8000) < 200)[0, 1]
    assert correlations_df.count() == 7900
    (top_row,) = rows(correlation.top_correlations(correlations_df, 1))
    assert top_row == ("target", 1, "code_hit", pytest.approx(expected))


def test_group_apply_drops_null_keys_and_supports_registered_udafs(spark):
    @F.pandas_udf("double")
    def span(values: pd.Series) -> float:
        return values.max() - values.min()

    spark.udf.register("span", span)
    df = make_df(
        spark,
        "key string, x int",
        [("a", 1), ("a", 1), ("a", 4), ("b", None), (None, 7)],
    )
    summary_df = grouping.group_apply(
        df, ["key"], {"x": ["sum", "mean", "nunique", "max"]}
    )
    assert summary_df.columns == ["key", "sum_x", "mean_x", "nunique_x", "max_x"]
    assert rows(summary_df) == [("a", 6, 2.0, 2, 4), ("b", 0, None, 0, None)]
    assert rows(grouping.group_apply(df, ["key"], {"x": ["span"]})) == [
        ("a", 3.0),
        ("b", None),
    ]
    shares = rows(grouping.value_shares(df, ["key"]), "value", "rows", "share")
    assert shares == [(None, 1, 0.2), ("a", 3, 0.6), ("b", 1, 0.2)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "groupings",
    [
        {"coarse": ["a"], "fine": ["b", "a"], "apart": ["c"]},
        {
            "ab": ["a", "b"],
            "bc": ["b", "c"],
            "abc": ["a", "b", "c"],
            "again": ["b", "a"],
        },
        {"total": [], "a": ["a"], "counted": ["a", "x"]},
    ],
)
@pytest.mark.parametrize(
    "aggregates",
    [
        {"x": ["count", "nunique"], "c": ["sum", "mean", "median"]},
        {"x": ["nunique"], "c": ["nunique"]},
        {"x": ["max"]},
    ],
)
def test_grouping_sets_match_separate_group_bys_with_nulls_and_duplicates(
    spark, groupings, aggregates
):
    records = list(
        product(["", "k", None], ["u", "v", None], [1, 2, None], [7, 8, 9, None])
    )
    df = make_df(
        spark, "a string, b string, c int, x int", records[::5] * 2 + records[::7]
    )
    summaries = [
        grouping.group_apply(df, keys, aggregates).withColumn("breakdown", F.lit(name))
        for name, keys in groupings.items()
    ]
    actual_df = grouping.aggregate_grouping_sets(
        df, groupings, aggregates, partitions=3
    )
    assert rows(actual_df) == rows(reshape.union_by_name(summaries), *actual_df.columns)


def test_union_by_name_and_distinct_values_across_columns(spark):
    union_df = reshape.union_by_name(
        [make_df(spark, "a int", [(1,)]), make_df(spark, "b int", [(1,)])]
    )
    assert rows(union_df) == [(None, 1), (1, None)]
    assert rows(reshape.distinct_values(union_df, ["a", "b"], "v")) == [(None,), (1,)]


@pytest.mark.parametrize(
    "bad", ["", "open", "9999-12-31", "2020-02-30", "01.01.2020", None]
)
def test_invalid_date_becomes_null_and_invalid_end_date_is_open_ended(spark, bad):
    df = make_df(
        spark,
        "paid_until string, end_date string, SignDate timestamp_ntz, amount decimal(4,1)",
        [(bad, bad, "2020-05-06 07:08:09", "1.5")],
    )
    assert rows(date_columns.coerce_by_name(df)) == [
        (None, parse_date("2099-12-21"), parse_date("2020-05-06"), Decimal("1.5"))
    ]
    assert (
        dict(date_columns.coerce_by_name(df, ["until"]).dtypes)["end_date"] == "string"
    )


def test_date_inference_casts_only_fully_parseable_columns(spark, tmp_path):
    prices = [
        {"tariff_code": "T", "start_date": "2020-03", "end_date": "2020-12-31"},
        {"tariff_code": "T", "start_date": "02.01.2020", "end_date": "open"},
        {"tariff_code": "T"},
    ]
    inference_df = infer_date_columns(
        spark, write_source(tmp_path, premium_definitions=prices)
    )
    earliest = parse_date("2020-01-02")
    latest = parse_date("2020-03-01")
    assert rows(inference_df.where("is_date"), "column_name", "earliest", "latest") == [
        ("start_date", earliest, latest)
    ]
    assert rows(spark.table("premium_definitions_typed"), "start_date", "end_date") == [
        (None, None),
        (earliest, "open"),
        (latest, "2020-12-31"),
    ]
