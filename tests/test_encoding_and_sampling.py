from collections import Counter

import pytest

from coverlens.operators import encoding
from coverlens.operators.encoding import FrequencyEncoder, OneHotEncoder
from coverlens.operators.resampling import Resampler
from coverlens.operators.scaling import Scaler
from coverlens.operators.splitting import (
    expanding_window_folds,
    split_at_random,
    split_in_order,
    profile_splits,
    stratified_folds,
)
from coverlens.plans import preparation
from coverlens.plans.reporting import read_report
from tests.support import make_df, rows


def levels(spark, values):
    return make_df(spark, "id int, c string", enumerate(values))


def test_reloaded_frequency_encoder_uses_training_frequencies(spark, folder):
    FrequencyEncoder.fit(levels(spark, ["a", "a", "a", None]), ["c"]).save(folder)
    encoder = FrequencyEncoder.load(folder)
    test_df = levels(spark, ["a", "unseen", None])
    assert rows(encoder.transform(test_df)) == [(0, 0.75), (1, 0.0), (2, 0.25)]
    assert rows(encoder.transform(test_df, drop_unseen=["c"])) == [(0, 0.75), (2, 0.25)]


def test_one_hot_groups_rare_levels_except_reference_level(spark, folder):
    train_df = levels(spark, ["A", "rare", None, *["m"] * 4, *["n"] * 3])
    OneHotEncoder.fit(train_df, ["c"], fold_into={"c": "XX"}, rare_share=0.3).save(
        folder
    )
    encoded = OneHotEncoder.load(folder).transform(
        levels(spark, ["A", "n", "rare", "new", None])
    )
    assert encoded.columns == ["id", "c_XX", "c_m", "c_n"]
    assert rows(encoded) == [
        (0, 0, 0, 0),
        (1, 0, 0, 1),
        (2, 1, 0, 0),
        (3, 1, 0, 0),
        (4, 0, 0, 0),
    ]


def test_one_hot_column_names_are_parquet_safe(spark, folder):
    edge_cases_df = levels(spark, ["", "XX", "xx", "a.`b`", "it's ${x}"])
    OneHotEncoder.fit(edge_cases_df, ["c"]).transform(edge_cases_df).write.parquet(
        folder.path
    )
    assert [sum(row[1:]) for row in rows(spark.read.parquet(folder.path))] == [
        0,
        1,
        1,
        1,
        1,
    ]


def test_one_hot_raises_when_column_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_ONE_HOT_COLUMNS", 2)
    with pytest.raises(ValueError, match="FrequencyEncoder"):
        OneHotEncoder.fit(levels(spark, "abc"), ["c"])


@pytest.mark.parametrize(
    ("fit", "outside", "gap"), [(Scaler.min_max, 2, 0.5), (Scaler.standard, 3, 0)]
)
def test_scalers_round_trip_and_do_not_clip(spark, folder, fit, outside, gap):
    schema = "x int, constant double, empty int"
    fit(
        make_df(spark, schema, [(0, 0.1, None), (10, 0.1, None)]),
        ["x", "constant", "empty"],
    ).save(folder)
    scaler = Scaler.load(folder)
    test_df = make_df(spark, schema, [(20, 0.1, 5), (None, 1.1, None)])
    assert rows(scaler.transform(test_df)) == [(None, 1.0, None), (outside, 0.0, None)]
    assert rows(scaler.transform(test_df, fill_nulls=True)) == [
        (gap, 1.0, 0.0),
        (outside, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("count", "share", "held_out"), [(15, 0.2, 3), (16, 0.2, 4), (100, 0.07, 7)]
)
def test_ordered_split_has_exact_test_size(spark, count, share, held_out):
    split_df = split_in_order(spark.range(count), ["id"], share)
    assert [row[1] for row in rows(split_df)] == ["train"] * (count - held_out) + [
        "test"
    ] * held_out


def test_random_split_depends_on_seed_but_not_partitioning(spark, request):
    ids = spark.range(1000)
    baseline = rows(split_at_random(ids, ["id"]))
    assert baseline != rows(split_at_random(ids, ["id"], seed=1))
    request.getfixturevalue("as_on_a_cluster")
    assert baseline == rows(split_at_random(ids.repartition(13), ["id"]))


def test_random_split_samples_contracts_uniformly(spark, small):
    split = rows(
        preparation.random_split(spark, small), "contract_id", "split = 'test' AS held"
    )
    test_mask = [is_test for _, is_test in split]
    assert sum(test_mask) == -(-len(split) // 5)
    assert 0.14 < sum(test_mask[: len(split) // 2]) / (len(split) // 2) < 0.26


def test_folds_are_stratified(spark):
    labelled = spark.range(103).selectExpr("id", "int(id < 11) AS label")
    sizes = Counter(
        rows(stratified_folds(labelled, ["id"], "label", 3), "label", "fold")
    )
    assert sorted(sizes.values()) == [3, 4, 4, 30, 31, 31]


def test_expanding_window_folds_never_train_on_future_rows(spark):
    months = spark.range(8).selectExpr("'s' AS series", "id")
    folds = rows(
        expanding_window_folds(months, ["series"], "id", folds=2), "fold", "id", "split"
    )
    assert [(fold, row_id) for fold, row_id, split in folds if split == "test"] == [
        (1, 4),
        (1, 5),
        (2, 6),
        (2, 7),
    ]
    assert Counter(fold for fold, _, split in folds if split == "train") == {1: 4, 2: 6}


def test_split_profile_includes_empty_years_and_totals(spark):
    df = make_df(
        spark,
        "split string, year int, hit int",
        [("train", 1, 1), ("train", None, 0), ("test", 3, 0)],
    )
    profile = rows(
        profile_splits(df, "year", {"rate": "hit"}).filter("split = 'train'")
    )
    assert [row[1:] for row in profile] == [
        (None, 2, 0.5),
        (1, 1, 1.0),
        (2, 0, None),
        (3, 0, None),
    ]


@pytest.mark.parametrize(
    ("positives", "factor", "under", "over"),
    [
        (10, 4, (30, 10), (90, 30)),
        (10, 1, (90, 10), (90, 90)),
        (0, 2, (50, 0), (100, 0)),
        (70, 3, (30, 70), (30, 56)),
    ],
)
def test_resampled_class_sizes(spark, positives, factor, under, over):
    resampler = Resampler.of(
        spark.range(100).selectExpr("id", f"int(id < {positives}) AS label"), ["id"]
    )
    for method, sizes in {"under": under, "over": over}.items():
        sample = rows(resampler.draw(method, factor))
        label_counts = Counter(row[1] for row in sample)
        assert (
            resampler.class_sizes(method, factor)
            == sizes
            == (label_counts[0], label_counts[1])
        )
        assert len(set(sample)) == len(sample)


def test_resampling_is_uniform_and_independent_of_partitioning(spark, request):
    labelled = spark.range(4000).selectExpr("id", "int(id < 4) AS label")
    samples = [
        rows(Resampler.of(labelled, ["id"]).draw(m, 2)) for m in ("under", "over")
    ]
    assert (
        0.45 < sum(row_id < 2000 for row_id, _ in samples[0]) / len(samples[0]) < 0.55
    )
    copies = Counter(row_id for row_id, label, _ in samples[1] if label)
    assert len(copies) == 4 and all(420 < count < 580 for count in copies.values())
    assert [copy_no for row_id, _, copy_no in samples[1] if row_id == 0] == list(
        range(1, copies[0] + 1)
    )
    request.getfixturevalue("as_on_a_cluster")
    repartitioned = Resampler.of(labelled.repartition(11), ["id"])
    assert samples == [
        rows(repartitioned.draw(method, 2)) for method in ("under", "over")
    ]


@pytest.mark.parametrize("job", [preparation.undersample, preparation.oversample])
def test_resampling_report_matches_output_class_counts(spark, awkward, folder, job):
    label_counts = Counter(
        label for (label,) in rows(job(spark, awkward, folder.path), "label")
    )
    report = read_report(folder, job.__name__, "class_counts")
    assert report["after"] == [label_counts[0], label_counts[1]] != report["before"]
    assert sum(report["before"]) // 2 in report["after"]
