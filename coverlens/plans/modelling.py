"""Jobs that train, compare and explain churn models, and rank contracts by churn risk."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from coverlens.churn import backtest, risk, tuning, worklist
from coverlens.churn.features import (
    COUNTRY_COLUMNS,
    CONTRACT_KEY,
    TARGETS,
    Experiment,
    Scaling,
)
from coverlens.churn.learners import (
    LEARNERS,
    Boosted,
    CustomLearner,
    Forest,
    DecisionTreeLearner,
    create_learner,
)
from coverlens.churn.models import ChurnModel, ModelStore, Study
from coverlens.functions.sql import exprs, is_in, literal, over, quoted
from coverlens.operators import metrics
from coverlens.operators.joins import lookup_join
from coverlens.operators.reshape import union_by_name
from coverlens.operators.scaling import ScaleParams, Scaler
from coverlens.operators.splitting import IS_TEST
from coverlens.operators.support_vectors import SupportVector
from coverlens.plans.marts import BACKTEST_DAYS
from coverlens.plans.preparation import (
    BY_START_DATE,
    ONE_HOT,
    cleaned_contracts,
    load_experiment_contracts,
    one_hot_encoding,
)
from coverlens.plans.reporting import publish_report
from coverlens.session import run_in_parallel, get_shuffle_partitions
from coverlens.settings import AS_OF
from coverlens.sources.releases import NamedTables
from coverlens.sources.storage import Folder, resolve_output_folder, publish_table
from coverlens.sources.tables import RawTables
from coverlens.workspace import materialize

__all__ = [
    "churn_boosted",
    "churn_forest",
    "churn_tree",
    "churn_tree_rules",
    "churn_svm",
    "churn_backtest_scores",
    "churn_grid_search",
    "churn_ensemble_search",
    "churn_model_comparison",
    "resampling_sweep",
    "top_risk_contracts",
    "risk_explanations",
    "tree_attributions",
    "churn_model_attributions",
    "global_importance",
    "select_top_features",
    "premium_at_risk",
    "retention_worklist",
]

ENSEMBLE_GRIDS = {kind: tuning.GRIDS[kind] for kind in ("boosted", "forest")}

_RANKING_COLUMNS = ("risk_rank", CONTRACT_KEY, "probability")


def model_store(output: Folder) -> ModelStore:
    """Return the model store for an output folder."""
    return ModelStore(output / "models")


def _prepare_study(
    spark: SparkSession, source_dir: str, experiment: Experiment, *, as_of: date
) -> Study:
    return Study.prepare(
        load_experiment_contracts(spark, source_dir, experiment, as_of=as_of),
        experiment,
    )


def _scores(dataset: Study, model: ChurnModel) -> DataFrame:
    predictions = model.predict(dataset.encoded)
    prediction_columns = [
        name for name in predictions.columns if name not in dataset.encoded.columns
    ]
    return predictions.select(CONTRACT_KEY, "split", "label", *prediction_columns)


def _evaluate_and_save(
    dataset: Study, model: ChurnModel, output: Folder, name: str | None
) -> DataFrame:
    """Return the model's scores. If ``name`` is set, save the model and scores and report metrics.

    Ended contracts are easy to classify and inflate the overall metrics, so the report also has
    metrics for the active test contracts, which are the ones users act on.
    """
    if name is None:
        return _scores(dataset, model)
    scores, _ = run_in_parallel(
        output.spark,
        [
            partial(publish_table, _scores(dataset, model), output / "scores" / name),
            partial(model_store(output).save, name, model),
        ],
    )
    split_aggs = exprs("count(*) AS contracts", "avg(label) AS churn_rate")
    test_scores = scores.filter(IS_TEST)
    active_test_scores = materialize(
        test_scores.join(
            dataset.contracts.filter("active = 1"), CONTRACT_KEY, "left_semi"
        )
    )
    eval_sets = {"test": test_scores, "active_test": active_test_scores}
    auc_tasks = [
        partial(metrics.roc_auc, df, scores.columns[-1]) for df in eval_sets.values()
    ]
    publish_report(
        output,
        name,
        splits=scores.groupBy("split").agg(*split_aggs),
        classes=metrics.class_scores(scores, ["split"], actual="label"),
        confusion=metrics.binary_counts(scores, ["split"]),
        active_classes=metrics.class_scores(active_test_scores, actual="label"),
        roc_auc=dict(
            zip(eval_sets, run_in_parallel(output.spark, auc_tasks), strict=True)
        ),
    )
    return scores


def _load_or_fit_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    stored_model: str | None,
    learner: Boosted,
    *,
    as_of: date,
) -> tuple[Study, ChurnModel]:
    """Fit a new model, or load ``stored_model`` with its original split and encoding."""
    if stored_model is None:
        dataset = _prepare_study(spark, source_dir, Experiment(), as_of=as_of)
        return dataset, dataset.fit(learner)
    return _stored(spark, source_dir, output_dir, stored_model, as_of=as_of)


def _stored(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    stored_model: str,
    *,
    as_of: date,
) -> tuple[Study, ChurnModel]:
    model = model_store(resolve_output_folder(spark, output_dir)).load(stored_model)
    if isinstance(model.learner, SupportVector):
        raise ValueError(
            f"{stored_model!r} gives neither probabilities nor explanations."
        )
    contracts = model.experiment.labelled(
        load_experiment_contracts(spark, source_dir, model.experiment, as_of=as_of)
    )
    return (
        Study(model.experiment, model.encoding, contracts, model.encode(contracts)),
        model,
    )


def churn_boosted(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str = "churn_boosted",
    experiment: Experiment = Experiment(),
    learner: Boosted = Boosted(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Train, evaluate and save a gradient-boosted churn model, and score every cleaned contract."""
    dataset = _prepare_study(spark, source_dir, experiment, as_of=as_of)
    return _evaluate_and_save(
        dataset, dataset.fit(learner), resolve_output_folder(spark, output_dir), name
    )


def churn_forest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str | None = None,
    experiment: Experiment = Experiment(),
    learner: Forest = Forest(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Score every cleaned contract with a random forest, saving the model if ``name`` is set."""
    dataset = _prepare_study(spark, source_dir, experiment, as_of=as_of)
    return _evaluate_and_save(
        dataset, dataset.fit(learner), resolve_output_folder(spark, output_dir), name
    )


def churn_tree(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str | None = None,
    experiment: Experiment = Experiment(),
    learner: DecisionTreeLearner = DecisionTreeLearner(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Score cleaned contracts with a decision tree and report its rules and feature importances."""
    dataset = _prepare_study(spark, source_dir, experiment, as_of=as_of)
    model = dataset.fit(learner)
    output = resolve_output_folder(spark, output_dir)
    publish_report(
        output, "tree_structure", importances=model.importances(), rules=model.rules()
    )
    return _evaluate_and_save(dataset, model, output, name)


def churn_tree_rules(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "terminated",
    learner: DecisionTreeLearner = DecisionTreeLearner(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Assign contracts to churn segments using decision tree rules on unscaled features.

    Missing values are imputed as 0. The report lists each rule with its train and test statistics.
    """
    experiment = replace(ONE_HOT, target=target, scale=False)
    contracts, encoding = one_hot_encoding(spark, source_dir, experiment, as_of=as_of)
    identity_scaler = Scaler(
        dict.fromkeys(encoding.features, ScaleParams(offset=0.0, divisor=1.0, mean=0.0))
    )
    dataset = Study.of(contracts, experiment, replace(encoding, scaler=identity_scaler))
    segmented, rules = risk.segments(dataset, learner)
    publish_report(
        resolve_output_folder(spark, output_dir), "churn_tree_rules", rules=rules
    )
    return lookup_join(segmented, rules, ["rule"]).selectExpr(
        *segmented.columns,
        "train_contracts AS leaf_contracts",
        "train_churn_rate AS p_churn",
    )


def churn_svm(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str | None = None,
    experiment: Experiment = Experiment(),
    learner: SupportVector = SupportVector(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Classify every cleaned contract with an SVM, saving the model if ``name`` is set."""
    dataset = _prepare_study(spark, source_dir, experiment, as_of=as_of)
    return _evaluate_and_save(
        dataset, dataset.fit(learner), resolve_output_folder(spark, output_dir), name
    )


def churn_backtest_scores(
    spark: SparkSession,
    source_dir: str,
    *,
    days: Sequence[date] = BACKTEST_DAYS,
    learner: Boosted = Boosted(),
) -> DataFrame:
    """Train on the earlier ``days``, rank contracts active on the last, and evaluate the ranking.

    Unlike a random split, this uses only point-in-time data, so it shows how the risk ranking
    would perform in practice.
    """
    return backtest.ranked(backtest.scores(RawTables(spark, source_dir), days, learner))


def churn_grid_search(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str = "churn_grid_search",
    kind: str = "tree",
    grid: Mapping[str, Sequence[Any]] | None = None,
    folds: int = 3,
    score: str = "f1",
    experiment: Experiment = Experiment(),
    load: bool = False,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run a cross-validated grid search and save the best model with its parameters and scores.

    If ``grid`` is omitted, use the default grid for the model ``kind``. If ``load`` is set, return
    the results saved under ``name`` instead of rerunning the search.
    """
    store = model_store(resolve_output_folder(spark, output_dir))
    if load:
        return tuning.search_table(spark, store.load(name))
    dataset = _prepare_study(spark, source_dir, experiment, as_of=as_of)
    model = tuning.grid_search(
        dataset, create_learner(kind), grid or tuning.GRIDS[kind], folds, score
    )
    store.save(name, model)
    return tuning.search_table(spark, model)


def churn_ensemble_search(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str = "best",
    grids: Mapping[str, tuning.Grid] = ENSEMBLE_GRIDS,
    wider: bool = False,
    folds: int = 3,
    score: str | tuning.Score = "f1",
    own_models: Mapping[str, Estimator] | None = None,
    scaling: Scaling = Scaler.min_max,
    experiment: Experiment = Experiment(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Tune gradient-boosted and random forest models on the same folds and identify the best.

    The best model of each kind is saved as ``<name>_<kind>``. ``wider`` extends the search to
    learning rates, positive class weights and features per split. A grid may also target a custom
    estimator in ``own_models``, using that estimator's parameter names. ``scaling`` and ``score``
    accept custom implementations too.
    """
    contracts = load_experiment_contracts(spark, source_dir, experiment, as_of=as_of)
    dataset = Study.prepare(contracts, experiment, scaling=scaling)
    store = model_store(resolve_output_folder(spark, output_dir))

    def tune_and_save(kind: str) -> ChurnModel:
        learner = (
            CustomLearner(own_models[kind])
            if kind in (own_models or {})
            else create_learner(kind)
        )
        extra_grid = tuning.WIDER.get(kind, {}) if wider else {}
        model = tuning.grid_search(
            dataset, learner, {**grids[kind], **extra_grid}, folds, score
        )
        store.save(f"{name}_{kind}", model)
        return model

    models = run_in_parallel(spark, [partial(tune_and_save, kind) for kind in grids])
    return tuning.contest_table(spark, dict(zip(grids, models, strict=True)))


def churn_model_comparison(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: Mapping[str, Mapping[str, Any]] | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare the four classifiers on both targets and report their training times.

    ``settings`` overrides the default hyperparameters per model kind.
    """
    learners = {
        kind: create_learner(kind, **(settings or {}).get(kind, {}))
        for kind in LEARNERS
    }
    dataset = _prepare_study(spark, source_dir, Experiment(), as_of=as_of)
    results, fit_seconds = tuning.compare(dataset, learners, TARGETS)
    publish_report(
        resolve_output_folder(spark, output_dir),
        "churn_model_comparison",
        fit_seconds=fit_seconds,
    )
    return results


def resampling_sweep(
    spark: SparkSession,
    source_dir: str,
    *,
    factors: Sequence[int] = (1, 2, 3, 4),
    learner: DecisionTreeLearner = DecisionTreeLearner(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Find the under- or oversampling factor with the best F1 score for the rare churn target."""
    experiment = replace(BY_START_DATE, target="ds_terminated")
    dataset = Study.prepare(
        cleaned_contracts(spark, source_dir, as_of=as_of),
        experiment,
        drop_unseen=COUNTRY_COLUMNS,
    )
    return tuning.sweep_resampling(dataset, learner, factors)


def top_risk_contracts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 100,
    active_only: bool = True,
    held_out_only: bool = True,
    stored_model: str | None = None,
    learner: Boosted = Boosted(),
    as_of: date = AS_OF,
) -> DataFrame:
    """List the contracts most likely to be terminated.

    The published table also includes all their feature values. If ``held_out_only`` is false,
    training contracts are ranked too.
    """
    dataset, model = _load_or_fit_model(
        spark, source_dir, output_dir, stored_model, learner, as_of=as_of
    )
    predictions = model.predict(
        dataset.encoded.filter(IS_TEST) if held_out_only else dataset.encoded
    )
    ranks = risk.riskiest(predictions, count, active_only=active_only).select(
        *_RANKING_COLUMNS
    )
    published = publish_table(
        ranks.join(dataset.contracts, CONTRACT_KEY),
        resolve_output_folder(spark, output_dir) / "top_risk_contracts",
    )
    detail_columns = (
        "label",
        "product_code",
        "insured_age",
        "policy_age",
        "premium_active_year",
    )
    return published.select(*_RANKING_COLUMNS, *detail_columns).orderBy("risk_rank")


def risk_explanations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 100,
    contract_refs: Sequence[str] = (),
    stored_model: str | None = None,
    learner: Boosted = Boosted(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Break down each top-risk contract's score into a base value and feature contributions.

    If ``contract_refs`` is given, explain only those contracts, regardless of risk or status.
    """
    dataset, model = _load_or_fit_model(
        spark, source_dir, output_dir, stored_model, learner, as_of=as_of
    )
    if contract_refs:
        predictions = model.predict(
            dataset.encoded.filter(is_in(CONTRACT_KEY, contract_refs))
        )
        ranked = risk.riskiest(predictions, len(contract_refs), active_only=False)
    else:
        ranked = risk.riskiest(model.predict(dataset.encoded.filter(IS_TEST)), count)
    return risk.waterfalls(risk.attributions(model, ranked)).select(
        "risk_rank",
        "position",
        CONTRACT_KEY,
        "feature",
        "contribution",
        "base_value",
        "running_total",
        "probability",
    )


def tree_attributions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stored_model: str | None = None,
    learner: Boosted = Boosted(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Attribute every contract's log-odds of termination to its features."""
    dataset, model = _load_or_fit_model(
        spark, source_dir, output_dir, stored_model, learner, as_of=as_of
    )
    if not isinstance(model.learner, Boosted):
        raise ValueError(
            f"{stored_model!r} has no log-odds to share; churn_model_attributions explains it."
        )
    predictions = model.predict(dataset.encoded).selectExpr(
        "*", "ln(p_churn) - ln(p_stay) AS log_odds"
    )
    attributions = risk.attributions(model, predictions)
    return attributions.select(
        CONTRACT_KEY, "feature", "contribution", "base_value", "log_odds"
    )


def churn_model_attributions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stored_model: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each contract's feature values and contributions to its forest and tree probabilities.

    If ``stored_model`` is given, explain that model instead; gradient-boosted models are explained
    in log-odds. The report ranks each model's features by mean absolute contribution.
    """
    if stored_model:
        dataset, model = _stored(
            spark, source_dir, output_dir, stored_model, as_of=as_of
        )
        models = {stored_model: model}
    else:
        dataset, kinds = _prepare_study(spark, source_dir, Experiment(), as_of=as_of), (
            "forest",
            "tree",
        )
        fitted_models = run_in_parallel(
            spark, [partial(dataset.fit, create_learner(kind)) for kind in kinds]
        )
        models = dict(zip(kinds, fitted_models, strict=True))
    output_columns = (
        CONTRACT_KEY,
        "feature",
        "split",
        "feature_value",
        "contribution",
        "base_value",
        "p_churn",
    )
    contracts = dataset.contracts.repartition(
        get_shuffle_partitions(spark), CONTRACT_KEY
    )
    attributions = union_by_name(
        risk.explained(model, contracts).selectExpr(
            f"{literal(name)} AS model", *output_columns
        )
        for name, model in models.items()
    )
    output = resolve_output_folder(spark, output_dir)
    published = publish_table(attributions, output / "churn_model_attributions")
    importances = published.groupBy("model", "feature").agg(
        *exprs("avg(abs(contribution)) AS importance")
    )
    rank_expr = (
        f"row_number() {over(['model'], 'importance DESC, feature')} AS position"
    )
    publish_report(
        output,
        "churn_model_attributions",
        ranking=importances.selectExpr("*", rank_expr),
    )
    return published


def global_importance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stored_model: str | None = None,
    learner: Boosted = Boosted(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank the churn model's features by global importance."""
    dataset, model = _load_or_fit_model(
        spark, source_dir, output_dir, stored_model, learner, as_of=as_of
    )
    return risk.importance(model, dataset.train)


def select_top_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 5,
    stored_model: str | None = None,
    learner: Boosted = Boosted(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Refit the churn model on its most important features and compare it with the full model.

    The training and test rows are published with only the selected features.
    """
    dataset, full_model = _load_or_fit_model(
        spark, source_dir, output_dir, stored_model, learner, as_of=as_of
    )
    reduced_dataset = risk.keep_top_features(dataset, full_model, count)
    selected_features = reduced_dataset.experiment.features
    base_columns = [CONTRACT_KEY, "split", "label"]
    reduced_input = publish_table(
        reduced_dataset.encoded.select(
            *base_columns, *map(quoted, reduced_dataset.encoding.columns)
        ),
        resolve_output_folder(spark, output_dir) / "reduced_training_set",
    )
    full_scores = full_model.predict(dataset.encoded).selectExpr(
        CONTRACT_KEY, "p_churn AS p_full"
    )
    joined_scores = (
        reduced_dataset.fit(full_model.learner)
        .predict(reduced_input)
        .join(full_scores, CONTRACT_KEY)
    )
    return joined_scores.selectExpr(
        *base_columns,
        f"{literal(','.join(selected_features))} AS kept_features",
        "p_full",
        "p_churn AS p_reduced",
    )


def premium_at_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    stored_model: str | None = None,
    learner: Boosted = Boosted(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate the annual premium at risk from churn for each main product."""
    dataset, model = _load_or_fit_model(
        spark, source_dir, output_dir, stored_model, learner, as_of=as_of
    )
    return risk.income_at_risk(model, dataset.contracts)


def retention_worklist(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    name: str = "retention",
    experiment: Experiment = Experiment(),
    learner: Forest = Forest(max_depth=None),
    folds: int = 3,
    scaling: Scaling = Scaler.min_max,
    stored_model: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank all active contracts by out-of-fold random forest churn risk, with explanations.

    The worklist and all feature contributions are published together as ``<name>_worklist`` and
    ``<name>_contributions``, and the fold models are saved as ``<name>_fold<n>``. Pass
    ``stored_model`` (e.g. 'best_forest') to score with a saved model instead. In that case
    contracts have no fold, the AUC comes from the model's test set, and risk is underestimated
    for its training rows.
    """
    output = resolve_output_folder(spark, output_dir)
    if stored_model:
        dataset, model = _stored(
            spark, source_dir, output_dir, stored_model, as_of=as_of
        )
        if not isinstance(model.learner, Forest | DecisionTreeLearner):
            raise ValueError(
                f"The features of {stored_model!r} do not add up to a probability."
            )
        scorers = [worklist.Scorer(None, model, dataset.contracts)]
    else:
        contracts = materialize(
            load_experiment_contracts(spark, source_dir, experiment, as_of=as_of)
        )
        scorers = worklist.cross_fitted(contracts, experiment, learner, folds, scaling)
        save_model = model_store(output).save
        run_in_parallel(
            spark,
            [
                partial(save_model, f"{name}_fold{scorer.fold}", scorer.model)
                for scorer in scorers
            ],
        )
    contributions = worklist.contributions(scorers)
    tables = {
        f"{name}_worklist": worklist.ranked(contributions),
        f"{name}_contributions": contributions.drop("premium_active_year", "fold_auc"),
    }
    return NamedTables(output / name, name).publish(tables)[f"{name}_worklist"]
