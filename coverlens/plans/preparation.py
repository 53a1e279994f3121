"""Jobs that clean, encode, split and resample contracts for churn modelling."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coverlens.churn import cleaning
from coverlens.churn.cleaning import CleaningOptions
from coverlens.churn.features import (
    CHURN_RATES,
    COUNTRY_COLUMNS,
    CONTRACT_KEY,
    NUMERIC_FEATURES,
    ONE_HOT_CATEGORIES,
    PRODUCT_ATTRIBUTES,
    REGION_COLUMNS,
    SUBREGION_COLUMNS,
    TARGETS,
    Experiment,
    FeatureEncoding,
    fit_one_hot,
)
from coverlens.functions.insurance import terminated_for
from coverlens.functions.sql import double_array, quoted
from coverlens.marts import exports
from coverlens.marts.policies import TERMINATED
from coverlens.marts.regions import with_contract_regions
from coverlens.operators.resampling import Resampler
from coverlens.operators.scaling import Scaler
from coverlens.operators.splitting import IS_TRAIN, split_at_random, profile_splits
from coverlens.plans import marts
from coverlens.plans.loading import country_list_load
from coverlens.plans.reporting import publish_report
from coverlens.session import run_in_parallel
from coverlens.settings import AS_OF, SEED, TEST_SHARE
from coverlens.sources.csv_files import LATIN1_CSV, UTF8_CSV, simulate_latin1_round_trip
from coverlens.sources.storage import Folder, resolve_output_folder, publish_table
from coverlens.sources.tables import RawTables
from coverlens.workspace import materialize

__all__ = [
    "clean_export",
    "clean_contracts",
    "clean_contracts_options",
    "cleaning_audit",
    "contracts_with_products",
    "churn_training_set",
    "churn_one_hot_training_set",
    "one_hot_encode",
    "standard_scale",
    "split_distribution",
    "random_split",
    "undersample",
    "oversample",
]

BY_START_DATE = Experiment(split_by="start_date")
ONE_HOT = replace(
    BY_START_DATE,
    features=(*NUMERIC_FEATURES, *PRODUCT_ATTRIBUTES, *ONE_HOT_CATEGORIES),
    encoder="one_hot",
)

# Sets every option to a non-default value. drop_columns may include columns that do not exist.
WITHOUT_IMPUTATION = CleaningOptions(
    impute=False,
    claim_ratios=False,
    year_only=True,
    end_date_cap=date(2030, 12, 31),
    drop_columns=("apply_days", "no_such_column"),
)

SCALED_MEASURES = (
    "insured_age",
    "policy_age",
    "apply_days",
    "premium_total",
    "claimed_total",
    "claims_total",
    "payout_days_total",
)


def materialize_contract_export(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Materialize the contract export without writing a CSV file."""
    return materialize(
        simulate_latin1_round_trip(
            exports.build_contract_table_from_raw(RawTables(spark, source_dir), as_of)
        )
    )


def cleaned_contracts(
    spark: SparkSession,
    source_dir: str,
    options: CleaningOptions = CleaningOptions(),
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the same rows as :func:`clean_contracts` without writing CSV files."""
    validated = cleaning.validate_contracts(
        materialize_contract_export(spark, source_dir, as_of=as_of), options
    )
    return cleaning.cleaned(validated, options)


def materialize_contracts_with_regions(
    spark: SparkSession, source_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Add region columns to the cleaned contracts and materialize the result."""
    contracts = cleaned_contracts(spark, source_dir, as_of=as_of)
    return materialize(
        with_contract_regions(contracts, country_list_load(spark, source_dir))
    )


def load_experiment_contracts(
    spark: SparkSession, source_dir: str, experiment: Experiment, *, as_of: date = AS_OF
) -> DataFrame:
    """Load cleaned contracts, joining regions and product attributes if used as features."""
    contracts = cleaned_contracts(spark, source_dir, as_of=as_of)
    required_features = set(experiment.features)
    if required_features & {*REGION_COLUMNS, *SUBREGION_COLUMNS}:
        contracts = with_contract_regions(
            contracts, country_list_load(spark, source_dir)
        )
    if required_features - set(contracts.columns):
        tables = RawTables(spark, source_dir)
        products = simulate_latin1_round_trip(
            exports.build_product_table(tables["products"], tables["product_groups"])
        )
        contracts = cleaning.join_product_attributes(
            contracts, cleaning.clean_products(products)
        )
    return contracts


def clean_export(
    spark: SparkSession,
    export_dir: str,
    *,
    output_name: str = "contracts_cleaned",
    options: CleaningOptions = CleaningOptions(),
    line_breaks: bool = True,
) -> DataFrame:
    """Clean the contract CSV in ``export_dir`` and write the result and an audit report there.

    If no field contains line breaks, set ``line_breaks=False`` so that a large file can be split
    across tasks.
    """
    folder = Folder(spark, export_dir)
    dialect = replace(LATIN1_CSV, line_breaks=line_breaks)
    export = dialect.read(folder / marts.CONTRACT_EXPORT, exports.CONTRACT_SCHEMA)
    validated = cleaning.validate_contracts(materialize(export), options)
    publish_tasks = [
        partial(
            UTF8_CSV.publish, cleaning.cleaned(validated, options), folder / output_name
        ),
        partial(
            publish_report,
            folder,
            output_name,
            audit=cleaning.summarize_rule_failures(validated),
        ),
    ]
    return run_in_parallel(spark, publish_tasks)[0]


def clean_contracts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    options: CleaningOptions = CleaningOptions(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Export the contracts and clean them, adding ages, flags, ratios and a second target."""
    export_dir = resolve_output_folder(spark, output_dir).path
    marts.contract_features_export(spark, source_dir, export_dir, as_of=as_of)
    return clean_export(spark, export_dir, options=options)


def clean_contracts_options(
    spark: SparkSession,
    source_dir: str,
    *,
    options: CleaningOptions = WITHOUT_IMPUTATION,
    as_of: date = AS_OF,
) -> DataFrame:
    """Clean contracts with custom options; by default, skip imputation and keep absolute sums."""
    return cleaned_contracts(spark, source_dir, options, as_of=as_of)


def cleaning_audit(
    spark: SparkSession,
    source_dir: str,
    *,
    options: CleaningOptions = CleaningOptions(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Count the contracts dropped and remaining after each successive cleaning rule."""
    export = materialize_contract_export(spark, source_dir, as_of=as_of)
    return cleaning.summarize_rule_failures(
        cleaning.validate_contracts(export, options)
    )


def contracts_with_products(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    options: CleaningOptions = CleaningOptions(),
    as_of: date = AS_OF,
) -> DataFrame:
    """Join the product export's attributes to the cleaned contracts and write the result as CSV."""
    output = resolve_output_folder(spark, output_dir)
    contracts, _ = run_in_parallel(
        spark,
        [
            partial(cleaned_contracts, spark, source_dir, options, as_of=as_of),
            partial(marts.product_export, spark, source_dir, output.path),
        ],
    )
    products = LATIN1_CSV.read(output / marts.PRODUCT_EXPORT, exports.PRODUCT_SCHEMA)
    enriched = cleaning.join_product_attributes(
        contracts, cleaning.clean_products(products)
    )
    return UTF8_CSV.publish(enriched, output / "contracts_with_products")


def churn_training_set(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    experiment: Experiment = BY_START_DATE,
    drop_unseen_countries: bool = True,
    as_of: date = AS_OF,
) -> DataFrame:
    """Split, encode and scale the cleaned contracts, and save the fitted encoding for reuse.

    Test contracts with a country unseen in training are dropped, or encoded with a frequency of 0
    if ``drop_unseen_countries`` is false.
    """
    contracts = experiment.labelled(
        load_experiment_contracts(spark, source_dir, experiment, as_of=as_of)
    )
    encoding = FeatureEncoding.fit(contracts.filter(IS_TRAIN), experiment)
    (resolve_output_folder(spark, output_dir) / "feature_encoding").publish(
        encoding.save
    )
    encoded = encoding.transform(
        contracts, drop_unseen=COUNTRY_COLUMNS if drop_unseen_countries else ()
    )
    return encoded.selectExpr(
        CONTRACT_KEY, "split", "label", "active", *map(quoted, encoding.columns)
    )


def one_hot_encoding(
    spark: SparkSession, source_dir: str, experiment: Experiment, *, as_of: date = AS_OF
) -> tuple[DataFrame, FeatureEncoding]:
    """Return the labelled contracts and an encoding covering the category levels of both splits."""
    contracts = experiment.labelled(
        load_experiment_contracts(spark, source_dir, experiment, as_of=as_of)
    )
    train = contracts.filter(IS_TRAIN)
    return contracts, FeatureEncoding.fit(train, experiment, levels_in=contracts)


def churn_one_hot_training_set(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    experiment: Experiment = ONE_HOT,
    product_attributes: bool = True,
    as_of: date = AS_OF,
) -> DataFrame:
    """Split, one-hot encode and scale the contracts with their product attributes.

    The encoded columns depend on the data, so the result is in long format, with one row per
    contract and feature. The model input, with one row per contract, is published along with the
    fitted encoding for reuse on new contracts.
    """
    if not product_attributes:
        contract_features = [
            name for name in experiment.features if name not in PRODUCT_ATTRIBUTES
        ]
        experiment = replace(experiment, features=contract_features)
    contracts, encoding = one_hot_encoding(spark, source_dir, experiment, as_of=as_of)
    base_columns = [CONTRACT_KEY, "split", "label", "active"]
    output = resolve_output_folder(spark, output_dir)
    columns = [*base_columns, "raw_values", *map(quoted, encoding.columns)]
    encoded = materialize(encoding.with_raw_values(contracts).select(*columns))
    (output / "one_hot_encoding").publish(encoding.save)
    publish_table(encoded.drop("raw_values"), output / "one_hot_training_set")
    exploded = encoded.selectExpr(
        "*",
        f"{double_array(encoding.features)} AS scaled_values",
        f"explode(sequence(0, {encoding.width - 1})) AS feature_no",
    )
    value_exprs = (
        f"{encoding.value('feature_no', f'{kind}_values')} AS {kind}_value"
        for kind in ("raw", "scaled")
    )
    named_features = encoding.with_names(
        exploded.selectExpr(*base_columns, "feature_no", *value_exprs)
    )
    return named_features.select(
        CONTRACT_KEY, "feature", *base_columns[1:], "raw_value", "scaled_value"
    )


def one_hot_encode(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """One-hot encode main product and both regions, returning the names of the columns set to 1.

    The wide table is published as model input, along with the category levels for encoding new
    contracts. If cardinality is too high for one column per level, the table stores each
    contract's non-zero indices instead.
    """
    contracts = materialize_contracts_with_regions(spark, source_dir, as_of=as_of)
    encoder = fit_one_hot(contracts)
    output = resolve_output_folder(spark, output_dir)
    (output / "one_hot_levels").publish(encoder.save)
    excluded_columns = [
        "product_code",
        "termination_reason",
        *COUNTRY_COLUMNS,
        *SUBREGION_COLUMNS,
    ]
    publish_table(
        encoder.transform(contracts.drop(*excluded_columns)),
        output / "one_hot_contracts",
    )
    output_columns = {
        name: f"{name.removesuffix('_code')}_hot" for name in ONE_HOT_CATEGORIES
    }
    with_dummy_names = encoder.with_hot_names(contracts, output_columns)
    return with_dummy_names.selectExpr(
        CONTRACT_KEY, *output_columns.values(), f"{encoder.size} AS dummy_columns"
    )


def standard_scale(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = SCALED_MEASURES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Standardise contract measures using training statistics, and save the scaler for reuse."""
    contracts = BY_START_DATE.labelled(
        cleaned_contracts(spark, source_dir, as_of=as_of)
    )
    scaler = Scaler.standard(contracts.filter(IS_TRAIN), columns)
    (resolve_output_folder(spark, output_dir) / "standard_scaler").publish(scaler.save)
    return scaler.transform(contracts).select(CONTRACT_KEY, "split", *columns)


def split_distribution(
    spark: SparkSession,
    source_dir: str,
    *,
    column: str = "start_year",
    experiment: Experiment = BY_START_DATE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute contract counts and churn rates by split and ``column`` (start year by default)."""
    contracts = experiment.labelled(cleaned_contracts(spark, source_dir, as_of=as_of))
    return profile_splits(contracts, column, CHURN_RATES).withColumnRenamed(
        "rows", "contracts"
    )


def _load_labelled_policies(
    spark: SparkSession, source_dir: str, target: str
) -> DataFrame:
    if target not in TARGETS:
        raise ValueError(f"Unknown target {target!r}; choose one of {TARGETS}.")
    return (
        RawTables(spark, source_dir)["policies"]
        .selectExpr("*", f"{TERMINATED} AS terminated")
        .selectExpr("*", f"{terminated_for()} AS ds_terminated")
        .selectExpr("contract_id", f"{target} AS label", "product_code")
    )


def random_split(
    spark: SparkSession,
    source_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible random split of all contracts with an exact test fraction."""
    contracts = _load_labelled_policies(spark, source_dir, "terminated").drop(
        "product_code"
    )
    return split_at_random(contracts, ["contract_id"], test_share, seed)


def _resample(
    contracts: DataFrame, output: Folder, method: str, factor: float, seed: int
) -> DataFrame:
    resampler = Resampler.of(contracts, ["contract_id"], seed=seed)
    class_counts = {
        "before": (resampler.class0_rows, resampler.class1_rows),
        "after": resampler.class_sizes(method, factor),
    }
    publish_report(output, f"{method}sample", class_counts=class_counts)
    return resampler.draw(method, factor)


def undersample(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "ds_terminated",
    factor: float = 2,
    seed: int = SEED,
) -> DataFrame:
    """Reduce class imbalance by undersampling non-churners and keeping all churners."""
    contracts = _load_labelled_policies(spark, source_dir, target)
    return _resample(
        contracts, resolve_output_folder(spark, output_dir), "under", factor, seed
    )


def oversample(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    target: str = "ds_terminated",
    factor: float = 2,
    seed: int = SEED,
) -> DataFrame:
    """Reduce class imbalance by oversampling churners and keeping all non-churners."""
    contracts = _load_labelled_policies(spark, source_dir, target)
    resampled = _resample(
        contracts, resolve_output_folder(spark, output_dir), "over", factor, seed
    )
    return resampled.select("contract_id", "copy_no", "label", "product_code")
