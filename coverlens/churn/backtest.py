"""Point-in-time backtesting of churn predictions for active contracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.churn.features import CONTRACT_KEY, Experiment, FeatureEncoding
from coverlens.churn.learners import Boosted
from coverlens.churn.models import Study
from coverlens.functions.dates import calendar_months, completed_years
from coverlens.functions.numbers import ratio
from coverlens.functions.sql import literal
from coverlens.functions.text import flag, parse_yes_no
from coverlens.marts.activity import history
from coverlens.marts.policies import Tables, build_master_list
from coverlens.operators.metrics import roc_auc
from coverlens.operators.numbering import running_totals
from coverlens.operators.splitting import IS_TEST, IS_TRAIN
from coverlens.workspace import materialize

# Features available on the ``as_of`` date. The effective end date, paid-until date and termination
# notice are excluded because they are overwritten later and would leak future information.
POINT_IN_TIME_FEATURES = {
    **{
        name: name
        for name in ("premium", "payout", "claimed", "claims", "main_product_code")
    },
    "payout_ratio": f"coalesce({ratio('payout', 'claimed')}, 1D)",
    "insured_age": completed_years("birth_date", "as_of"),
    "contract_months": calendar_months("start_date", "as_of"),
    "months_to_agreed_end": f"coalesce({calendar_months('as_of', 'end_date')}, 1200)",
    "expatriate": parse_yes_no("expatriate"),
    "additional_insurance": parse_yes_no("additional_insurance"),
    "holds_own_contract": flag("holder_id = insured_id"),
}


def scores(
    tables: Tables, as_of_dates: Sequence[date], learner: Boosted = Boosted()
) -> DataFrame:
    """Return ``contract_id``, ``label`` and ``p_churn`` for contracts active on the latest date.

    The model is trained on the earlier dates. The label marks a termination notice within the
    following year.
    """
    *train_dates, test_date = sorted(set(as_of_dates))
    if not train_dates or (test_date - train_dates[-1]).days < 365:
        raise ValueError(
            "The training days must lie a year or more before the last one."
        )
    master_df = materialize(build_master_list(tables))
    snapshots_df = materialize(
        history(tables["ledger"], master_df, as_of_dates)
        .join(master_df, "contract_id")
        .selectExpr(
            "contract_id",
            f"concat_ws('@', contract_id, as_of) AS {CONTRACT_KEY}",
            f"if(as_of = {literal(test_date)}, 'test', 'train') AS split",
            "terminated_next_year AS label",
            *(f"{expr} AS {name}" for name, expr in POINT_IN_TIME_FEATURES.items()),
        )
    )
    experiment = Experiment(features=tuple(POINT_IN_TIME_FEATURES))
    dataset = Study.of(
        snapshots_df,
        experiment,
        FeatureEncoding.fit(snapshots_df.filter(IS_TRAIN), experiment),
    )
    predictions = dataset.fit(learner).predict(dataset.encoded.filter(IS_TEST))
    return materialize(predictions.select("contract_id", "label", "p_churn"))


def ranked(scored_df: DataFrame) -> DataFrame:
    """Add ``risk_rank``, the cumulative ``lift`` at that rank, and the overall ``auc``.

    Lift and AUC are null unless both classes are present.
    """
    auc = roc_auc(scored_df, "p_churn")
    base_rate = None if auc is None else scored_df.selectExpr("avg(label)").first()[0]
    order_by = [F.desc("p_churn"), "contract_id"]
    return running_totals(
        scored_df, order_by, {"risk_rank": "1", "churners": "label"}
    ).selectExpr(
        "* EXCEPT (churners)",
        f"churners / risk_rank / {literal(base_rate)} AS lift",
        f"double({literal(auc)}) AS auc",
    )
