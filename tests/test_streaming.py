from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coverlens.churn.cleaning import CLEANED_SCHEMA
from coverlens.churn.features import CONTRACT_KEY
from coverlens.churn.learners import Boosted
from coverlens.churn.models import Study
from coverlens.plans import streams
from coverlens.plans.modelling import model_store
from coverlens.sources.storage import Folder
from coverlens.streaming import ingest
from coverlens.streaming.ingest import LedgerStore
from tests.support import (
    assert_same_table,
    make_df,
    make_raw_df,
    rows,
    get_shuffled_columns,
    run_reference_sql,
)


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Arms a stop that hits once, after a table has taken a batch but before the stream knows."""
    adopt, armed = Folder.adopt, []

    def adopt_then_stop(folder, name, staged):
        added = adopt(folder, name, staged)
        if armed:
            armed.clear()
            raise InterruptedError
        return added

    monkeypatch.setattr(Folder, "adopt", adopt_then_stop)
    return lambda: armed.append(True)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_ledger_ingest,
        streams.stream_contract_totals,
        streams.stream_monthly_premium,
    ],
)
def test_batches_arrival_order_and_a_stop_change_nothing(
    spark, tiny, tmp_path, folder, stop_after_next_write, job
):
    ledger = pq.read_table(Path(tiny, "ledger.parquet"))
    parts = np.array_split(np.random.default_rng(0).permutation(len(ledger)), 3)
    arrivals = tmp_path / "source" / "ledger.parquet"
    arrivals.mkdir(parents=True)

    def deliver_and_run(*numbers):
        for no in numbers:
            pq.write_table(ledger.take(pa.array(parts[no])), arrivals / f"{no}.parquet")
        return job(spark, str(arrivals.parent), folder.path, files_per_batch=1)

    deliver_and_run(0)
    stop_after_next_write()
    with pytest.raises(StreamingQueryException):
        deliver_and_run(1)
    assert_same_table(
        deliver_and_run(2).toArrow(), run_reference_sql(job.__name__, tiny)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_a_repeat_is_dropped_however_late_it_comes(spark, folder, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("as_on_a_cluster")
    usable = {"contract_id": 1, "line_kind": "P", "period_start": "2014-01-01"}
    old = {"entry_id": 1, "posted_at": "2014-01-01", **usable}
    unusable = {"entry_id": 2, "posted_at": "2014-01-01", **usable, "line_kind": "p"}
    new = {"entry_id": 3, "posted_at": "2023-01-01", **usable}
    store = LedgerStore(folder)
    for batch, lines in enumerate(
        [[old, old, unusable], [], [new, new, old, unusable]]
    ):
        store.store(make_raw_df(spark, "ledger", lines), batch)
    assert rows(store.accepted.read().drop("outcome")) == rows(
        make_raw_df(spark, "ledger", [old, new])
    )
    assert rows(store.quarantine.read(), "entry_id", "outcome") == [(2, "bad_kind")]


@pytest.mark.parametrize("is_full", [False, True])
def test_only_possible_repeats_are_shuffled_and_a_full_sieve_loses_nothing(
    spark, folder, monkeypatch, is_full
):
    def lines(numbers):
        usual = {
            "contract_id": 1,
            "period_start": "2014-01-01",
            "posted_at": "2014-01-01",
        }
        records = [
            usual | {"entry_id": no, "line_kind": "PSx"[no % 3]} for no in numbers
        ]
        return make_raw_df(spark, "ledger", records)

    if is_full:
        monkeypatch.setattr(ingest, "SIEVE_WORDS", 1)
    first = lines([*range(300), *range(100)])
    clear, doubtful = ingest._split_possible_duplicates(first, lines(range(100)))
    assert not get_shuffled_columns(clear)
    assert doubtful.count() > 300 if is_full else doubtful.count() == 200
    store = LedgerStore(folder)
    for batch, arrived in enumerate([first, lines(range(250, 400))]):
        store.store(arrived, batch)
    assert rows(store.accepted.read(), "entry_id") == [
        (no,) for no in range(400) if no % 3 < 2
    ]
    assert rows(store.quarantine.read(), "entry_id") == [
        (no,) for no in range(2, 400, 3)
    ]


def test_new_contracts_are_scored_once_and_as_outside_the_stream(
    spark, small, tmp_path, folder, stop_after_next_write
):
    cleaned = spark.createDataFrame(run_reference_sql("clean_contracts", small))
    model = Study.prepare(cleaned).fit(Boosted(trees=3))
    model_store(folder).save("monday", model)
    stranger = make_df(
        spark, CLEANED_SCHEMA, [{CONTRACT_KEY: "z1", "nationality": "never seen"}]
    )

    def deliver_and_run(contracts):
        arrivals = str(tmp_path / "arrivals")
        contracts.write.mode("append").parquet(arrivals)
        return streams.score_new_contracts(
            spark, arrivals, folder.path, stored_model="monday"
        )

    deliver_and_run(cleaned.filter("active = 0"))
    stop_after_next_write()
    with pytest.raises(StreamingQueryException):
        deliver_and_run(cleaned.filter("active = 1"))
    outside = model.score(cleaned.unionByName(stranger))
    expected = rows(
        outside, CONTRACT_KEY, "active", "terminated", "predicted", "p_churn"
    )
    assert rows(deliver_and_run(stranger)) == expected
    assert len(expected) == cleaned.count() + 1
