import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from coverlens.llm import jobs, quality, recurrent
from coverlens.llm.corpus import read
from coverlens.llm.quality import QualityTrainingConfig, fit_linear_svm, fit_quality
from coverlens.llm.supervision import sample_labelled_texts, get_valid_labels
from coverlens.llm.toxicity import TokenizedTexts, ToxicityTrainingConfig, fit_toxicity
from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, roc_auc, rows

LABEL_SCHEMA = "doc_id bigint, label int"
FAST_QUALITY_TRAINING = QualityTrainingConfig(hash_bits=14)
FAST_TOXICITY_TRAINING = ToxicityTrainingConfig(stages=2, steps_per_stage=60)
TRAINING_CASES = [
    (fit_quality, FAST_QUALITY_TRAINING),
    (fit_toxicity, FAST_TOXICITY_TRAINING),
]
# Made-up words that stand in for insults.
INSULTS = ("grumbleworts", "snarflepox")


def make_toxic_text(seed):
    words = generate_words(60, seed, vocabulary=300)
    words[random.Random(seed).randrange(60)] = INSULTS[seed // 2 % 2]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return synthetic texts keyed by document ID. Odd-numbered documents are toxic."""
    return {
        i: make_toxic_text(i) if i % 2 else " ".join(generate_words(60, i, 300))
        for i in range(240)
    }


@pytest.fixture(scope="module")
def network(spark, texts):
    labels_df = make_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in texts])
    return fit_toxicity(
        make_documents_df(spark, texts), labels_df, FAST_TOXICITY_TRAINING
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        n: rng.normal(size=p.shape)
        for n, p in recurrent.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    output_grads = rng.normal(size=4)
    trace = recurrent.forward(parameters, inputs, mask, learning=True)[1]
    param_grads, input_grads = recurrent.backward(parameters, trace, output_grads)
    pairs = [
        (inputs, input_grads),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]
    for values, gradient in pairs:
        for index in np.ndindex(values.shape):
            losses = []
            for step in 1e-6, -2e-6, 1e-6:
                values[index] += step
                losses.append(
                    recurrent.forward(parameters, inputs, mask)[0] @ output_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
    assert not input_grads.swapaxes(1, 2)[~mask].any()


def test_toxicity_scores_match_per_window_reference(network):
    texts = pa.array([make_toxic_text(7), "w1 w2"])
    params = network.network
    tokenized = TokenizedTexts.of(texts, 32, 24)
    expected = [0, 0]

    def run_gru(embeddings, direction):
        state = np.zeros(FAST_TOXICITY_TRAINING.hidden_size)
        for embedding in embeddings:
            input_proj = np.split(
                params["input"][direction] @ embedding
                + params["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(params["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            yield (
                state := (1 - update) * state
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )

    for text_index, start, length in zip(
        tokenized.texts, tokenized.starts, tokenized.lengths, strict=True
    ):
        embeddings = network._embed(
            tokenized, tokenized.tokens[start : start + length]
        )[0]
        hidden_states = np.hstack(
            [list(run_gru(embeddings, 0)), list(run_gru(embeddings[::-1], 1))[::-1]]
        )
        logit = np.average(
            hidden_states @ params["output"],
            weights=np.exp(hidden_states @ params["context"]),
        )
        expected[text_index] = max(
            expected[text_index], 1 / (1 + np.exp(-logit - params["offset"][0]))
        )
    assert network.scores(texts) == pytest.approx(expected, abs=1e-5)


def test_quality_log_count_ratios_and_scores_match_reference(spark, texts):
    labels_df = make_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in texts])
    model = fit_quality(
        make_documents_df(spark, texts), labels_df, FAST_QUALITY_TRAINING
    )
    indicators = np.zeros((len(texts), 1 << 14))
    for doc_id, text in texts.items():
        indicators[doc_id, quality._extract_indicators(14, pa.array([text]))[0]] = 1
    neg_counts = indicators[::2].sum(axis=0)
    pos_counts = indicators[1::2].sum(axis=0)
    smoothing = 2 / (indicators.sum() + 2)
    ratios = np.log(
        (pos_counts / (pos_counts.sum() + 1) + smoothing)
        / (neg_counts / (neg_counts.sum() + 1) + smoothing)
    )
    assert model.ratios == pytest.approx(ratios, abs=1e-5)
    scaled = indicators * ratios
    margins = scaled @ model.weights / np.linalg.norm(scaled, axis=1) + model.bias
    expected = 1 / (1 + np.exp(-3 * margins))
    assert model.scores(pa.array(texts.values())) == pytest.approx(expected, abs=1e-5)


def test_coordinate_descent_reaches_grid_search_minimum_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(30, 2)).astype(np.float32)
    y = np.sign(x @ [1, -2] + rng.normal(size=30))

    def compute_loss(models):
        margins = y * (models[:, :2] @ x.T + models[:, 2:])
        return (models**2).sum(axis=1) / 2 + (1 - margins).clip(0).sum(axis=1)

    fitted = np.append(
        *fit_linear_svm([(np.arange(2), row) for row in x], y, width=2, cost=1)
    )
    grid = np.mgrid[-3:3:61j, -3:3:61j, -3:3:61j].reshape(3, -1).T
    assert compute_loss(fitted[None])[0] <= 1.01 * compute_loss(grid).min()


def test_windows_overlap_and_include_last_token():
    tokenized = TokenizedTexts.of(
        pa.array(["a, b!", None, "w " * 11]), window=4, stride=3
    )
    windows = list(
        zip(tokenized.texts, tokenized.starts, tokenized.lengths, strict=True)
    )
    assert windows == [(0, 0, 2), (2, 2, 4), (2, 5, 4), (2, 8, 4), (2, 9, 4)]


def test_detects_single_insult_anywhere_in_long_text(network):
    clean = generate_words(30_000, 999, vocabulary=300)
    toxic_variants = [
        [*clean[:pos], "Snarflepox!", *clean[pos:]] for pos in (0, 15_011, 30_000)
    ]
    scores = network.scores(
        pa.array([" ".join(words) for words in (clean, *toxic_variants)])
    )
    assert (scores >= 0.5).tolist() == [False, True, True, True]


def test_character_features_generalize_to_unseen_spelling(network):
    variant_score, clean_score = network.scores(
        pa.array(["w1 w2 grumblewortsy w3", "w1 w2 marmalade w3"])
    )
    assert clean_score < 0.5 <= variant_score


def test_drop_toxic_preserves_columns(spark, network):
    docs_df = make_documents_df(
        spark, {1: make_toxic_text(501), 2: "w1 w2", 3: None}
    ).selectExpr("*", "7 AS score")
    assert rows(network.drop_toxic(docs_df)) == [(2, "w1 w2", 7), (3, None, 7)]


def test_coordinate_descent_finds_maximum_margin():
    examples = [(np.array([0]), np.array([x], np.float32)) for x in (-3, -0.5, 0.5, 2)]
    weights, bias = fit_linear_svm(
        examples, np.array([-1, -1, 1, 1]), width=1, cost=100
    )
    assert (weights[0], bias) == pytest.approx((2, 0), abs=0.1)
    weights, _ = fit_linear_svm(examples[1:3], np.array([-1, 1]), width=1, cost=0.25)
    assert weights[0] == pytest.approx(0.25)


def test_log_count_ratios_are_independent_of_sample_size(spark, texts):
    docs_df = make_documents_df(spark, texts)
    labels_df = make_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in texts])
    sampled_model = fit_quality(
        docs_df, labels_df, QualityTrainingConfig(hash_bits=14, sample_rows=20)
    )
    assert (
        sampled_model.ratios
        == fit_quality(docs_df, labels_df, FAST_QUALITY_TRAINING).ratios
    ).all()


def test_sampling_respects_limits_and_keeps_all_minority_class_rows(spark):
    docs_df = spark.range(2000).selectExpr("id AS doc_id", "repeat('x', 100) AS text")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 10) AS label")
    row_limited = dict(
        rows(
            sample_labelled_texts(docs_df, labels_df, 200, 10**6)
            .groupBy("label")
            .count()
        )
    )
    size_limited = dict(
        rows(
            sample_labelled_texts(docs_df, labels_df, 200, 6000)
            .groupBy("label")
            .count()
        )
    )
    assert (
        row_limited[1] == 10
        and 70 < row_limited[0] < 130
        and size_limited == {0: 30, 1: 10}
    )


def test_drops_invalid_conflicting_and_unmatched_labels(spark):
    raw_labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (9, 0), (None, 1)]
    docs_df = make_documents_df(spark, dict.fromkeys(range(5), "text"))
    assert rows(
        get_valid_labels(make_df(spark, LABEL_SCHEMA, raw_labels), docs_df)
    ) == [(1, 1)]


@pytest.mark.parametrize(("fit", "training"), TRAINING_CASES)
def test_training_and_scoring_handle_edge_case_rows(spark, texts, fit, training):
    edge_cases = [
        (300, None),
        (301, ""),
        (302, "?!"),
        (None, "w1"),
        (1, texts[1]),
        (303, "w1 " * 400_000),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string", [*texts.items(), *edge_cases]
    )
    docs_df = with_conflicting_columns(docs_df).selectExpr(
        "*", "'mine' AS label", "'old' AS score"
    )
    model = fit(
        docs_df,
        make_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(303)]),
        training,
    )
    scores = rows(model.score(docs_df), "doc_id", "score")
    assert len(scores) == len(texts) + len(edge_cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[300] == dict(scores)[301]
    assert rows(model.score(docs_df.limit(0))) == []


@pytest.mark.parametrize(
    ("fit", "training", "score"), [(*TRAINING_CASES[0], 0.5), (*TRAINING_CASES[1], 0.0)]
)
def test_scores_are_constant_without_labels(spark, fit, training, score):
    model = fit(
        make_documents_df(spark, {}), make_df(spark, LABEL_SCHEMA, []), training
    )
    assert (
        rows(model.score(make_documents_df(spark, {1: "a", 2: None})), "score")
        == [(score,)] * 2
    )


@pytest.mark.parametrize(
    ("job", "folds", "remainder", "training"),
    [
        (jobs.quality_scores, 3, 1, FAST_QUALITY_TRAINING),
        (jobs.toxicity_scores, 5, 0, FAST_TOXICITY_TRAINING),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, tmp_path_factory, texts, job, folds, remainder, training
):
    held_out = {i: zlib.crc32(str(i).encode()) % folds == remainder for i in texts}
    results = []
    for flipped in False, True:
        labels = [(i, *[(i + flipped * held_out[i]) % 2] * 2) for i in texts]
        docs = [
            {"doc_id": i, "text": text, "source": str(flipped)}
            for i, text in texts.items()
        ]
        source_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        results.append(
            rows(
                job(spark, source_dir, training=training), "doc_id", "held_out", "score"
            )
        )
    assert results[0] == results[1]
    assert {doc_id: is_held_out for doc_id, is_held_out, _ in results[0]} == held_out


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_jobs_are_accurate_on_held_out_documents(spark, medium, job, label):
    scored_df = (
        job(spark, medium)
        .filter("held_out")
        .join(read(spark, medium, "labels"), "doc_id")
    )
    actual, predicted = np.array(rows(scored_df, label, "predicted")).T
    # Some low-quality documents are labelled toxic but no longer contain any offensive words.
    detectable_df = scored_df.filter("quality = 1" if label == "toxic" else "true")
    assert roc_auc(*zip(*rows(detectable_df, label, "score"), strict=True)) > 0.99
    assert roc_auc(*zip(*rows(scored_df, label, "score"), strict=True)) > 0.95
    assert predicted[actual == 1].mean() > 0.9 and predicted[actual == 0].mean() < 0.02
