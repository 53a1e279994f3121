"""Quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

A text is represented as the set of its hashed word and word-shape n-grams. Each indicator is scaled
by the n-gram's log-count ratio between the classes, aggregated in Spark over all labelled documents.
A linear model with hinge loss is then fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverlens.llm.corpus import deduplicate_by_key
from coverlens.llm.ragged import (
    CHUNK_BYTES,
    to_list_array,
    lengths_to_offsets,
    apply_in_chunks,
    from_binary_array,
    from_list_array,
    parent_indices,
    run_start_mask,
    iter_chunk_slices,
)
from coverlens.llm.supervision import (
    sample_labelled_texts,
    get_labelled_texts,
    get_valid_labels,
)
from coverlens.llm.words import Words, mix64, split_text_chunks
from coverlens.session import register_module_by_value
from coverlens.workspace import Scratch

register_module_by_value(__name__)

# A word's shape keeps its punctuation and maps letters and digits to their character class.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)
_WORD_ORDER, _SHAPE_ORDER = 2, 3
# A text on the positive margin boundary gets a score of 0.95.
_SCORE_SLOPE = 3.0
_TOLERANCE, _MOST_PASSES = 0.05, 1000


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training parameters for the quality classifier.

    N-grams are hashed to ``2 ** hash_bits`` features. The ratios use every labelled document; the
    hinge-loss fit uses a sample capped at roughly ``sample_rows`` documents and ``sample_bytes`` of
    text. ``cost`` is the penalty for margin violations and ``smoothing`` is added to every count.
    """

    hash_bits: int = 20
    sample_rows: int = 12_000
    sample_bytes: int = 48 << 20
    cost: float = 1.0
    smoothing: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Fitted log-count ratios, and linear weights for the scaled, L2-normalized indicators."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a ``score`` column from 0 to 1, where higher values indicate label 1.

        Only ``text`` is read, without truncation, and null is treated as empty. Rows are scored
        independently, including duplicates, without a shuffle. Very long texts are processed in
        chunks.
        """
        broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(self))

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(QualityModel(**broadcast_params.value).scores(texts))

        return docs.withColumn(
            "score", apply_in_chunks(score_batch, "double", "string(text)")
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the score of each text in an Arrow array."""
        features, text_indices = _extract_indicators(
            len(self.ratios).bit_length() - 1, texts
        )
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, values**2, len(texts)))
        dot_products = np.bincount(
            text_indices, values * self.weights[features], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return 0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train the classifier on the ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1.

    Null, conflicting and invalid labels are ignored, and rows are deduplicated by id. With only one
    class, all scores are biased towards that class; with no labels, every score is 0.5.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    labels = get_valid_labels(labels, docs)
    bits = training.hash_bits
    counts = _count_features_by_class(get_labelled_texts(docs, labels), bits)
    features = apply_in_chunks(
        partial(_indicator_lists, bits), "array<int>", "text"
    ).alias("features")
    sample = sample_labelled_texts(
        docs, labels, training.sample_rows, training.sample_bytes
    )
    rows = sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    return _fit(counts, rows, training)


def _fit(
    counts: np.ndarray, rows: pa.Table, training: QualityTrainingConfig
) -> QualityModel:
    # Smoothing in proportion to the size of each class gives an unseen n-gram a ratio of zero.
    prior = (
        training.smoothing
        * 2
        * (counts.sum(axis=1, keepdims=True) + 1)
        / (counts.sum() + 2)
    )

    def compute_log_ratios(counts: np.ndarray) -> np.ndarray:
        return np.diff(np.log1p(counts / prior), axis=0)[0].astype(np.float32)

    # Use leave-one-out counts so that a training text's rare n-grams do not leak its label.
    leave_one_out_ratios = [
        compute_log_ratios(np.maximum(counts - one_hot[:, None], 0))
        for one_hot in np.eye(2)
    ]
    (features, offsets), labels = (
        from_list_array(rows["features"]),
        rows["label"].to_numpy(),
    )
    examples = []
    for label, (start, end) in zip(labels, pairwise(offsets), strict=True):
        values = leave_one_out_ratios[label][features[start:end]]
        examples.append((features[start:end], values / (np.linalg.norm(values) or 1)))
    weights, bias = fit_linear_svm(
        examples, 2.0 * labels - 1, counts.shape[1], training.cost
    )
    return QualityModel(compute_log_ratios(counts), weights, bias)


def fit_linear_svm(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    width: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Each example is a pair of feature indices and values. Each step solves exactly for one example's
    multiplier. Examples far outside the margin are dropped from the active set (shrinking) until
    the others converge.
    """
    weights = np.zeros(width, np.float32)
    bias = 0.0
    multipliers = np.zeros(len(examples))
    hessian_diag = [1 + values @ values for _, values in examples]
    rng = np.random.default_rng(0)
    active = np.arange(len(examples))
    for _ in range(_MOST_PASSES):
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active):
            features, values = examples[row]
            gradient = targets[row] * (weights[features] @ values + bias) - 1
            step = (
                min(max(multipliers[row] - gradient / hessian_diag[row], 0), cost)
                - multipliers[row]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                multipliers[row] += step
                weights[features] += np.float32(step * targets[row]) * values
                bias += step * targets[row]
            if step or abs(gradient) < 0.25:
                next_active.append(row)
        if max_violation < _TOLERANCE and len(active) == len(examples):
            return weights, float(bias)
        active = (
            np.arange(len(examples))
            if max_violation < _TOLERANCE
            else np.array(next_active)
        )
    raise ArithmeticError(
        f"The fit did not settle in {_MOST_PASSES} passes; lower its cost."
    )


def _count_features_by_class(labelled_docs: DataFrame, bits: int) -> np.ndarray:
    """Compute the document frequency of each feature per class."""
    partial_counts = labelled_docs.mapInArrow(
        partial(_compute_partial_counts, bits), "stripe int, counts array<bigint>"
    )
    with Scratch(labelled_docs.sparkSession) as scratch:
        totals = partial_counts.groupBy("stripe").applyInArrow(
            _merge_partial_counts, partial_counts.schema
        )
        stripes = scratch.table(totals).toArrow().sort_by("stripe")
    return (
        from_list_array(stripes["counts"])[0].reshape(2, -1)
        if stripes
        else np.zeros((2, 1 << bits))
    )


def _compute_partial_counts(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's feature counts, split into stripes that can be merged in parallel."""
    counts = np.zeros(2 << bits, np.int64)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            features, text_indices = _extract_indicators(bits, batch["text"][chunk])
            np.add.at(
                counts,
                features + (batch["label"][chunk].to_numpy()[text_indices] << bits),
                1,
            )
    if counts.any():
        stripes = np.arange(min(256, len(counts)) + 1, dtype=np.int32)
        offsets = stripes * (len(counts) // stripes[-1])
        yield pa.record_batch(
            {"stripe": stripes[:-1], "counts": to_list_array(counts, offsets)}
        )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += from_list_array(batch["counts"])[0].reshape(len(batch), -1).sum(axis=0)
    yield pa.record_batch({"stripe": batch["stripe"][:1], "counts": [total]})


def _indicator_lists(bits: int, texts: pa.Array) -> pa.Array:
    features, text_indices = _extract_indicators(bits, texts)
    return to_list_array(features, lengths_to_offsets(np.bincount(text_indices)))


def _extract_indicators(
    bits: int, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays of feature and text indices.

    One feature encodes the order of magnitude of the word count, so even an empty text has one.
    """
    if len(texts) == 1:
        ngrams, word_counts = _hash_ngrams_chunked(
            bits, from_binary_array(texts)[0], chunk_bytes
        )
    else:
        words = Words.of(texts)
        ngrams = _hash_ngrams(bits, words)
        word_counts = words.counts
    length_features = mix64(~np.log2(word_counts + 1).astype(np.uint64)) >> (64 - bits)
    keys = np.append(
        ngrams, np.arange(len(texts), dtype=np.uint64) << bits | length_features
    )
    keys.sort()
    keys = keys[run_start_mask(keys)].view(np.int64)
    return (keys & ((1 << bits) - 1)).astype(np.int32), keys >> bits


def _hash_ngrams(bits: int, words: Words, first: int = 0) -> np.ndarray:
    """Hash the n-grams from word index ``first`` onwards into packed (text index, feature) keys."""
    hashes, keys = words.hashes(), []
    text_keys = parent_indices(words.counts)[first:].astype(np.uint64) << bits
    for symbols, order in (hashes, _WORD_ORDER), (
        _hash_word_shapes(words, hashes),
        _SHAPE_ORDER,
    ):
        ngrams = symbols[first:]
        keys.append(text_keys | ngrams >> (64 - bits))
        for offset in range(1, order):
            ngrams = mix64(3 * ngrams[:-1] + symbols[first + offset :])
            keys.append(
                (text_keys[offset:] | ngrams >> (64 - bits))[
                    text_keys[offset:] == text_keys[:-offset]
                ]
            )
    return np.concatenate(keys)


def _hash_ngrams_chunked(
    bits: int, text: np.ndarray, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram features and word count of a single text, processing it in chunks.

    Each chunk is prefixed with the last few preceding words. The first of these only provides
    context for the second word's shape, unless it is the first word of the text.
    """
    feature_mask = np.zeros(1 << bits, bool)
    overlap = []
    word_count = 0
    for chunk in split_text_chunks(text, chunk_bytes):
        extended_chunk = b" ".join([*overlap, chunk])
        words = Words.of(pa.array([extended_chunk]))
        feature_mask[
            _hash_ngrams(bits, words, first=int(word_count > len(overlap)))
        ] = True
        word_count += words.counts[0] - len(overlap)
        overlap = extended_chunk.rsplit(maxsplit=_SHAPE_ORDER)[-_SHAPE_ORDER:]
    return np.flatnonzero(feature_mask).astype(np.uint64), np.array([word_count])


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash the shape of each word.

    A shape consists of the character classes of the first byte and the last two bytes, and whether
    the word repeats the previous one.
    """
    last_positions = words.starts + words.lengths - 1
    is_repeat = ~(run_start_mask(hashes) | run_start_mask(parent_indices(words.counts)))
    shapes = is_repeat.astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(last_positions - 1, words.starts),
        last_positions,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[positions]]
    return mix64(shapes)
