"""Toxicity classification with a recurrent network over sliding windows of words.

The network in :mod:`coverlens.llm.recurrent` receives each word as a word embedding concatenated
with a pooled character n-gram embedding, which generalises to spellings not seen in training.
Every window is scored, and a text's score is the maximum over its windows.

Labels apply to documents rather than windows, so training alternates between selecting each
document's highest-scoring window and fitting on those windows. There are no pretrained embeddings;
they are initialised from each word's or n-gram's association with the toxic class.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from coverlens.llm.corpus import deduplicate_by_key
from coverlens.llm.ragged import (
    lengths_to_offsets,
    apply_in_chunks,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from coverlens.llm.recurrent import (
    Adam,
    Parameters,
    backward,
    forward,
    init_parameters,
    sigmoid,
)
from coverlens.llm.supervision import sample_labelled_texts, get_valid_labels
from coverlens.llm.words import SPACE, Words, mix64, packed, rolling_hashes
from coverlens.session import register_module_by_value

register_module_by_value(__name__)

_VALID_TEXT_EXPR = "make_valid_utf8(string(text))"
_ALPHANUMERIC_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else SPACE for value in range(256)
)
_GRAM_BYTES, _GRAM_BITS = 6, 20
_WINDOW_BATCH_SIZE = 512
# An embedding starts non-zero only if its log-count ratio exceeds _LEAST_RATIO and its log-likelihood
# ratio against chance exceeds _LEAST_SURPRISE. N-grams are down-weighted because they overlap.
_LEAST_RATIO = 1.5
_LEAST_SURPRISE = 6.0
_GRAM_WEIGHT = 0.5
# Toxic examples are increasingly down-weighted below this score, to avoid memorising noisy labels.
_DOUBT = 0.3


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Network dimensions and training hyperparameters.

    The training sample is limited to about ``sample_rows`` labelled documents and
    ``sample_bytes`` of text. Windows contain ``window`` words and start every ``stride`` words.
    """

    sample_rows: int = 5_000
    sample_bytes: int = 20 << 20
    window: int = 32
    stride: int = 24
    word_size: int = 4
    character_size: int = 4
    hidden_size: int = 8
    stages: int = 4
    steps_per_stage: int = 150
    batch_windows: int = 96
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    word_dropout: float = 0.15
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "Windows must leave no gaps: the stride is from 1 to the window."
            )


class TokenizedTexts(NamedTuple):
    """Texts tokenized and split into windows for the network.

    ``tokens`` maps each word to its index among the distinct words, which have ``hashes`` and
    character ``grams``. Window ``i`` spans ``lengths[i]`` tokens from ``starts[i]`` and belongs to
    text ``texts[i]``.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int, stride: int) -> Self:
        """Lowercase and tokenize texts, splitting on whitespace and ASCII punctuation."""
        words = Words.of(pc.utf8_lower(texts), _ALPHANUMERIC_TABLE)
        tokens, hashes = pd.factorize(words.hashes())
        word_indices = np.zeros(len(hashes), np.int64)
        word_indices[tokens] = np.arange(len(tokens))
        # Include the surrounding spaces so that n-grams capture word boundaries.
        padded_lengths = words.lengths[word_indices] + 2
        counts = np.maximum(padded_lengths - _GRAM_BYTES, 0) + 1
        widths = np.repeat(np.minimum(padded_lengths, _GRAM_BYTES), counts)
        gram_hashes = mix64(
            packed(
                words.data,
                concat_ranges(words.starts[word_indices] - 1, counts),
                widths,
            )
        )
        gram_ids = (gram_hashes >> (64 - _GRAM_BITS)).view(np.int64)

        window_counts = (words.counts > 0) + (
            np.maximum(words.counts - window, 0) + stride - 1
        ) // stride
        text_ids = parent_indices(window_counts)
        lengths = np.minimum(words.counts, window)[text_ids]
        offsets = np.minimum(
            stride * concat_ranges(0, window_counts), words.counts[text_ids] - lengths
        )
        starts = words.bounds[text_ids] + offsets
        return cls(
            tokens,
            words.bounds,
            hashes,
            gram_ids,
            lengths_to_offsets(counts),
            starts,
            lengths,
            text_ids,
        )

    def grams_of(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened n-gram ids of ``tokens`` and the n-gram count per token."""
        counts = self.gram_bounds[tokens + 1] - self.gram_bounds[tokens]
        return self.grams[concat_ranges(self.gram_bounds[tokens], counts)], counts

    def windows(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' tokens, shaped (position, window), and a non-padding mask."""
        lengths = self.lengths[indices]
        positions = np.arange(lengths.max())[:, None]
        return (
            self.tokens.take(self.starts[indices] + positions, mode="clip"),
            positions < lengths,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Out-of-vocabulary words map to row 0 of ``word_vectors``."""

    settings: ToxicityTrainingConfig
    vocabulary: pd.Index
    word_vectors: np.ndarray
    gram_vectors: np.ndarray
    network: Parameters

    @classmethod
    def train(
        cls, texts: pa.Array, labels: np.ndarray, settings: ToxicityTrainingConfig
    ) -> Self:
        """Train on texts that fit in memory."""
        rng = np.random.default_rng(settings.seed)
        tokenized = TokenizedTexts.of(texts, settings.window, settings.stride)
        labels = _mask_duplicate_labels(tokenized, labels)
        word_counts, gram_counts = _count_texts_per_class(tokenized, labels)
        vocab_tokens = np.flatnonzero(word_counts.sum(axis=0) > 1)
        word_vectors = np.zeros((len(vocab_tokens) + 1, settings.word_size), np.float32)
        word_vectors[1:, 0] = _significant_log_ratios(word_counts)[vocab_tokens]
        gram_vectors = np.zeros((1 << _GRAM_BITS, settings.character_size), np.float32)
        seen = gram_counts.any(axis=0)
        gram_vectors[seen, 0] = _GRAM_WEIGHT * _significant_log_ratios(
            gram_counts[:, seen]
        )
        input_size = settings.word_size + settings.character_size
        network = init_parameters(input_size, settings.hidden_size, rng)
        model = cls(
            settings,
            pd.Index(tokenized.hashes[vocab_tokens]),
            word_vectors,
            gram_vectors,
            network,
        )
        if {0, 1} <= set(labels):
            model._learn(tokenized, labels, rng)
        else:
            model.network["offset"][:] = -np.inf
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a ``score`` column from 0 to 1, where higher means more toxic.

        Uses only ``text``, without truncation. Null texts and texts with no words score 0. Rows
        are scored independently, with no deduplication or shuffle.
        """
        return docs.withColumn("score", self._scorer(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows whose :meth:`score` is below ``threshold``, leaving the schema unchanged."""
        return docs.where(self._scorer(docs) < threshold)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text in an Arrow array."""
        tokenized = TokenizedTexts.of(texts, self.settings.window, self.settings.stride)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, tokenized.texts, self._logits(tokenized))
        return sigmoid(max_logits)

    def _scorer(self, docs: DataFrame) -> Column:
        settings, *state = vars(self).values()
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                ToxicityModel(settings, *broadcast_state.value).scores(texts)
            )

        return apply_in_chunks(score, "double", _VALID_TEXT_EXPR)

    def _embed(
        self, tokenized: TokenizedTexts, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the embeddings, word ids, n-gram ids and n-gram counts of distinct tokens."""
        word_ids = self.vocabulary.get_indexer(tokenized.hashes[tokens]) + 1
        gram_ids, counts = tokenized.grams_of(tokens)
        pooled = np.add.reduceat(
            self.gram_vectors.take(gram_ids, axis=0), lengths_to_offsets(counts)[:-1]
        )
        pooled /= np.sqrt(counts)[:, None]
        return (
            np.hstack([self.word_vectors.take(word_ids, axis=0), pooled]),
            word_ids,
            gram_ids,
            counts,
        )

    def _logits(self, tokenized: TokenizedTexts) -> np.ndarray:
        vectors = self._embed(tokenized, np.arange(len(tokenized.hashes)))[0]
        logits = np.zeros(len(tokenized.starts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            tokens, mask = tokenized.windows(batch)
            logits[batch] = forward(
                self.network, vectors.take(tokens, axis=0).mT, mask
            )[0]
        return logits

    def _learn(
        self, tokenized: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        settings = self.settings
        optimiser = Adam(self.network)
        targets = labels[tokenized.texts]
        token_scores = self._embed(tokenized, np.arange(len(tokenized.hashes)))[0][:, 0]
        prefix_sums = np.append(0, token_scores[tokenized.tokens].cumsum(dtype=float))
        initial_scores = (
            prefix_sums[tokenized.starts + tokenized.lengths]
            - prefix_sums[tokenized.starts]
        )
        for stage in range(settings.stages):
            order = np.lexsort(
                (
                    -self._logits(tokenized) if stage else -initial_scores,
                    tokenized.texts,
                )
            )
            top_windows = order[run_start_mask(tokenized.texts[order])]
            positives, hard_negatives = (
                top_windows[targets[top_windows] == label] for label in (1, 0)
            )
            pools = positives, hard_negatives, np.flatnonzero(targets == 0)
            lr_scale = 1 - stage / settings.stages
            for _ in range(settings.steps_per_stage):
                samples = [
                    rng.choice(pool, settings.batch_windows // 3) for pool in pools
                ]
                batch = np.concatenate(samples)
                drop_words = rng.random() < settings.word_dropout
                self._step(
                    tokenized, batch, targets[batch], optimiser, lr_scale, drop_words
                )

    def _step(
        self,
        tokenized: TokenizedTexts,
        batch: np.ndarray,
        targets: np.ndarray,
        optimiser: Adam,
        lr_scale: float,
        drop_words: bool,
    ) -> None:
        """Take one gradient step on the mean cross-entropy of a batch of windows.

        Embeddings use plain SGD so that rare words are updated less than common ones.
        ``drop_words`` masks the word embeddings, forcing the network to rely on character n-grams.
        """
        tokens, mask = tokenized.windows(batch)
        unique_tokens, inverse = np.unique_inverse(tokens)
        vectors, word_ids, gram_ids, counts = self._embed(tokenized, unique_tokens)
        if drop_words:
            vectors[:, : self.settings.word_size] = word_ids[:] = 0
        logits, trace = forward(self.network, vectors[inverse].mT, mask, learning=True)
        probs = sigmoid(logits)
        sample_weights = np.where(targets, probs / (probs + _DOUBT * (1 - probs)), 1)
        logit_grads = (sample_weights * (probs - targets) / len(batch)).astype(
            np.float32
        )
        param_grads, input_grads = backward(self.network, trace, logit_grads)
        optimiser.step(param_grads, lr_scale * self.settings.learning_rate)

        token_grads = [
            np.bincount(inverse.ravel(), grad.ravel())
            for grad in input_grads.swapaxes(0, 1)
        ]
        updates = (
            -lr_scale * self.settings.embedding_rate * np.stack(token_grads, axis=1)
        )
        word_updates, gram_updates = np.split(
            updates, [self.settings.word_size], axis=1
        )
        self.word_vectors[word_ids[word_ids > 0]] += word_updates[word_ids > 0]
        np.add.at(
            self.gram_vectors,
            gram_ids,
            (gram_updates / np.sqrt(counts)[:, None]).repeat(counts, 0),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Null, conflicting and non-binary labels are ignored, and rows are deduplicated by id. Unless
    both classes have a text with words, the model scores everything as non-toxic. Among
    near-duplicates with the same label, only the first is used for training.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    labels = get_valid_labels(labels, docs)
    sample = sample_labelled_texts(
        docs, labels, training.sample_rows, training.sample_bytes
    )
    rows = (
        sample.selectExpr("doc_id", "label", f"{_VALID_TEXT_EXPR} AS text")
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel.train(
        rows["text"].combine_chunks(), rows["label"].to_numpy(), training
    )


def _mask_duplicate_labels(tokenized: TokenizedTexts, labels: np.ndarray) -> np.ndarray:
    """Return the labels with -1 for texts that have no words or nearly duplicate an earlier text.

    Otherwise every rare word in a heavily duplicated text would look predictive of its class.
    Near-duplicates are detected within each class by the MinHash of their eight-word shingles.
    """
    seen, labels = set(), labels.copy()
    for text_id, tokens in enumerate(
        np.split(tokenized.tokens, tokenized.bounds[1:])[:-1]
    ):
        starts = np.arange(max(len(tokens) - 7, min(len(tokens), 1)))
        hashes = rolling_hashes(
            tokenized.hashes[tokens], starts, np.minimum(starts + 8, len(tokens))
        )
        dedup_key = labels[text_id], hashes.min(initial=np.iinfo(np.uint64).max)
        if dedup_key in seen or not len(tokens):
            labels[text_id] = -1
        seen.add(dedup_key)
    return labels


def _count_texts_per_class(
    tokenized: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-class document frequency of each word and each n-gram."""
    word_counts, gram_counts = (
        np.zeros((2, n), np.int32) for n in (len(tokenized.hashes), 1 << _GRAM_BITS)
    )
    for text_id in np.flatnonzero(labels >= 0):
        tokens = tokenized.tokens[
            tokenized.bounds[text_id] : tokenized.bounds[text_id + 1]
        ]
        # With NumPy advanced indexing, a repeated index is incremented only once.
        word_counts[labels[text_id], tokens] += 1
        gram_counts[labels[text_id], tokenized.grams_of(tokens)[0]] += 1
    return word_counts, gram_counts


def _significant_log_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's thresholded toxic-to-clean log-count ratio, scaled by significance."""
    clean, toxic = counts
    toxic_fraction = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (np.maximum(clean + toxic, 1) * expected))
        for count, expected in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )
    log_ratio = np.log(
        (toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1)
    )
    return np.clip(log_likelihood_ratio / _LEAST_SURPRISE - 1, 0, 1) * np.clip(
        log_ratio - _LEAST_RATIO, 0, 3
    )
