"""A binary bag-of-subwords classifier (Joulin et al., 2017).

A text's subwords are its words and their character n-grams, including word boundaries. Each has an
embedding; the mean of a text's embeddings goes through a linear layer and a softmax. The embeddings
and the layer are trained jointly. A misspelling unseen in training still shares most n-grams, and
therefore most embeddings, with the correctly spelled word.
"""

import functools
import itertools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from facetwise.functions.arrays import lengths_to_offsets
from facetwise.functions.vectorized import batch_by_size, apply_in_chunks
from facetwise.llm.texts import BATCH_BYTES
from facetwise.llm.words import split_words

NGRAM_LENGTHS = range(3, 7)
# Width of a subword hash in bits. Bucket 0 means "no subword".
BUCKET_BITS = 22

# Odd multipliers for the rolling n-gram hash and its final mixing step.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_WHITESPACE_PATTERN = re.compile(rb"\s")
_ENTRY_BATCH_SIZE = 1 << 16
# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    Only the ``max_subwords`` subwords most strongly associated with class 1 get a non-zero
    embedding, and only if their G statistic reaches ``min_evidence`` (10.83 is p = 0.001). With few
    labels, keeping the rest would cause overfitting. As a result, a text is assigned to class 1
    based on the subwords it contains, not on the absence of words typical of class 0.
    """

    dimension: int = 16
    max_subwords: int = 50_000
    min_evidence: float = 10.83
    epochs: int = 200
    learning_rate: float = 0.03
    weight_decay: float = 1e-4
    seed: int = 42


class _SubwordFrequencies(NamedTuple):
    """Sparse matrix entries in COO format: ``share`` is the relative frequency of ``subword`` in ``text``."""

    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray


def _hash_subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets indexed by (subword type, start position), and each text's column offset."""
    words = split_words(texts)
    size = len(words.codes)
    codes = np.pad(words.codes, (0, NGRAM_LENGTHS[-1])).astype(np.uint32)
    buckets = np.zeros((len(NGRAM_LENGTHS) + 1, size), dtype=np.uint32)
    buckets[-1, words.starts] = words.hashes >> (64 - BUCKET_BITS)

    hashes = (codes[:size] + _SPREAD) * _ROLL + codes[1 : size + 1]
    within_word = np.ones(size, dtype=bool)
    for row, length in enumerate(NGRAM_LENGTHS):
        hashes = hashes * _ROLL + codes[length - 1 : size + length - 1]
        within_word &= codes[length - 2 : size + length - 2] != 0
        buckets[row] = (
            (hashes ^ hashes >> 15) * _SPREAD >> (32 - BUCKET_BITS)
        ) * within_word
    return buckets, words.text_starts[:-1] - 1


def _pieces(text: bytes) -> Iterator[bytes]:
    """Split a long text into chunks to limit memory use. Splits fall on whitespace, which no subword spans."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + BATCH_BYTES):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def _count_subwords(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct subword buckets and their counts for each text."""
    for batch in batch_by_size(texts, BATCH_BYTES):
        if len(batch[0]) > BATCH_BYTES:
            chunk_buckets = (
                _hash_subwords([chunk])[0].ravel() for chunk in _pieces(batch[0])
            )
            counts = sum(
                np.bincount(buckets, minlength=1 << BUCKET_BITS)
                for buckets in chunk_buckets
            )
            nonempty_buckets = np.flatnonzero(counts[1:]) + 1
            yield nonempty_buckets, counts[nonempty_buckets]
        else:
            buckets, offsets = _hash_subwords(batch)
            yield from (
                np.unique(ids[ids != 0], return_counts=True)
                for ids in np.split(buckets, offsets[1:], axis=1)
            )


def _g_statistics(doc_counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Compute each subword's G-test statistic from its per-class document counts and the class sizes."""
    g_stats = np.zeros(doc_counts.shape[1])
    for observed in (doc_counts, class_totals - doc_counts):
        expected = class_totals * observed.sum(axis=0) / max(class_totals.sum(), 1)
        g_stats += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    return g_stats


def _log_rate_ratios(term_counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each subword's rate in class 1 to its rate in class 0.

    Two pseudocounts, split in proportion to class size, keep the result finite.
    """
    class_proportions = (class_totals + 1) / (class_totals + 1).sum()
    neg_log_rate, pos_log_rate = np.log(term_counts / class_proportions + 2)
    return pos_log_rate - neg_log_rate


def _select_subwords(
    texts: Sequence[bytes], labels: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with class 1 and their scores (G statistic times log rate ratio).

    The G statistic alone would favour an insult's common syllables, which also occur in harmless words.
    """
    doc_counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
    term_counts = np.zeros(doc_counts.shape, dtype=np.float32)
    for (buckets, counts), label in zip(_count_subwords(texts), labels, strict=True):
        doc_counts[label, buckets] += 1
        term_counts[label, buckets] += counts
    candidates = np.flatnonzero(doc_counts[1])
    class_totals = np.bincount(labels, minlength=2)[:, None]
    g_stats = apply_in_chunks(
        lambda buckets: _g_statistics(doc_counts[:, buckets], class_totals), candidates
    )
    scores = g_stats * _log_rate_ratios(
        term_counts[:, candidates], term_counts.sum(axis=1, dtype=float, keepdims=True)
    )
    significant = np.flatnonzero((g_stats >= config.min_evidence) & (scores > 0))
    selected = significant[
        np.argsort(-scores[significant], kind="stable")[: config.max_subwords]
    ]
    return candidates[selected], scores[selected]


def _compute_subword_frequencies(
    texts: Sequence[bytes], vocabulary: np.ndarray
) -> list[_SubwordFrequencies]:
    vocab_ids = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    vocab_ids[vocabulary] = np.arange(len(vocabulary))

    def iter_text_frequencies() -> Iterator[_SubwordFrequencies]:
        for text_id, (buckets, counts) in enumerate(_count_subwords(texts)):
            in_vocab = vocab_ids[buckets] >= 0
            freqs = (counts[in_vocab] / max(counts.sum(), 1)).astype(np.float32)
            yield _SubwordFrequencies(
                np.full(len(freqs), text_id, dtype=np.int32),
                vocab_ids[buckets[in_vocab]],
                freqs,
            )

    batches = batch_by_size(
        iter_text_frequencies(), _ENTRY_BATCH_SIZE, lambda entries: len(entries.text)
    )
    return [
        _SubwordFrequencies(*map(np.concatenate, zip(*batch, strict=True)))
        for batch in batches
    ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins (logit 1 minus logit 0) to class 1 probabilities, equivalent to a two-class softmax."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SubwordModel:
    """A trained subword classifier.

    ``vectors`` holds one embedding per entry in ``buckets``. ``layer`` and ``bias`` map a text's
    mean embedding to two logits.
    """

    buckets: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's probability of class 1. A text with no words is embedded as the zero vector."""
        chunks = [list(_pieces(text)) for text in texts]
        sums = np.hstack(
            [
                self._sums(batch)
                for batch in batch_by_size(itertools.chain(*chunks), BATCH_BYTES)
            ]
        )
        margin_sums, counts = np.add.reduceat(
            sums, lengths_to_offsets(list(map(len, chunks)))[:-1], axis=1
        )
        return _sigmoid(
            margin_sums / np.maximum(counts, 1) + self.bias[1] - self.bias[0]
        )

    def _sums(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's sum of subword margins (row 0) and subword count (row 1)."""
        buckets, offsets = _hash_subwords(texts)
        position_totals = self._margins.take(buckets).sum(axis=0), (buckets != 0).sum(
            axis=0, dtype=np.uint8
        )
        return np.array(
            [
                np.add.reduceat(values, offsets, dtype=np.float64)
                for values in position_totals
            ]
        )

    @functools.cached_property
    def _margins(self) -> np.ndarray:
        """Precompute one margin per bucket. The layer is linear, so it can be applied before mean pooling."""
        margins = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
        margins[self.buckets] = self.vectors @ (self.layer[:, 1] - self.layer[:, 0])
        return margins


def fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig,
) -> SubwordModel:
    """Train a model by minimising weighted cross-entropy with full-batch Adam.

    If no subword is associated with class 1, the model predicts the smoothed class 1 prior for
    every text. That prior is 0 if the class has no examples.
    """
    buckets, importance = _select_subwords(texts, labels, config)
    with np.errstate(divide="ignore"):
        bias = np.log(np.bincount(labels, weights, 2) + [1, 0])
    rng = np.random.default_rng(config.seed)
    vectors = rng.normal(0, 0.01, (len(buckets), config.dimension))
    layer = rng.normal(0, 0.1, (config.dimension, 2))
    if not len(buckets):
        return SubwordModel(buckets, vectors, layer, bias)

    # Relative subword frequencies are tiny, so scale the embeddings to compensate. More important
    # subwords get a larger scale, so their embeddings grow faster and are less affected by weight decay.
    freqs = _compute_subword_frequencies(texts, buckets)
    scales = (
        importance
        / importance.max()
        / np.median(np.concatenate([batch.share for batch in freqs]))
    )
    weights = weights / weights.sum()

    parameters = (vectors, layer, bias)
    signs = np.array([-1.0, 1.0])
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, config.epochs + 1):
        coefs = scales * (vectors @ (layer @ signs))
        margins = sum(
            np.bincount(batch.text, batch.share * coefs.take(batch.subword), len(texts))
            for batch in freqs
        )
        errors = weights * (_sigmoid(margins + bias @ signs) - labels)
        d_coefs = sum(
            np.bincount(
                batch.subword, batch.share * errors.take(batch.text), len(buckets)
            )
            for batch in freqs
        )
        d_subword_logits = np.outer(scales * d_coefs, signs)
        gradients = (
            d_subword_logits @ layer.T + config.weight_decay * vectors,
            vectors.T @ d_subword_logits + config.weight_decay * layer,
            errors.sum() * signs,
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - _SMOOTHING**step)) + 1e-8
            parameter -= (
                config.learning_rate
                * first_moment
                / (1 - _MOMENTUM**step)
                / denominator
            )
    return SubwordModel(buckets, vectors * scales[:, None], layer, bias)
