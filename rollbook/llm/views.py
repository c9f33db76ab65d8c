"""Two separate feature views of a document, with a logistic regression classifier for each.

The content view holds hashed bag-of-words features. The page view has no lexical features: it uses
only document metadata and layout statistics.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, pmod, xxhash64

from rollbook.llm.batches import build_list_array, list_parts, text_bytes
from rollbook.llm.words import ALPHANUMERIC, LOWER_CASE, Words, mix_hash

FEATURE_SCHEMA = "content array<int>, page array<float>"

_CONTENT_HASH_BITS = 22
_STEM_BYTES, _ENDING_BYTES = 5, 2
_CATEGORIES = ("source", "lang")
_CATEGORY_SLOTS = 32
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"|<>{}[]\\/_=\t",
    b"#$%&*+@^`~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)


def get_view_input_columns(docs: DataFrame) -> list[Column]:
    """Return the input columns for `describe`. Missing metadata columns are treated as null."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (col(name) if name in docs.columns else lit(None)).cast(data_type)

    slots = [
        pmod(xxhash64(column_or_null(name, "string")), _CATEGORY_SLOTS)
        for name in _CATEGORIES
    ]
    return [text_bytes(), greatest(column_or_null("n_chars", "long"), lit(0)), *slots]


def describe(
    texts: pa.Array, n_chars: pa.Array, *slots: pa.Array
) -> list[pa.ListArray]:
    """Extract the content and page feature columns defined by `FEATURE_SCHEMA`."""
    texts = texts.to_pylist()
    tokens = Words(texts, LOWER_CASE)
    one_hot = [np.eye(_CATEGORY_SLOTS)[category.to_numpy()] for category in slots]
    page = np.column_stack(
        [
            np.log1p(n_chars.to_numpy()),
            *one_hot,
            _extract_layout_features(texts, tokens),
        ]
    )
    page_offsets = np.arange(len(texts) + 1) * page.shape[1]
    return [
        _extract_content_features(texts, tokens),
        build_list_array(page_offsets, page.astype(np.float32).ravel()),
    ]


def _extract_content_features(texts: Sequence[bytes], tokens: Words) -> pa.ListArray:
    """Return the distinct word, stem and suffix hashes per text. Suffixes include punctuation."""
    words = Words(texts, ALPHANUMERIC)
    stems = words.packed(words.starts, np.minimum(words.lengths, _STEM_BYTES))
    suffix_lengths = np.minimum(tokens.lengths, _ENDING_BYTES)
    suffixes = tokens.packed(
        tokens.starts + tokens.lengths - suffix_lengths, suffix_lengths
    )
    hashes = np.concatenate(
        [words.fingerprints(), mix_hash(stems), mix_hash(~suffixes)]
    )
    text_indices = np.concatenate([words.owners(), words.owners(), tokens.owners()])
    features = (hashes >> np.uint64(64 - _CONTENT_HASH_BITS)).view(np.int64)
    keys = np.sort(text_indices << _CONTENT_HASH_BITS | features)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _CONTENT_HASH_BITS)
    return build_list_array(
        offsets, (keys & ((1 << _CONTENT_HASH_BITS) - 1)).astype(np.int32)
    )


def _extract_layout_features(texts: Sequence[bytes], tokens: Words) -> np.ndarray:
    """Build features from byte class ratios, repeated word rate, and mean word and line lengths."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = byte_counts.sum(1) + 1
    word_lengths = sizes / (tokens.counts + 1)
    line_lengths = sizes / (byte_counts[:, ord("\n")] + 1)
    prefixes = tokens.packed(tokens.starts, tokens.lengths)
    text_indices = tokens.owners()
    is_repeat = (prefixes[1:] == prefixes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    repeat_rates = np.bincount(text_indices[1:][is_repeat], minlength=len(texts)) / (
        tokens.counts + 1
    )
    ratios = np.column_stack(
        [byte_counts @ _BYTE_CLASS_MATRIX / sizes[:, None], repeat_rates]
    )
    return np.column_stack(
        [10 * np.sqrt(ratios), np.log(word_lengths), np.log(line_lengths)]
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, inputs: np.ndarray, targets: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Minimise the L2-regularised log loss using Newton's method with step halving."""
        design = np.column_stack([inputs, np.ones(len(inputs))])
        penalties = np.append(np.full(inputs.shape[1], penalty), 0.01)

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            sample_losses = np.logaddexp(0, log_odds) - targets * log_odds
            return sample_losses.sum() + penalties @ weights**2 / 2

        weights = np.zeros(len(penalties))
        for _ in range(30):
            probabilities = logistic(design @ weights)
            gradient = design.T @ (probabilities - targets) + penalties * weights
            weighted_design = (
                design * np.sqrt(probabilities * (1 - probabilities))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalties), gradient
            )
            if step @ gradient < 1e-3:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        return cls(weights[:-1], weights[-1])

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights + self.intercept


class PageClassifier:
    """Logistic regression on all features of the page view."""

    def __init__(self, page: pa.ListArray, targets: np.ndarray):
        self._centre = self._matrix(page).mean(0)
        self._regression = LogisticModel.fit(
            self._matrix(page) - self._centre, targets, penalty=1.0
        )

    def log_odds(self, page: pa.ListArray) -> np.ndarray:
        return self._regression.log_odds(self._matrix(page) - self._centre)

    @staticmethod
    def _matrix(page: pa.ListArray) -> np.ndarray:
        return page.flatten().to_numpy().reshape(len(page), -1)


class ContentClassifier:
    """Logistic regression on the top binary content features, selected by a G-test."""

    def __init__(
        self, content: pa.ListArray, targets: np.ndarray, n_features: int = 200
    ):
        offsets, features = list_parts(content)
        vocab, doc_freq = np.unique(features, return_counts=True)
        vocab = vocab[doc_freq > 2]
        doc_freq = doc_freq[doc_freq > 2]
        neg_features = np.sort(features[np.repeat(targets == 0, np.diff(offsets))])
        neg_freq = np.searchsorted(neg_features, vocab, "right") - np.searchsorted(
            neg_features, vocab
        )
        n_docs = len(targets)
        n_neg = np.count_nonzero(targets == 0)
        split_entropy = _entropy(neg_freq, doc_freq) + _entropy(
            n_neg - neg_freq, n_docs - doc_freq
        )
        info_gains = _entropy(n_neg, n_docs) - split_entropy
        top_indices = np.argsort(-info_gains, kind="stable")[:n_features]
        # If all features were noise, about one would exceed this gain threshold by chance.
        self._features = np.sort(
            vocab[top_indices[info_gains[top_indices] > np.log(len(vocab) + 1)]]
        )
        self._regression = LogisticModel.fit(
            self._matrix(content), targets, penalty=0.3
        )

    def log_odds(self, content: pa.ListArray) -> np.ndarray:
        return self._regression.log_odds(self._matrix(content))

    def _matrix(self, content: pa.ListArray) -> np.ndarray:
        offsets, features = list_parts(content)
        positions = np.flatnonzero(np.isin(features, self._features, kind="table"))
        indicators = np.zeros((len(content), len(self._features)))
        row_indices = np.searchsorted(offsets, positions, side="right") - 1
        indicators[
            row_indices, np.searchsorted(self._features, features[positions])
        ] = 1
        return indicators


def _entropy(subset_size: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the binary entropy of `subset_size / total` in nats, multiplied by `total`."""
    return sum(
        -count * np.log((count + 1e-12) / (total + 1e-12))
        for count in (subset_size, total - subset_size)
    )
