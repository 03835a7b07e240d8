"""Document quality: histogram gradient-boosted trees over statistics of the text.

Training takes a bounded sample of labelled documents, so the model is fitted on
one machine; scoring runs over every text in Arrow batches. The fitted trees are
complete binary trees flattened into arrays, and a batch walks all of them level
by level with numpy indexing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_by_value

MAX_TRAINING_ROWS = 20_000

FEATURES = [
    "log_bytes", "log_words", "mean_word_bytes", "distinct_word_share", "top_word_share",
    "upper_share", "digit_share", "symbol_share", "common_symbol_share", "stop_share",
    "space_share", "symbol_end_share", "repeated_line_share", "log_line_words",
]

# byte classes: ASCII upper case, digits, sentence punctuation, other ASCII symbols
_UPPER = np.arange(65, 91)
_DIGITS = np.arange(48, 58)
_STOPS = np.frombuffer(b".,;:!?'\"-", np.uint8)
_SYMBOLS = np.array([b for b in range(33, 127)
                     if not chr(b).isalnum() and b not in _STOPS], np.int64)


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``FEATURES`` for one whole text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, n_words, n_lines = max(len(raw), 1), max(len(words), 1), max(len(lines), 1)
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    common = Counter(words)
    symbols = bytes_of[_SYMBOLS]
    return [
        np.log1p(len(raw)), np.log1p(len(words)), sum(map(len, words)) / n_words,
        len(common) / n_words, max(common.values(), default=0) / n_words,
        bytes_of[_UPPER].sum() / n, bytes_of[_DIGITS].sum() / n, symbols.sum() / n,
        symbols.max() / n, bytes_of[_STOPS].sum() / n, (n - sum(map(len, words))) / n,
        sum(word[-1:] in b"!#$%&*<>=|~^" for word in words) / n_words,
        1 - len(set(lines)) / n_lines, np.log1p(n_words / n_lines),
    ]


def statistics_matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], float).reshape(len(texts), len(FEATURES))


@dataclass
class BoostedTrees:
    """Complete trees in arrays: node k of a tree has the children 2k+1 and 2k+2."""

    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes): greater values go right
    value: np.ndarray      # (trees, leaves)
    bias: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        rows, trees = len(x), len(self.feature)
        node = np.zeros((rows, trees), np.int64)
        which_row, which_tree = np.arange(rows)[:, None], np.arange(trees)[None, :]
        inner = self.feature.shape[1]
        for _ in range(int(np.log2(inner + 1))):
            split_on = self.feature[which_tree, node]
            node = 2 * node + 1 + (x[which_row, split_on] > self.threshold[which_tree, node])
        return self.bias + self.value[which_tree, node - inner].sum(axis=1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(x)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4,
                      rate: float = 0.15, bins: int = 64, min_weight: float = 1.0,
                      ridge: float = 1.0) -> BoostedTrees:
    """Gradient boosting of the logistic loss with gradients summed into feature histograms.

    Without rows, every probability is one half; with one class, it is near that class.
    """
    inner, width = 2 ** depth - 1, x.shape[1] if x.ndim == 2 else len(FEATURES)
    positive = (y.sum() + 0.5) / (len(y) + 1)
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), float(np.log(positive / (1 - positive))))
    if len(y) == 0 or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    margin = np.full(len(y), model.bias)
    columns = np.arange(width)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            slot = (((node - first)[:, None] * width + columns) * bins + binned).ravel()
            shape = (count, width, bins)
            g = np.bincount(slot, np.repeat(gradient, width), count * width * bins).reshape(shape)
            h = np.bincount(slot, np.repeat(weight, width), count * width * bins).reshape(shape)
            left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = (left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge)
                    - all_g ** 2 / (all_h + ridge))
            gain[(left_h < min_weight) | (all_h - left_h < min_weight)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    model.feature[t, first + k], model.threshold[t, first + k] = f, edges[f][b]
            split_on = model.feature[t, node]
            node = 2 * node + 1 + (x[np.arange(len(y)), split_on] > model.threshold[t, node])
        leaf = node - inner
        total_g = np.bincount(leaf, gradient, inner + 1)
        total_h = np.bincount(leaf, weight, inner + 1)
        model.value[t] = rate * total_g / (total_h + ridge)
        margin += model.value[t][leaf]
    return model


def train_quality_model(documents: DataFrame, labels: DataFrame, text_col: str = "text",
                        id_col: str = "doc_id", label_col: str = "quality",
                        max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit the classifier on at most ``max_rows`` labelled documents, picked by a hash of the id.

    ``labels`` holds the ids and 0/1 labels to learn from; rows with a null id or
    label are left out, and an id labelled twice counts twice. Only the text
    statistics and labels of the sample reach the driver.
    """
    picked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = (texts.join(F.broadcast(picked), "id")
              .select("label", _statistics_column(F.col("text")).alias("x")).limit(2 * max_rows).toPandas())
    # rows arrive in task order; a fixed order makes the fitted model repeatable
    rows = np.array(sorted([r.label, *r.x] for r in sample.itertuples()), float).reshape(-1, 1 + len(FEATURES))
    return fit_boosted_trees(rows[:, 1:], rows[:, 0])


def _statistics_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics_matrix(texts)), dtype=object)

    return statistics(text)


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Probability that a text is of good quality, from the whole text alone.

    Null and empty texts are scored as texts without words.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probabilities(statistics_matrix(texts)))

    return score(text)


ship_by_value(__name__)
