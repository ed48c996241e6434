"""Quality classifier: gradient-boosted trees over statistics of a document's text.

Trees are grown on histograms of binned statistics, by logistic loss. All trees have the same depth and are kept as flat
arrays, so a whole batch of documents walks down all trees at once. A score depends on the text alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a model is fitted on, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 20_000
#: Documents with a lower score are rejected.
ACCEPTED = 0.3


def _byte_classes() -> np.ndarray:
    kinds = [str.islower, str.isupper, str.isdigit, lambda c: c in " ", lambda c: c in "\n\r\t", lambda c: c in ".,;:!?'\"-()"]
    table = np.zeros((256, len(kinds) + 2))
    for b in range(256):
        found = next((i for i, kind in enumerate(kinds) if b < 128 and kind(chr(b))), None)
        table[b, found if found is not None else len(kinds) + (b >= 128)] = 1
    return table


_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> list[float]:
    """Statistics of one text. Null and empty texts have all zeros."""
    if not text:
        return [0.0] * N_STATISTICS
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = counts[counts > 0] / len(data)
    words = text.split()
    different = set(words)
    lines = text.split("\n")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    letters = sum(word.isalpha() for word in different)
    return [
        *(counts @ _CLASSES / len(data)),
        np.log1p(len(data)),
        np.log1p(len(words)),
        float(-(share * np.log2(share)).sum()),
        counts.max() / len(data),
        len(zlib.compress(data, 1)) / len(data),
        float(sizes.mean()),
        float(sizes.std()),
        float(sizes.max()),
        float((sizes <= 2).mean()),
        len(different) / max(len(words), 1),
        letters / max(len(different), 1),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        sum(line.rstrip()[-1:] in (".", "!", "?") for line in lines) / len(lines),
    ]


N_STATISTICS = _CLASSES.shape[1] + 14


@dataclass
class Trees:
    """Complete binary trees. Node ``i`` has children ``2i+1`` and ``2i+2``; a document goes right above the threshold."""

    depth: int
    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # tree, inner node
    leaf: np.ndarray  # tree, leaf
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros((len(x), len(self.feature)), np.int64)
        tree = np.arange(len(self.feature))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.leaf[tree, node - (2**self.depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, n_trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Boost trees for labels 0 and 1. With one class or no rows, every score is the share of 1 (0.5 without rows)."""
    prior = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(prior / (1 - prior)))
    if len(np.unique(y)) < 2:
        return Trees(depth, np.zeros((0, 2**depth - 1), np.int64), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)), start)
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], x[:, f]) for f in range(width)], axis=1)
    edges = np.stack([np.concatenate([c, np.full(bins - len(c), np.inf)]) for c in cuts])
    columns = np.arange(width) * bins
    features, thresholds, leaves, total = [], [], [], np.full(n, start)
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        feature, threshold = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, n_nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * width * bins + columns + binned).ravel()
            shape = (n_nodes, width, bins)
            g, h = (
                np.bincount(place, np.repeat(v, width), n_nodes * width * bins).reshape(shape).cumsum(axis=2)
                for v in (gradient, hessian)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(n_nodes, -1).argmax(axis=1)
            f, b = best // bins, best % bins
            useful = gain.reshape(n_nodes, -1).max(axis=1) > 1e-6
            feature[first : first + n_nodes] = f
            threshold[first : first + n_nodes] = np.where(useful, edges[f, b], np.inf)
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        leaf = node - (2**depth - 1)
        value = np.bincount(leaf, gradient, 2**depth) / (np.bincount(leaf, hessian, 2**depth) + ridge) * rate
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return Trees(depth, np.array(features), np.array(thresholds), np.array(leaves), start)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit a model to ``labels`` (``doc_id, quality``) of ``docs`` (``doc_id, text``).

    At most ``max_rows`` labels take part, chosen by a hash of the id, so the sample sent to every task and the
    statistics sent to the driver are bounded. Labels that are null or name no document are left out. Repeated documents
    and labels take part once for each pair of them; further columns are ignored.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled", "label")
        .limit(max_rows)
    )
    statistics = F.pandas_udf(lambda texts: pd.Series([text_statistics(t) for t in texts]), "array<double>")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("labelled", "label", statistics(F.col("text")).alias("x"))
        .toPandas()
        .sort_values(["labelled", "label"])
    )
    x = np.array(rows["x"].tolist()).reshape(len(rows), N_STATISTICS)
    return fit_trees(x, rows["label"].to_numpy(dtype=float))


def quality_score(text: Column, model: Trees) -> Column:
    """The model's score of a text, from 0 to 1; higher means that label 1 is likelier. Null texts count as empty."""

    def score(texts: pd.Series) -> pd.Series:
        parts = [texts[i : i + 1000] for i in range(0, len(texts), 1000)]
        return pd.Series(
            np.concatenate([model.scores(np.array([text_statistics(t) for t in part])) for part in parts])
            if parts
            else np.zeros(0)
        )

    return F.pandas_udf(score, "double")(text)
