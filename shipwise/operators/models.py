"""Lead-time models: holdout split, feature encoding, three regressors and their metrics.

* The split and the features are plain column expressions: the split is a seeded hash of
  ``row_id`` (reruns and repartitioning keep every row on its side), the numeric features
  are standardised with training mean and population deviation, and every categorical
  value seen in training gets one indicator (NULL is a category, unseen values encode as
  all zeros). Fitting them is one aggregate over the training rows.
* Least squares solves the normal equations: one distributed aggregate over the non-zero
  features of each row builds ``X'X`` and ``X'y`` (p x p with p about 30, whatever the row
  count) and the driver takes the minimum-norm solution. Full one-hot blocks next to an intercept are collinear by
  construction; the pseudo-inverse gives the unique least-squares fitted values, where an
  iterative solver would only approach them.
* The forest and boosting tell lines apart by bins and categories only. Lines are therefore
  merged into cells of equal features, whose number hardly grows with the lines. The trees of
  the forest grow side by side, one per bootstrap sample; a tree of boosting grows from sums
  over all tasks, per combination of the bins and categories of as many features as it has levels.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import combinations
from math import prod

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.functions import seeded_uniform
from shipwise.session import save

NUMERIC_FEATURES = ["distance_km", "units", "sales"]
CATEGORICAL_FEATURES = ["division", "ship_mode", "region", "factory"]
LABEL = "lead_time_days"
MODEL_NAMES = ["Linear Regression", "Random Forest", "Gradient Boosting"]

SPLIT_SEED = 42
TEST_FRACTION = 0.2

SAMPLE_PARTITIONS = 8

CELLS_PER_TASK = 20_000

# Boosting takes one job per tree as long as every task gives at most so many sums.
MOST_JOINT_SUMS = 250_000

# A tree's nodes lie level by level. One leads to ``left``, or to the node after it where the
# feature at ``split`` is greater than ``most``; a leaf leads to itself.
NODE = np.dtype([("split", "<i2"), ("most", "<i2"), ("left", "<i4"), ("value", "<f8")])


def holdout_flag(key: Column, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """True for about ``test_fraction`` of keys, fixed by key and seed alone."""
    return seeded_uniform(key, f"split:{seed}") < F.lit(test_fraction)


def modelling_rows(
    enriched: DataFrame,
    label: str = LABEL,
    numeric: list[str] = NUMERIC_FEATURES,
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Enriched lines usable for modelling (label and numeric features present) plus ``is_test``."""
    present = F.col(label).isNotNull()
    for c in numeric:
        present = present & F.col(c).isNotNull()
    return enriched.where(present).withColumn("is_test", holdout_flag(F.col("row_id"), seed, test_fraction))


@dataclass(frozen=True)
class FeatureSpec:
    """Fitted encoding: training means and deviations, and the training categories."""

    numeric: list[str]
    means: dict[str, float]
    stds: dict[str, float]
    categorical: list[str]
    categories: dict[str, list[str | None]] = field(default_factory=dict)

    def names(self) -> list[str]:
        out = [f"{c}_scaled" for c in self.numeric]
        for c in self.categorical:
            out += [f"{c}={v}" for v in self.categories[c]]
        return out

    def scaled(self) -> list[Column]:
        """The standardised numeric features; a NULL stays NULL."""
        cols = []
        for c in self.numeric:
            std = self.stds[c]
            if std and std > 0:
                cols.append((F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(std))
            else:
                cols.append(F.when(F.col(c).isNotNull(), F.lit(0.0)))
        return cols

    def columns(self) -> list[Column]:
        """All feature expressions in a fixed order."""
        cols = self.scaled()
        for c in self.categorical:
            for v in self.categories[c]:
                hit = F.col(c).isNull() if v is None else F.coalesce(F.col(c) == F.lit(v), F.lit(False))
                cols.append(hit.cast("double"))
        return cols

    def nonzero(self) -> Column:
        """A training row's non-zero features as an array of (position in ``names``, value)."""
        cells = [F.struct(F.lit(i).alias("at"), c.alias("x")) for i, c in enumerate(self.scaled())]
        start = len(cells)
        for c in self.categorical:
            known = [v for v in self.categories[c] if v is not None]
            # A NULL category comes after all others.
            at = F.when(F.col(c).isNull(), start + len(known)).otherwise(
                F.array_position(F.array(*map(F.lit, known)).cast("array<string>"), F.col(c)).cast("int") - 1 + start
            )
            cells.append(F.struct(at.alias("at"), F.lit(1.0).alias("x")))
            start += len(self.categories[c])
        return F.array(*cells)

    def complete(self) -> Column:
        """True when every numeric input is present."""
        cond = F.lit(True)
        for c in self.numeric:
            cond = cond & F.col(c).isNotNull()
        return cond

    def vector(self) -> Column:
        """Dense feature vector for MLlib (a missing numeric is encoded as 0)."""
        from pyspark.ml.functions import array_to_vector  # slow to load, and tasks don't need it

        return array_to_vector(F.array(*[F.coalesce(c, F.lit(0.0)) for c in self.columns()]))


def fit_features(
    train: DataFrame,
    numeric: list[str] = NUMERIC_FEATURES,
    categorical: list[str] = CATEGORICAL_FEATURES,
) -> FeatureSpec:
    """Means, population deviations and category sets of the training rows."""
    aggs = []
    for c in numeric:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    for c in categorical:
        aggs += [
            F.array_sort(F.collect_set(c)).alias(f"v_{c}"),
            F.max(F.col(c).isNull().cast("int")).alias(f"n_{c}"),
        ]
    row = train.agg(*aggs).first()
    cats: dict[str, list[str | None]] = {}
    for c in categorical:
        values: list[str | None] = list(row[f"v_{c}"] or [])
        if row[f"n_{c}"]:
            values.append(None)
        cats[c] = values
    return FeatureSpec(
        numeric=list(numeric),
        means={c: row[f"m_{c}"] for c in numeric},
        stds={c: row[f"s_{c}"] for c in numeric},
        categorical=list(categorical),
        categories=cats,
    )


@dataclass(frozen=True)
class BinnedFeatures:
    """A :class:`FeatureSpec` whose numeric features are numbers of bins, counted from 0."""

    spec: FeatureSpec
    edges: dict[str, list[float]]

    def cell(self) -> Column:
        """The bin of each numeric feature, then the number of each category, from 1 on; 0 is a
        category that no training row had. Short, so that rows can be grouped and joined by it."""
        places = [_bin(F.col(c), self.edges[c]) for c in self.spec.numeric]
        for c in self.spec.categorical:
            known = [v for v in self.spec.categories[c] if v is not None]
            of_null = len(known) + 1 if None in self.spec.categories[c] else 0
            number = F.array_position(F.array(*map(F.lit, known)).cast("array<string>"), F.col(c))
            places.append(F.coalesce(number, F.lit(of_null)).cast("smallint"))
        # The JVM leaves long methods uncompiled, so this must not generate much code.
        return F.array(*places)

    def array(self, cell: Column | None = None) -> Column:
        """All features in the order of the spec's names, of a row or of its :meth:`cell`."""
        cell = self.cell() if cell is None else cell
        values = [F.get(cell, F.lit(i)) for i in range(len(self.spec.numeric))]
        for i, c in enumerate(self.spec.categorical, len(values)):
            values += [F.get(cell, F.lit(i)) == number for number in range(1, len(self.spec.categories[c]) + 1)]
        return F.array(*[value.cast("double") for value in values])

    def matrix(self, cells: np.ndarray) -> np.ndarray:
        """What :meth:`array` gives for cells that are the rows of a matrix."""
        numeric = len(self.spec.numeric)
        parts = [cells[:, :numeric]]
        for i, c in enumerate(self.spec.categorical, numeric):
            parts.append(cells[:, i, None] == np.arange(1, len(self.spec.categories[c]) + 1))
        return np.concatenate(parts, axis=1, dtype=np.int16)

    def bins(self) -> int:
        """The greatest number of bins of a feature."""
        return 1 + max(map(len, self.edges.values()), default=0)

    def sizes(self) -> list[int]:
        """How many values each place of :meth:`cell` can have."""
        return [1 + len(self.edges[c]) for c in self.spec.numeric] + [1 + len(self.spec.categories[c]) for c in self.spec.categorical]

    def complete(self) -> Column:
        return self.spec.complete()

    def vector(self) -> Column:
        from pyspark.ml.functions import array_to_vector

        return array_to_vector(self.array())


def _bin(value: Column, edges: list[float], first: int = 0) -> Column:
    """How many of the sorted edges are smaller, plus ``first``; none are smaller than NULL."""
    if not edges:
        return F.lit(first).cast("smallint")
    middle = len(edges) // 2
    return F.when(value > edges[middle], _bin(value, edges[middle + 1 :], first + middle + 1)).otherwise(_bin(value, edges[:middle], first))


def fit_bins(train: DataFrame, spec: FeatureSpec, bins: int, error: float = 0.001) -> BinnedFeatures:
    """Bins that hold about equal numbers of training rows."""
    quantiles = train.approxQuantile(spec.numeric, [i / bins for i in range(1, bins)], error)
    return BinnedFeatures(spec, {c: sorted(set(values)) for c, values in zip(spec.numeric, quantiles)})


@dataclass(frozen=True)
class LinearModel:
    """Least-squares coefficients over a :class:`FeatureSpec`."""

    spec: FeatureSpec
    intercept: float
    coefficients: list[float]

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        betas = iter(self.coefficients)
        for col in self.spec.scaled():
            expr = expr + F.lit(next(betas)) * col
        for c in self.spec.categorical:
            own = {v: next(betas) for v in self.spec.categories[c]}
            of_null = own.pop(None, 0.0)
            place = F.array_position(F.array(*map(F.lit, own)).cast("array<string>"), F.col(c)).cast("int") - 1
            known = F.get(F.array(*map(F.lit, own.values())).cast("array<double>"), place)
            expr = expr + F.when(F.col(c).isNull(), of_null).otherwise(F.coalesce(known, F.lit(0.0)))
        return F.when(self.spec.complete(), expr)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())


def fit_least_squares(train: DataFrame, spec: FeatureSpec, label: str = LABEL, rcond: float = 1e-10) -> LinearModel:
    """Ordinary least squares with intercept, no penalty, via the normal equations."""
    p = len(spec.names())
    own = F.array(
        F.struct(F.lit(p).alias("at"), F.lit(1.0).alias("x")),
        F.struct(F.lit(p + 1).alias("at"), F.col(label).cast("double").alias("x")),
    )
    products = (
        train.select(F.concat(spec.nonzero(), own).alias("cells"))
        .select("cells", F.explode("cells").alias("a"))
        .select("a", F.explode("cells").alias("b"))
        .where("a.at <= b.at")
        .groupBy(F.col("a.at").alias("i"), F.col("b.at").alias("j"))
        .agg(F.sum(F.col("a.x") * F.col("b.x")).alias("product"))
    )
    gram = np.zeros((p + 2, p + 2))
    for i, j, product in products.collect():  # as many rows as pairs of features
        gram[i, j] = gram[j, i] = product or 0.0
    gram, rhs = gram[: p + 1, : p + 1], gram[: p + 1, p + 1]
    beta = np.linalg.pinv(gram, rcond=rcond, hermitian=True) @ rhs
    return LinearModel(spec, float(beta[p]), [float(b) for b in beta[:p]])


@dataclass(frozen=True)
class Tree:
    """A regression tree over binned features."""

    nodes: np.ndarray

    def find(self, cells: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The place of each cell's leaf. ``cells`` has the values of :class:`BinnedFeatures`, a row per cell.
        The search starts at the root, or at the nodes ``at`` that the cells are known to reach."""
        rows, at = np.arange(len(cells)) * cells.shape[1], np.zeros(len(cells), int) if at is None else at
        cells, most = cells.ravel(), np.ascontiguousarray(self.nodes["most"])
        split, left = (self.nodes[name].astype(int) for name in ("split", "left"))
        while True:
            below = left[at] + (cells[rows + split[at]] > most[at])
            if (below == at).all():
                return at
            at = below

    def judge(self, cells: np.ndarray) -> np.ndarray:
        return self.nodes["value"][self.find(cells)]

    def predict(self, features) -> float:
        return float(self.judge(np.asarray(features)[None])[0])


@dataclass(frozen=True)
class Trees:
    """Trees that count alike."""

    trees: list[Tree]


@dataclass(frozen=True)
class TreeModel:
    """Regression trees in one or more parts; predictions are the sum over all trees, each
    times the weight of its part.

    Rows with equal bins and categories get equal predictions, so the trees only judge each
    such combination once. Their predictions are written first: as long as they are few, rows
    find theirs without a shuffle.
    """

    spec: BinnedFeatures
    parts: list[tuple[float, Trees]]

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        parts, features = self.parts, self.spec

        def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    cells = features.matrix(_matrix(batch.column(0)))
                    total = sum(weight * sum(tree.judge(cells) for tree in part.trees) for weight, part in parts)
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total)], names=["_cell_", "_pred_"])

        keyed = df.withColumn("_cell_", features.cell())
        # Cells take little space but much work, so they are dealt to all cores.
        cells = keyed.select("_cell_").distinct().repartition(df.sparkSession.sparkContext.defaultParallelism)
        judged = save(cells.mapInArrow(judge, "_cell_ array<smallint>, _pred_ double"), "cell_predictions")
        scored = keyed.join(judged, "_cell_")
        return scored.withColumn(output, F.when(self.spec.complete(), F.col("_pred_"))).drop("_cell_", "_pred_")


def _matrix(arrays: pa.ListArray) -> np.ndarray:
    """Arrays of small whole numbers, all of one length, as the rows of a matrix."""
    return arrays.flatten().to_numpy().astype(np.int16).reshape(len(arrays), -1)


def slots(binned: BinnedFeatures, cells: np.ndarray) -> np.ndarray:
    """Where cells count in a row of :func:`node_sums`: one line per feature and one for the total.
    A category that no training row had counts at 0, which is left out in the end."""
    numeric, bins = len(binned.spec.numeric), binned.bins()
    places, column = [1 + bins * i + cells[:, i] for i in range(numeric)], numeric
    for c in binned.spec.categorical:
        own = cells[:, column : column + len(binned.spec.categories[c])]
        first = 1 + bins * numeric + column - numeric
        places.append(np.where(own.any(1), first + own.argmax(1), 0))
        column += own.shape[1]
    return np.array([*places, np.full(len(cells), 1 + bins * numeric + column - numeric)], int)


def node_sums(slots: np.ndarray, at: np.ndarray, count: int, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights and weighted labels summed up for ``count`` nodes: per bin of each numeric feature,
    per category, and over all cells. ``at`` is each cell's node; negative ones don't count."""
    width, inside = slots[-1, 0] + 1, at >= 0
    place = (slots[:, inside] + at[inside] * width).ravel()
    weights, labels = weights[inside], labels[inside]
    found = [np.bincount(place, np.tile(x, len(slots)), count * width) for x in (weights, weights * labels)]
    return np.stack(found).reshape(2, count, width)[:, :, 1:]


def level_sums(binned: BinnedFeatures, tree: Tree, first: int, cells: np.ndarray, weights: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The :func:`node_sums` of every node from ``first`` on."""
    return node_sums(slots(binned, cells), tree.find(cells) - first, len(tree.nodes) - first, weights, labels)


def joint_sums(sizes: list[int], features: int, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` summed up for each combination of bins and categories that so many features can
    have, one choice of features after the other. ``cells`` has a :meth:`BinnedFeatures.cell` per row."""
    found = []
    for chosen in combinations(range(len(sizes)), features):
        shape = [sizes[i] for i in chosen]
        found.append(np.bincount(np.ravel_multi_index([cells[:, i] for i in chosen], shape), values, prod(shape)))
    return np.concatenate(found)


def sums_from_joint(binned: BinnedFeatures, features: int, joint: np.ndarray, tree: Tree, first: int) -> np.ndarray:
    """The :func:`level_sums` of a tree with fewer levels than ``features``. ``joint`` has the
    :func:`joint_sums` of weights and of weighted labels."""
    sizes, numeric, bins = binned.sizes(), len(binned.spec.numeric), binned.bins()
    tables, start = {}, 0
    for chosen in combinations(range(len(sizes)), features):
        shape = [sizes[i] for i in chosen]
        tables[chosen] = joint[:, start : start + prod(shape)].reshape(2, *shape)
        start += prod(shape)
    owner = [(i, None) for i in range(numeric)]
    owner += [(i, number) for i in range(numeric, len(sizes)) for number in range(1, sizes[i])]
    # Per node, the bins or categories it is left with of the features split on the way to it.
    kept: dict[int, dict[int, np.ndarray]] = {0: {}}
    for place, node in enumerate(tree.nodes[:first]):
        if node["left"] != place:
            i, number = owner[node["split"]]
            values = np.arange(sizes[i])
            above = values > node["most"] if number is None else values == number
            for side, own in enumerate((~above, above)):
                kept[node["left"] + side] = kept[place] | {i: own & kept[place].get(i, True)}
    found = np.zeros((2, len(tree.nodes) - first, numeric * bins + len(owner) - numeric + 1))
    for row, place in enumerate(range(first, len(tree.nodes))):
        column = numeric * bins
        for i, size in enumerate(sizes):
            chosen = next(c for c in tables if {i, *kept[place]} <= set(c))
            table = tables[chosen]
            for axis, other in enumerate(chosen, 1):
                if other != i and other in kept[place]:
                    table = table.compress(kept[place][other], axis)
            own = table.sum(tuple(axis for axis, other in enumerate(chosen, 1) if other != i))
            own = own * kept[place].get(i, 1)
            if i < numeric:
                found[:, row, i * bins : i * bins + size] = own
            else:
                found[:, row, column : column + size - 1] = own[:, 1:]
                column += size - 1
        found[:, row, -1] = own.sum(1)
    return found


def grow_tree(binned: BinnedFeatures, sums: Callable[[Tree, int], np.ndarray], max_depth: int) -> Tree:
    """A regression tree whose splits reduce the squared loss most, over all features.

    It grows level by level and only needs the :func:`level_sums` of each, which ``sums``
    gives for the tree so far and the place of the level's first node.
    """
    numeric, bins = len(binned.spec.numeric), binned.bins()
    binary = len(binned.spec.names()) - numeric
    feature = np.append(np.repeat(np.arange(numeric), bins), numeric + np.arange(binary))
    most = np.append(np.tile(np.arange(bins), numeric), np.zeros(binary, int))
    nodes, first = _leaves(0, 1), 0
    for depth in range(max(max_depth, 1)):
        level, count = nodes[first:], len(nodes) - first
        found = sums(Tree(nodes), first)
        total, low = found[:, :, -1:], found[:, :, :-1].copy()
        if not depth:
            level["value"] = total[1, :, 0] / total[0, :, 0]
        if not max_depth:
            break
        low[:, :, : numeric * bins] = low[:, :, : numeric * bins].reshape(2, count, numeric, bins).cumsum(-1).reshape(2, count, -1)
        low[:, :, numeric * bins :] = total - low[:, :, numeric * bins :]
        high = total - low
        apart = (low[0] > 0) & (high[0] > 0)
        explained = np.where(apart, low[1] ** 2 / np.where(apart, low[0], 1) + high[1] ** 2 / np.where(apart, high[0], 1), -1)
        best = explained.argmax(1)
        grows = explained[np.arange(count), best] > total[1, :, 0] ** 2 / total[0, :, 0] * (1 + 1e-12)
        if not grows.any():
            break
        level["split"][grows], level["most"][grows] = feature[best[grows]], most[best[grows]]
        level["left"][grows] = len(nodes) + 2 * np.arange(grows.sum())
        below = _leaves(len(nodes), 2 * grows.sum())
        for side, part in enumerate((low, high)):
            amounts = part[:, np.flatnonzero(grows), best[grows]]
            below["value"][side::2] = amounts[1] / amounts[0]
        first, nodes = len(nodes), np.append(nodes, below)
    return Tree(nodes)


def _leaves(first: int, count: int) -> np.ndarray:
    nodes = np.zeros(count, NODE)
    nodes["left"], nodes["most"] = first + np.arange(count), np.iinfo(np.int16).max
    return nodes


def fit_forest(
    train: DataFrame,
    spec: FeatureSpec,
    label: str = LABEL,
    num_trees: int = 200,
    max_depth: int = 12,
    seed: int = 42,
    max_bins: int = 32,
) -> TreeModel:
    """Random forest: bootstrap samples, all features considered at every split, mean of trees.

    The samples are drawn together, in one pass over the lines, and merged by bins and
    categories: a sample's size depends on the features and hardly on the number of lines.
    Each is then dealt to a task of its own, where its tree grows.
    """
    binned = fit_bins(train, spec, max_bins)
    samples = bootstrap_samples(train, binned, label, num_trees, seed)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, rows = _matrix(batch.column(0)), []
            for i in range(num_trees):
                weights, labels = (batch.column(1 + 2 * i + j).to_numpy() for j in (0, 1))
                drawn = weights > 0
                rows.append([i, *(x[drawn].tobytes() for x in (cells, weights, labels))])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["tree", "cells", "weights", "labels"])

    def grow(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("cells")  # sums depend on the order in their last digits
        cells, weights, labels = (
            np.frombuffer(b"".join(sample[name].to_pylist()), kind) for name, kind in (("cells", np.int16), ("weights", float), ("labels", float))
        )
        if not len(weights):
            return pa.table({"tree": pa.array([], pa.int64()), "nodes": pa.array([], pa.binary())})
        cells = binned.matrix(cells.reshape(len(weights), -1))
        places, at = slots(binned, cells), np.zeros(len(cells), int)

        def sums(tree: Tree, first: int) -> np.ndarray:
            nonlocal at
            at = tree.find(cells, at)
            return node_sums(places, at - first, len(tree.nodes) - first, weights, labels)

        tree = grow_tree(binned, sums, max_depth)
        return pa.table({"tree": sample["tree"][:1], "nodes": [tree.nodes.tobytes()]})

    dealt = samples.mapInArrow(deal, "tree long, cells binary, weights binary, labels binary").repartition(num_trees, "tree")
    grown = dealt.groupBy("tree").applyInArrow(grow, "tree long, nodes binary").collect()
    trees = [Tree(np.frombuffer(row.nodes, NODE)) for row in sorted(grown)]
    return TreeModel(binned, [(1 / len(trees), Trees(trees))])


def bootstrap_samples(train: DataFrame, binned: BinnedFeatures, label: str, samples: int, seed: int) -> DataFrame:
    """Bootstrap samples of the training rows, merged by bins and categories.

    Per ``cell`` of equal features and sample ``i``: ``weight_i``, how many rows were drawn, and
    ``label_i``, their mean label. Each row is drawn Poisson(1) times, so ``n`` rows with equal
    features and label are together drawn Poisson(n) times. A cell may come in several rows.
    """
    names = [f"{name}_{i}" for i in range(samples) for name in ("weight", "label")]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, labels, counts = (batch.column(i).to_numpy() for i in (1, 2, 3))
            random = np.random.default_rng([seed, int(keys[0]) % 2**64, int(keys[-1]) % 2**64, len(keys)])
            drawn = random.poisson(counts[:, None], (len(keys), samples)).astype(float)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            weights = np.add.reduceat(drawn, starts)
            means = np.add.reduceat(drawn * labels[:, None], starts) / np.maximum(weights, 1)
            columns = [pa.array(values[:, i]) for i in range(samples) for values in (weights, means)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(starts)), *columns], names=["cell", *names])

    equal = train.groupBy(binned.cell().alias("cell"), F.col(label).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    keyed = equal.select("cell", F.xxhash64(binned.array(F.col("cell"))).alias("key"), "label", "n")
    # A fixed number of partitions, as draws depend on which rows come together.
    dealt = keyed.repartition(SAMPLE_PARTITIONS, "key").sortWithinPartitions("key", "label")
    return dealt.mapInArrow(draw, ", ".join(["cell array<smallint>", *[f"{name} double" for name in names]]))


def fit_boosting(
    train: DataFrame,
    spec: FeatureSpec,
    label: str = LABEL,
    stages: int = 100,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    max_bins: int = 32,
) -> TreeModel:
    """Gradient-boosted regression trees on squared loss, no subsampling.

    The prediction starts at the training mean, and every tree is fitted to what is left and
    adds ``learning_rate`` of its own. Trees tell rows apart by their bins only, so rows with
    equal bins and categories are merged first, into a table whose size depends on the
    features and hardly on the number of lines. A tree grows from the sums per combination of
    features, which take one short job over that table. Where features have too many bins and
    categories for that, every level of a tree is a job.
    """
    binned = fit_bins(train, spec, max_bins)
    merged = train.groupBy(binned.cell().alias("cell")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"), F.avg(label).alias("label")
    )
    merged = save(merged, "merged_lines")
    # Stages are many short jobs, so tasks get enough cells to be worth starting.
    tasks = min(train.sparkSession.sparkContext.defaultParallelism, 1 + merged.count() // CELLS_PER_TASK)

    def pack(rows: Iterator) -> Iterator[tuple]:
        columns = list(zip(*rows))
        if columns:
            yield np.array(columns[0], np.int16), np.array(columns[1]), np.array(columns[2])

    blocks = merged.repartition(tasks, "cell").sortWithinPartitions("cell").rdd.mapPartitions(pack).persist()
    sizes = binned.sizes()
    features = min(max_depth, len(sizes))
    jointly = features == max_depth > 0 and sum(map(prod, combinations(sizes, features))) <= MOST_JOINT_SUMS
    if jointly:
        weights = sum(blocks.map(lambda block: joint_sums(sizes, features, *block[:2])).collect())

    trees, used, recent = [], [], ()
    for stage in range(stages + 1):
        # A tree without any split predicts the mean.
        depth, rate = (max_depth, learning_rate) if stage else (0, 1.0)
        left = blocks.map(partial(_without, binned, recent))
        if jointly:
            labels = sum(left.map(lambda block: joint_sums(sizes, features, block[0], block[1] * block[2])).collect())
            sums = partial(sums_from_joint, binned, features, np.stack([weights, labels]))
        else:
            sums = partial(_sums_of_blocks, binned, left)
        trees.append(grow_tree(binned, sums, depth))
        recent += ((rate, trees[-1]),)
        if len(recent) == 10:
            # Labels are only written now and then, as that takes longer than judging a few trees again.
            for old in used:
                old.unpersist()
            used, recent, blocks = [blocks], (), blocks.map(partial(_without, binned, recent)).persist()
    for old in (*used, blocks):
        old.unpersist()
    return TreeModel(binned, [(1.0, Trees(trees[:1])), (learning_rate, Trees(trees[1:]))])


def _without(binned: BinnedFeatures, trees: tuple[tuple[float, Tree], ...], block: tuple) -> tuple:
    """A block of cells whose labels are what the trees leave, each times its rate."""
    cells, weights, labels = block
    if trees:
        features = binned.matrix(cells)
        for rate, tree in trees:
            labels = labels - rate * tree.judge(features)
    return cells, weights, labels


def _sums_of_blocks(binned: BinnedFeatures, blocks: RDD, tree: Tree, first: int) -> np.ndarray:
    """The :func:`level_sums` of all blocks together."""

    def of_block(block: tuple) -> np.ndarray:
        cells, weights, labels = block
        return level_sums(binned, tree, first, binned.matrix(cells), weights, labels)

    return sum(blocks.map(of_block).collect())  # a few numbers per bin and category from every task


def save_model(model: LinearModel | TreeModel, path: str, spark: SparkSession) -> None:
    """Store a fitted model with its feature encoding in a new folder, for any later session."""
    features = model.spec
    description: dict = {"kind": type(model).__name__}
    if isinstance(features, BinnedFeatures):
        description["edges"], features = features.edges, features.spec
    description["features"] = asdict(features)
    if isinstance(model, LinearModel):
        description |= {"intercept": model.intercept, "coefficients": model.coefficients}
    else:
        description["weights"] = [weight for weight, _ in model.parts]
        rows = [(i, j, bytearray(tree.nodes.tobytes())) for i, (_, part) in enumerate(model.parts) for j, tree in enumerate(part.trees)]
        spark.createDataFrame(rows, "part int, tree int, nodes binary").write.parquet(f"{path}/trees")
    # Written last: a model without it is not complete.
    spark.createDataFrame([(json.dumps(description),)], "value string").coalesce(1).write.text(f"{path}/description")


def load_model(path: str, spark: SparkSession) -> LinearModel | TreeModel:
    """A model stored by :func:`save_model`."""
    description = json.loads(spark.read.text(f"{path}/description").first().value)
    features = FeatureSpec(**description["features"])
    if description["kind"] == "LinearModel":
        return LinearModel(features, description["intercept"], description["coefficients"])
    parts = [(weight, Trees([])) for weight in description["weights"]]
    for part, _, nodes in sorted(spark.read.parquet(f"{path}/trees").collect()):
        parts[part][1].trees.append(Tree(np.frombuffer(nodes, NODE)))
    return TreeModel(BinnedFeatures(features, description["edges"]), parts)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R^2 = 1 - SSE / SST in one aggregate."""
    e = F.col(label) - F.col(prediction)
    return scored.where(F.col(prediction).isNotNull() & F.col(label).isNotNull()).agg(
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.sum(e * e) / (F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
    )


def fit_model(name: str, train: DataFrame, spec: FeatureSpec, label: str = LABEL, **params):
    if name == "Linear Regression":
        return fit_least_squares(train, spec, label)
    if name == "Random Forest":
        return fit_forest(train, spec, label, **params)
    if name == "Gradient Boosting":
        return fit_boosting(train, spec, label, **params)
    raise ValueError(f"unknown model {name!r}")


def leaderboard(metric_rows: list[tuple[str, float, float, float]], spark) -> tuple[DataFrame, str]:
    """Metrics per model with ``is_best`` on the highest R^2 (the first listed on a tie)."""
    best_i = 0
    for i, row in enumerate(metric_rows):
        r2 = row[3]
        if r2 is not None and (metric_rows[best_i][3] is None or r2 > metric_rows[best_i][3]):
            best_i = i
    rows = [(m, rmse, mae, r2, i == best_i) for i, (m, rmse, mae, r2) in enumerate(metric_rows)]
    df = spark.createDataFrame(rows, "model string, rmse double, mae double, r2 double, is_best boolean")
    return df, metric_rows[best_i][0]


def model_scorer(model):
    """A candidate-line scorer that adds ``predicted_lead_time`` with a fitted model."""

    def score(df: DataFrame) -> DataFrame:
        return model.transform(df, "predicted_lead_time")

    return score


def holdout_residuals(scored: DataFrame, by: list[str], label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Per group of holdout rows: count, mean residual (label - prediction) and RMSE."""
    e = F.col(label) - F.col(prediction)
    return (
        scored.where(F.col("is_test") & F.col(prediction).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.avg(e).alias("mean_residual"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
        )
    )
