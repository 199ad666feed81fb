"""Exact k-nearest-neighbour votes without comparing every test row with every training row.

Training rows are cut into cells of a few thousand near rows each, and every
cell has the box that its rows fill:

1. Identical training vectors are collapsed to their ``k`` smallest (key,
   class) rows — more can never be chosen, so this is exact and bounds any
   group of duplicates.  The cut runs in two salted window passes, so a vector
   shared by a third of the rows is still split over many tasks.  Equal test
   vectors have equal neighbours and are searched once.
2. The ``k``-th distance within a test vector's own cell bounds its true
   ``k``-th neighbour distance.
3. Only cells whose box comes as near as that bound can hold neighbours.  Each
   gives its ``k`` best rows; the best of all vote, ranked by (distance, key,
   class), and ties go to the smallest class.

Where cells are cut follows from a sample of the rows.  This decides how many
cells are searched, never which neighbours are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklens.session import materialize

CELL_ROWS = 2048
CUT_SAMPLE = 50_000  # rows from which the cuts between cells are chosen
SEARCHED_AT_ONCE = 16_384  # test vectors that one task compares with a cell


def cut_cells(sample: np.ndarray, most: float) -> list[tuple[int, float, int, int]]:
    """A tree of cuts ``(axis, value, below, from)`` that leaves at most ``most`` sampled rows in a cell.

    ``below`` and ``from`` say where rows under the value and the others go on: to
    another cut, or to cell ``c`` if it is ``-1 - c``.
    """
    cuts: list[tuple[int, float, int, int]] = []
    cells = 0

    def cut(rows: np.ndarray) -> int:
        nonlocal cells
        spread = rows.max(axis=0) - rows.min(axis=0)
        if len(rows) <= most or not spread.any():
            cells += 1
            return -cells
        middle = np.median(rows, axis=0)
        # A common value may reach from the least one to the median: cut above it then.
        above = np.where(rows > middle, rows, np.inf).min(axis=0)
        values = np.where(middle > rows.min(axis=0), middle, above)
        share = (rows < values).mean(axis=0)
        balance = np.where(spread > 0, np.minimum(share, 1 - share), 0)
        even = balance >= min(0.125, balance.max())
        axis = int(np.argmax(np.where(even, rows.var(axis=0), -1.0)))
        at = len(cuts)
        cuts.append((axis, float(values[axis]), 0, 0))
        under = rows[:, axis] < values[axis]
        cuts[at] = (axis, float(values[axis]), cut(rows[under]), cut(rows[~under]))
        return at

    cut(sample)
    return cuts


def _search(placed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``q, d, key, label``: the ``k`` best rows within ``bound`` that each visit ``(q, x, bound, cell)`` finds in its cell."""
    parts = visits.groupBy("cell").agg(F.ceil(F.count("*") / SEARCHED_AT_ONCE).alias("parts"))
    asked = visits.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("q"), "parts")).drop("parts")
    held = placed.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            # By key, nulls first, then class: the order in which equal distances rank.
            held = held.sort_values(["key", "label"], na_position="first", ignore_index=True)
            rows, x = np.stack(held["x"].to_numpy()), np.stack(asked["x"].to_numpy())
            numbers, bounds = asked["q"].to_numpy(), asked["bound"].to_numpy()
            for at in range(0, len(x), 128):
                d = np.zeros((len(x[at:at + 128]), len(rows)))
                for j in range(rows.shape[1]):
                    gap = x[at:at + 128, j, None] - rows[None, :, j]
                    d += gap * gap
                limit = bounds[at:at + 128]
                if len(rows) > k:
                    limit = np.minimum(limit, np.partition(d, k - 1, axis=1)[:, k - 1])
                of, row = np.nonzero(d <= limit[:, None])
                order = np.lexsort((row, d[of, row], of))
                of, row = of[order], row[order]
                best = np.arange(len(of)) - np.searchsorted(of, of) < k
                of, row = of[best], row[best]
                found.append(pd.DataFrame({"q": numbers[at + of], "d": d[of, row], "key": held["key"].to_numpy()[row], "label": held["label"].to_numpy()[row]}))
        return pd.concat(found) if found else pd.DataFrame({"q": [], "d": [], "key": [], "label": []})

    types = dict(placed.dtypes)
    return asked.groupBy("cell", "part").cogroup(held.groupBy("cell", "part")).applyInPandas(
        nearest, f"q long, d double, key {types['key']}, label {types['label']}")


def knn_vote(train: DataFrame, test: DataFrame, k: int = 10, salts: int = 32, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Majority class of the ``k`` nearest training rows for every test row.

    ``train`` and ``test`` have ``key``, ``label`` (int) and ``x`` (array of
    doubles, no nulls).  Equal distances are broken by key, then label.
    Returns ``key, label, prediction``.
    """
    first = train.select("x").first()
    if first is None or not first["x"]:
        return test.select("key", "label", F.lit(None).cast("int").alias("prediction"))

    # 1. At most k rows per distinct training vector (two salted passes, exact), and every test vector once.
    salted = train.withColumn("_salt", F.pmod(F.xxhash64("key"), F.lit(salts)))
    order = [F.col("key"), F.col("label")]
    some = salted.withColumn("_r", F.row_number().over(Window.partitionBy("x", "_salt").orderBy(*order))).where(F.col("_r") <= k)
    kept = materialize(some.withColumn("_r", F.row_number().over(Window.partitionBy("x").orderBy(*order)))
                       .where(F.col("_r") <= k).select("key", "label", "x"))
    rows = kept.count()
    sample = kept.select("x").sample(min(1.0, CUT_SAMPLE / rows), seed=1).limit(2 * CUT_SAMPLE).toPandas()["x"]
    cuts = cut_cells(np.stack(sample.to_numpy()), max(1.0, cell_rows * len(sample) / rows)) if len(sample) else []

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Follow the cuts from the first one to each row's cell."""
        axes, values, below, others = (np.array(c) for c in zip(*cuts)) if cuts else [np.zeros(0)] * 4
        for batch in batches:
            at = np.full(len(batch), 0 if cuts else -1)
            while (inner := np.flatnonzero(at >= 0)).size:
                x, node = np.stack(batch["x"].to_numpy()[inner]), at[inner]
                at[inner] = np.where(x[np.arange(len(x)), axes[node]] < values[node], below[node], others[node])
            yield batch.assign(cell=-1 - at)

    def placed_in_cells(df: DataFrame) -> DataFrame:
        return materialize(df.mapInPandas(place, ", ".join(f"{name} {kind}" for name, kind in df.dtypes) + ", cell long"))

    placed = placed_in_cells(kept)
    asked = placed_in_cells(test.select("x").distinct().withColumn("q", F.monotonically_increasing_id()))

    # 2. Upper bounds from each vector's own cell.
    own = _search(placed, asked.withColumn("bound", F.lit(float("inf"))), k)
    bounds = own.groupBy("q").agg(F.when(F.count("*") >= k, F.max("d")).alias("bound"))
    bounded = asked.drop("cell").join(bounds, "q", "left").fillna(float("inf"), ["bound"])

    # 3. Every cell that comes as near.
    sides = placed.select("cell", F.posexplode("x").alias("axis", "v")).groupBy("cell", "axis").agg(F.min("v").alias("low"), F.max("v").alias("high")).toPandas()
    low, high = (sides.pivot(index="cell", columns="axis", values=side) for side in ("low", "high"))
    names, low, high = low.index.to_numpy(), low.to_numpy(), high.to_numpy()

    def near_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                x, total = np.stack(part["x"].to_numpy()), np.zeros((len(part), len(low)))
                # Summed like the distances between rows, so that rounding never makes a box seem farther than a row in it.
                for j in range(x.shape[1]):
                    gap = np.maximum(np.maximum(low[None, :, j] - x[:, j, None], x[:, j, None] - high[None, :, j]), 0.0)
                    total += gap * gap
                of, cell = np.nonzero(total <= part["bound"].to_numpy()[:, None])
                yield part.iloc[of].assign(cell=names[cell])

    visits = materialize(bounded.select("q", "x", "bound").mapInPandas(near_cells, "q long, x array<double>, bound double, cell long"))
    ranked = _search(placed, visits, k).withColumn("_r", F.row_number().over(Window.partitionBy("q").orderBy("d", "key", "label")))
    votes = ranked.where(F.col("_r") <= k).groupBy("q", "label").agg(F.count("*").alias("votes"))
    best = votes.groupBy("q").agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("prediction"))
    answers = asked.join(best, "q").select("x", "prediction")
    return test.join(answers, "x", "left").select("key", "label", "prediction")


def brute_force_vote(train: list[tuple], test: list[tuple], k: int = 10) -> dict:
    """Reference answer for small inputs: (key, label, x) tuples in, {(key, label): prediction} out."""
    out = {}
    for key, label, x in test:
        ranked = sorted(train, key=lambda r: (sum((a - b) ** 2 for a, b in zip(x, r[2])), r[0], r[1]))[:k]
        counts: dict = {}
        for r in ranked:
            counts[r[1]] = counts.get(r[1], 0) + 1
        out[(key, label)] = min(counts, key=lambda c: (-counts[c], c)) if counts else None
    return out
