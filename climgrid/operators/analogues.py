"""Climate analogues: the place whose past climate is most like what another place will have.

A climate is eight numbers, the mean temperature and rain of each season. Distances are
measured in the spread that each number had at the place whose future it is, so
every place has a scale of its own and no common index of neighbours would do. Past
climates are cut into leaves of similar ones; a leaf whose bounds lie farther away than
the best found so far is never opened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import ship_package
from .indicators import ANNUAL_KEY
from .periods import assign_periods

RUN = ("model", "member")
NUMBERS = {f"{v}_{s.lower()}": (v, s) for v in ("tas", "pr") for s in C.SEASONS}
#: Distances that differ by less are ties.
TIE = 1e-9
LEAF_CELLS = 128
#: Futures that one task looks up among all past climates of their run.
TASK_CELLS = 50_000


def seasonal_numbers(cleaned: DataFrame) -> DataFrame:
    """The eight numbers of each cell and file-year."""
    season = C.season_of("month")
    return cleaned.groupBy(*ANNUAL_KEY).agg(*[F.avg(F.when(season == s, F.col(v))).alias(name) for name, (v, s) in NUMBERS.items()])


def climates(yearly: DataFrame, periods: DataFrame, complete: DataFrame) -> DataFrame:
    """``numbers`` per cell and complete period, and ``spread``, their standard deviations over its years.

    Cells that lack a number are left out. A number that never changes has a spread of 0.
    """
    kept = assign_periods(yearly, periods).join(complete, ["rcp", *RUN, "pername"], "left_semi")
    spread = [F.when(F.min(n) < F.max(n), F.stddev_samp(n)).when(F.count(n) > 1, 0.0) for n in NUMBERS]
    return (kept.groupBy("rcp", "pername", *RUN, "lat", "lon")
            .agg(F.array(*[F.avg(n) for n in NUMBERS]).alias("numbers"), F.array(*spread).alias("spread"))
            .filter(F.forall("numbers", F.isnotnull)))


def leaves(points: np.ndarray, size: int = LEAF_CELLS) -> list[np.ndarray]:
    """Cut ``points`` in halves along their widest number until at most ``size`` are left in each part."""
    scale = np.maximum(points.std(axis=0), 1e-12)
    done, todo = [], [np.arange(len(points))]
    while todo:
        part = todo.pop()
        if len(part) <= size:
            done.append(part)
            continue
        widest = int(np.argmax(np.ptp(points[part], axis=0) / scale))
        order = part[np.argpartition(points[part, widest], len(part) // 2)]
        todo += [order[:len(part) // 2], order[len(part) // 2:]]
    return done


def nearest(past: np.ndarray, future: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ``future`` the first row of ``past`` at the smallest distance in units of ``spread``, and that distance."""
    parts = leaves(past)
    low, high = (np.array([f(past[p], axis=0) for p in parts]) for f in (np.min, np.max))
    at, distance = np.zeros(len(future), np.int64), np.zeros(len(future))
    for k, (x, s) in enumerate(zip(future, spread)):
        bound = np.sqrt((((np.maximum(low - x, 0) + np.maximum(x - high, 0)) / s) ** 2).sum(axis=1))
        best, near = np.inf, []
        for leaf in np.argsort(bound):
            if bound[leaf] > best + 2 * TIE:
                break
            found = np.sqrt((((past[parts[leaf]] - x) / s) ** 2).sum(axis=1))
            best = min(best, found.min())
            close = found <= best + TIE
            near.append((parts[leaf][close], found[close]))
        rows, found = (np.concatenate(c) for c in zip(*near))
        tied = found <= best + TIE
        at[k], distance[k] = rows[tied].min(), best
    return at, distance


def climate_analogues(known: DataFrame, past: str = "1986-2005", future: str = "rcp85") -> DataFrame:
    """The analogue of every cell and period of scenario ``future`` among the ``past`` climates of the same run.

    ``known`` comes from :func:`climates`. Of several cells equally like it, the one with the smallest latitude, then
    longitude, is taken. Futures at cells whose past doesn't vary in some number are left out.
    """
    ship_package(known.sparkSession)
    then = known.filter((F.col("pername") == past) & (F.col("rcp") == "historical")).select(*RUN, "lat", "lon", "numbers", "spread")
    usable = F.forall("spread", lambda s: F.coalesce(s > 0, F.lit(False)))
    ahead = known.filter(F.col("rcp") == future).drop("spread").join(
        then.filter(usable).select(*RUN, "lat", "lon", "spread"), [*RUN, "lat", "lon"])
    most = ahead.groupBy(*RUN).count().agg(F.max("count")).first()[0] or 0
    tasks = most // TASK_CELLS + 1
    share = F.pmod(F.xxhash64("rcp", "pername", "lat", "lon"), F.lit(tasks))
    key = [*RUN, "share"]
    # Aliases tell the two sides apart, as both come from ``known``.
    then = then.select(*[F.col(c).alias(c) for c in (*RUN, "lat", "lon", "numbers")], F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))).alias("share"))

    def look_up(futures: pa.Table, pasts: pa.Table) -> pa.Table:
        lat, lon = (pasts.column(c).to_numpy() for c in ("lat", "lon"))
        order = np.lexsort((lon, lat))
        numbers = lambda t, c: t.column(c).combine_chunks().flatten().to_numpy().reshape(-1, len(NUMBERS))
        rows = futures if len(order) else futures.slice(0, 0)
        at, distance = nearest(numbers(pasts, "numbers")[order], numbers(rows, "numbers"), numbers(rows, "spread")) if len(rows) else ((), ())
        at = order[np.asarray(at, np.int64)]
        return rows.select(["rcp", "pername", *RUN, "lat", "lon"]).append_column("analogue_lat", pa.array(lat[at], pa.float64())).append_column(
            "analogue_lon", pa.array(lon[at], pa.float64())).append_column("distance", pa.array(distance, pa.float64()))

    return ahead.withColumn("share", share).groupBy(*key).cogroup(then.groupBy(*key)).applyInArrow(
        look_up, "rcp string, pername string, model string, member string, lat double, lon double, "
                 "analogue_lat double, analogue_lon double, distance double")
