"""Small NumPy helpers used inside grouped tasks of the gap filler.

Both work on one hole patch (or one slice's holes) at a time, which is
bounded by the size of a single 2-D grid.

* :func:`edge_components` labels edge-connected cells.
* :func:`needed_donors` tells which donors can matter to a hole at all.
* :func:`hole_weights` finds, for each hole, the corners of its Delaunay
  triangle and their weights; :func:`weighted_values` applies them.

Coordinates are given as integers on the 1/8-degree lattice (grid centres
are odd multiples of 1/8 degree), so every geometric predicate is exact
in int64 arithmetic.  Where several triangulations are Delaunay (grid points
lie on common circles), the tie is broken by symbolic perturbation: the
lifted height ``x*x + y*y`` is perturbed by ``e*(i*i + j*j) + e^2*(i*i) +
e^3*(i*j)`` for an infinitesimal ``e``, using the cells' integer positions.
A lone hole whose eight neighbours are valid then gets the mean of its
west and east neighbours.
"""

from __future__ import annotations

import numpy as np


def edge_components(i: np.ndarray, j: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """Component index per cell; cells connect when they share an edge.

    ``group`` (optional) separates independent rasters, so many slices can
    be labelled in one vectorized call.  Uses minimum-label propagation with
    pointer jumping, so the number of rounds grows with the logarithm of a
    patch's diameter rather than with its number of cells.  The grid does
    not wrap.
    """
    n = len(i)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    i = np.asarray(i, dtype=np.int64)
    j = np.asarray(j, dtype=np.int64)
    g = np.zeros(n, dtype=np.int64) if group is None else np.asarray(group, dtype=np.int64)
    i0, j0 = i - i.min(), j - j.min()
    width = int(j0.max()) + 2
    height = int(i0.max()) + 2
    code = g * (width * height) + i0 * width + j0
    order = np.argsort(code, kind="stable")
    sorted_code = code[order]
    us, vs = [], []
    for delta in (1, width):
        target = code + delta
        pos = np.minimum(np.searchsorted(sorted_code, target), n - 1)
        hit = sorted_code[pos] == target
        us.append(np.nonzero(hit)[0])
        vs.append(order[pos[hit]])
    return pair_components(n, np.concatenate(us), np.concatenate(vs))


def pair_components(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest member of each of ``n`` items' group, where the pairs ``u[k]``-``v[k]`` join groups."""
    label = np.arange(n, dtype=np.int64)
    while True:
        new = label.copy()
        np.minimum.at(new, u, label[v])
        np.minimum.at(new, v, label[u])
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, label):
            return label
        label = new


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _in_circle(a, b, c, d, x, y, heights):
    """Whether each point ``d`` lies strictly inside the perturbed circle through the CCW triangle (a, b, c)."""
    ax, ay = x[a] - x[d], y[a] - y[d]
    bx, by = x[b] - x[d], y[b] - y[d]
    cx, cy = x[c] - x[d], y[c] - y[d]
    m_a = bx * cy - by * cx
    m_b = ax * cy - ay * cx
    m_c = ax * by - ay * bx
    sign = np.zeros(len(d), dtype=np.int64)
    for h in heights:
        det = (h[a] - h[d]) * m_a - (h[b] - h[d]) * m_b + (h[c] - h[d]) * m_c
        sign = np.where(sign == 0, np.sign(det), sign)
        if sign.all():
            break
    return sign > 0


class _Lattice:
    """Points by their place on the coarsest lattice that holds them all, to look up those in a box."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x0, self.y0 = int(x.min()), int(y.min())
        self.dx, self.dy = (max(int(np.gcd.reduce(c - c.min())), 1) for c in (x, y))
        self.column, self.row = (x - self.x0) // self.dx, (y - self.y0) // self.dy
        self.at = np.full((int(self.row.max()) + 1, int(self.column.max()) + 1), -1, np.int32)
        self.at[self.row, self.column] = np.arange(len(x))

    def box(self, x_min: float, x_max: float, y_min: float, y_max: float) -> np.ndarray:
        """The part of the lattice within these bounds: a point's number, or -1 where there is none."""
        left, right = max(int((x_min - self.x0) // self.dx), 0), int((x_max - self.x0) // self.dx) + 2
        low, high = max(int((y_min - self.y0) // self.dy), 0), int((y_max - self.y0) // self.dy) + 2
        return self.at[low:max(high, 0), left:max(right, 0)]


def needed_donors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which donors can be a corner of a triangle that holds a hole.

    A donor whose eight neighbours on the lattice are donors too has triangles
    in the four squares around it only, and these hold no hole. Without it,
    every triangle that it isn't a corner of stays as it is. So the work on a patch follows
    the length of its shores, not the area of the land between them.
    """
    if not len(x):
        return np.zeros(0, bool)
    grid = _Lattice(x, y)
    there = np.pad(grid.at >= 0, 1)
    inner = np.ones(grid.at.shape, bool)
    for a in range(3):
        for b in range(3):
            inner &= there[a:a + inner.shape[0], b:b + inner.shape[1]]
    return ~inner[grid.row, grid.column]


def _third_corner(a: int, b: int, some: np.ndarray, x, y, heights) -> int:
    """The point left of the edge whose circle with it no other point of ``some`` lies in, or -1 if none is on the left."""
    area = _orient(x[a], y[a], x[b], y[b], x[some], y[some])
    left = some[area > 0]
    if not len(left):
        return -1
    # The largest angle over the edge, up to rounding and ties; the exact test settles those.
    cosine = (x[a] - x[left]) * (x[b] - x[left]) + (y[a] - y[left]) * (y[b] - y[left])
    c = int(left[np.argmin(cosine / area[area > 0])])
    while (inside := _in_circle(a, b, c, left, x, y, heights)).any():
        c = int(left[np.argmax(inside)])
    return c


def _circle_box(ax, ay, bx, by, cx, cy) -> tuple[float, float, float, float]:
    """Bounds of the circle through three points."""
    bx, by, cx, cy = float(bx - ax), float(by - ay), float(cx - ax), float(cy - ay)
    twice = 2 * (bx * cy - by * cx)
    ux = (cy * (bx * bx + by * by) - by * (cx * cx + cy * cy)) / twice
    uy = (bx * (cx * cx + cy * cy) - cx * (bx * bx + by * by)) / twice
    r = (ux * ux + uy * uy) ** 0.5
    return ax + ux - r, ax + ux + r, ay + uy - r, ay + uy + r


def delaunay_triangles(x, y, lifts):
    """All Delaunay triangles (CCW index triples) of the points, exactly.

    ``lifts`` are the perturbation heights in priority order.  The
    triangulation grows from one edge of the convex hull: the third corner
    on the left of an edge is the point that no other point lies inside the
    circle of, and the triangle's other edges come next.  Points are looked
    up in a box around the edge, which grows until it holds the circle; only
    where that takes in a large part of the lattice are all points tested.
    """
    n = len(x)
    if n < 3:
        return np.zeros((0, 3), dtype=np.int64)
    heights = [x * x + y * y, *lifts]
    first = int(np.lexsort((y, x))[0])
    second = -1
    for k in range(n):
        if (x[k], y[k]) == (x[first], y[first]):
            continue
        turn = _orient(x[first], y[first], x[second], y[second], x[k], y[k]) if second >= 0 else -1
        nearer = abs(x[k] - x[first]) + abs(y[k] - y[first]) < abs(x[second] - x[first]) + abs(y[second] - y[first])
        if turn < 0 or (turn == 0 and nearer):
            second = k
    grid, everything = _Lattice(x, y), np.arange(n)
    xs, ys = x.tolist(), y.tolist()
    x_min, x_max, y_min, y_max = min(xs), max(xs), min(ys), max(ys)

    def third(a: int, b: int) -> int:
        ax, ay, bx, by = xs[a], ys[a], xs[b], ys[b]
        if ax == bx and (ax == x_min and by > ay or ax == x_max and by < ay) or ay == by and (
                ay == y_min and bx < ax or ay == y_max and bx > ax):
            return -1  # the edge runs along the border with nothing on its left
        reach = 2 * max(grid.dx, grid.dy)
        box = min(ax, bx) - reach, max(ax, bx) + reach, min(ay, by) - reach, max(ay, by) + reach
        while True:
            cells = grid.box(*box)
            if cells.size > 8 * n:
                return _third_corner(a, b, everything, x, y, heights)
            c = _third_corner(a, b, cells[cells >= 0], x, y, heights)
            if c < 0:
                reach *= 4
                box = box[0] - reach, box[1] + reach, box[2] - reach, box[3] + reach
                if box[0] < x_min and box[1] > x_max and box[2] < y_min and box[3] > y_max:
                    return _third_corner(a, b, everything, x, y, heights)
                continue
            left, right, low, high = _circle_box(ax, ay, bx, by, xs[c], ys[c])
            if (box[0] <= max(left, x_min) and min(right, x_max) <= box[1]
                    and box[2] <= max(low, y_min) and min(high, y_max) <= box[3]):
                return c
            box = min(box[0], left - 1), max(box[1], right + 1), min(box[2], low - 1), max(box[3], high + 1)

    edges, done, found = [(first, second)] if second >= 0 else [], set(), []
    while edges:
        a, b = edges.pop()
        if (a, b) in done:
            continue
        c = third(a, b)
        if c < 0:
            continue
        found.append((a, b, c))
        done.update(((a, b), (b, c), (c, a)))
        edges += [(c, b), (a, c)]
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def hole_weights(x, y, i, j, px, py):
    """For each hole ``(px, py)`` the corners of its triangle of donors, -1 outside the hull, and their whole weights.

    ``x, y`` are the donors' coordinates on the 1/8-degree lattice (x = longitude, y = latitude)
    and ``i, j`` their grid positions, used for tie-breaking.
    """
    corners = np.full((len(px), 3), -1, dtype=np.int64)
    weights = np.zeros((len(px), 3), dtype=np.int64)
    if len(px) and len(x) >= 3:
        holes = _Lattice(px, py)
        for t in delaunay_triangles(x, y, [i * i + j * j, i * i, i * j]):
            (ax, bx, cx), (ay, by, cy) = x[t].tolist(), y[t].tolist()
            some = holes.box(min(ax, bx, cx), max(ax, bx, cx), min(ay, by, cy), max(ay, by, cy))
            some = some[some >= 0]
            if len(some):
                qx, qy = px[some], py[some]
                own = np.stack([_orient(qx, qy, bx, by, cx, cy), _orient(ax, ay, qx, qy, cx, cy), _orient(ax, ay, bx, by, qx, qy)], axis=1)
                inside = (own >= 0).all(axis=1)
                corners[some[inside]] = t
                weights[some[inside]] = own[inside]
    return corners, weights


def weighted_values(corners: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each hole's value from those of its corners; NaN for holes without any."""
    out = np.full(len(corners), np.nan)
    inside = corners[:, 0] >= 0
    out[inside] = (weights[inside] * values[corners[inside]]).sum(axis=1) / weights[inside].sum(axis=1)
    return out


def delaunay_interpolate(hx, hy, dx, dy, di, dj, dv):
    """Interpolated value per hole, or NaN outside the donors' hull: ``needed_donors``, ``hole_weights`` and ``weighted_values`` in a row."""
    x, y, i, j, px, py = (np.asarray(c, dtype=np.int64) for c in (dx, dy, di, dj, hx, hy))
    some = needed_donors(x, y)
    return weighted_values(*hole_weights(x[some], y[some], i[some], j[some], px, py), np.asarray(dv, dtype=np.float64)[some])
