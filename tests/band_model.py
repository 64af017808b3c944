"""A small list-based model of the band rules, used as a brute-force check.

Rows are dicts with ``x``, ``hi``, ``low`` (and ``extrema`` for candidates);
each function works on one series held in a Python list.
"""

from __future__ import annotations

MAX, MIN = "maxima", "minima"


def slopes(rows):
    rows = sorted(rows, key=lambda r: r["x"])
    out = []
    for a, b in zip(rows, rows[1:]):
        dx = b["x"] - a["x"]
        out.append({**b, "dh": (b["hi"] - a["hi"]) / dx, "dl": (b["low"] - a["low"]) / dx})
    return out


def _turns(rows, key, sign):
    kept = [r for r in rows if r[key] != 0]
    out = []
    for a, b in zip(kept, kept[1:]):
        if sign * a[key] > 0 and sign * b[key] < 0:
            out.append(a)
    return out


def first_order(rows):
    s = slopes(rows)
    peaks = [{"x": r["x"], "hi": r["hi"], "low": r["low"], "extrema": MAX} for r in _turns(s, "dl", 1)]
    troughs = [{"x": r["x"], "hi": r["hi"], "low": r["low"], "extrema": MIN} for r in _turns(s, "dh", -1)]
    return order(peaks + troughs)


def order(cands):
    return sorted(cands, key=lambda r: (r["x"], r["extrema"]))


def second_order(cands):
    out = []
    for label, key, sign in [(MAX, "dl", 1), (MIN, "dh", -1)]:
        sub = [c for c in cands if c["extrema"] == label]
        for r in _turns(slopes(sub), key, sign):
            out.append({k: r[k] for k in ("x", "hi", "low", "extrema")})
    return order(out)


def value(r):
    return r["low"] if r["extrema"] == MAX else r["hi"]


def collapse(cands):
    cands = order(cands)
    flags = [0] + [int(a["extrema"] != b["extrema"]) for a, b in zip(cands, cands[1:])]
    runs = {}
    for i, r in enumerate(cands):
        run = sum(f for f, c in zip(flags, cands) if c["x"] <= r["x"])
        runs.setdefault(run, []).append(r)
    out = []
    for members in runs.values():
        hi_v = max(value(m) for m in members)
        lo_v = min(value(m) for m in members)
        surv = [m for m in members if (m["extrema"] == MAX and value(m) == hi_v)
                or (m["extrema"] == MIN and value(m) == lo_v)]
        if surv:
            out.append(order(surv)[0])
    return order(out)


def forward_ok(rows, i, d):
    r, a, b = rows[i], rows[i + 1], rows[i + 2]
    if r["extrema"] == MAX:
        return (r["low"] > a["hi"] + d and a["hi"] < b["low"]) or r["low"] >= b["low"]
    if r["extrema"] == MIN:
        return (r["hi"] < a["low"] - d and a["low"] > b["hi"]) or r["hi"] <= b["hi"]
    return False


def backward_ok(rows, i, d):
    r, a, b = rows[i], rows[i - 1], rows[i - 2]
    if r["extrema"] == MAX:
        return (b["low"] > a["hi"] and a["hi"] + d < r["low"]) or r["low"] > b["low"]
    if r["extrema"] == MIN:
        return (b["hi"] < a["low"] and a["low"] - d > r["hi"]) or r["hi"] < b["hi"]
    return False


def prune_once(rows, d=0.0):
    rows = order(rows)
    n = len(rows)
    fwd = [i for i in range(n - 2) if forward_ok(rows, i, d)]
    bwd = [i for i in range(2, n) if backward_ok(rows, i, d)]
    bag = [i for i in fwd if i in bwd] + fwd[:2] + bwd[-2:]
    return order([rows[i] for i in bag])


def rolling(cands):
    xs_max = {c["x"] for c in cands if c["extrema"] == MAX}
    xs_min = {c["x"] for c in cands if c["extrema"] == MIN}
    both = xs_max & xs_min
    upper = [c for c in cands if not (c["x"] in both and c["extrema"] == MIN)]
    lower = [c for c in cands if not (c["x"] in both and c["extrema"] == MAX)]
    out = {}
    for version in (upper, lower):
        for r in prune_once(collapse(version), 0.0):
            out[(r["x"], r["extrema"])] = r
    return order(out.values())


def candidates(rows):
    first = first_order(rows)
    out = {(r["x"], r["extrema"]): r for r in second_order(first) + rolling(first)}
    return order(out.values())


def prune_loop(start, d=0.0, converge=False):
    current = order(start)
    rounds = []
    if converge and len(current) < 4:
        return current, rounds
    while True:
        pruned = prune_once(current, d)
        collapsed = collapse(pruned)
        rounds.append((len(current), len(pruned), len(collapsed)))
        if converge:
            stop = len(collapsed) == len(current)
        else:
            stop = len(current) == len(pruned) or len(pruned) == len(collapsed)
        if stop:
            return collapsed, rounds
        current = collapsed


def band_labels(rows, d=0.0, converge=False):
    final, rounds = prune_loop(collapse(candidates(rows)), d, converge)
    return {r["x"]: r["extrema"] for r in final}, rounds
