"""Plain-Python models of the detection rules, written straight from their definitions.

They are deliberately naive (quadratic, row by row) and serve only as the
brute-force oracle the Spark operators are checked against on small inputs.
"""

from __future__ import annotations

from collections import defaultdict


def sliding_verdict(times, n=20, w=10_000, r=600_000):
    """(is_bot, detection_time, last_seen) for one host's click times."""
    if not times:
        return False, None, None
    last = max(times)
    kept = sorted(t for t in times if t >= last - r)
    best = None
    for a in sorted(set(kept), reverse=True):
        span = [t for t in kept if a <= t <= a + w]
        if len(span) >= n:
            best = (a, max(span))
            break
    if best is not None and best[1] > last - r:
        return True, best[1], last
    return False, None, last


def sliding_batch_labels(rows, n=20, w=10_000, r=600_000, seed=None):
    """rows: (id, ip, event_time, batch_id); returns {(ip, batch): (is_bot, det)}."""
    by_host = defaultdict(list)
    for _, ip, t, b in rows:
        if t is not None:
            by_host[ip].append((b, t))
    out = {}
    for ip, items in by_host.items():
        history = list((seed or {}).get(ip, []))
        for b in sorted({b for b, _ in items}):
            pass
        batches = sorted({b for b, _ in items})
        for b in batches:
            times = history + [t for bb, t in items if bb <= b]
            ok, det, _ = sliding_verdict(times, n, w, r)
            out[(ip, b)] = (ok, det)
    return out


def tumbling_batch_labels(rows, n=20, w=10_000, r=600_000, d=600_000):
    """rows: (id, ip, event_time, batch_id); returns ({(ip, batch): is_bot}, late ids)."""
    timed = [x for x in rows if x[2] is not None]
    batches = sorted({x[3] for x in timed} | {x[3] for x in rows})
    kept = []
    seen_max = None
    for b in batches:
        wm = None if seen_max is None else seen_max - d
        for x in timed:
            if x[3] == b and (wm is None or x[2] > wm):
                kept.append(x)
        bmax = [x[2] for x in timed if x[3] == b]
        if bmax:
            seen_max = max(bmax) if seen_max is None else max(seen_max, max(bmax))
    out = {}
    by_host = defaultdict(list)
    for x in kept:
        by_host[x[1]].append(x)
    for ip, items in by_host.items():
        for b in sorted({x[3] for x in items}):
            times = [x[2] for x in items if x[3] <= b]
            last = max(times)
            buckets = defaultdict(list)
            for t in times:
                buckets[t // w].append(t)
            out[(ip, b)] = any(len(v) >= n and max(v) > last - r for v in buckets.values())
    return out, {x[0] for x in kept}
