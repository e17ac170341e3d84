"""Plain-Python versions of the operators, for checking on small inputs."""

from __future__ import annotations


def walk_heads(pairs: list[tuple[str, str]]) -> dict[str, tuple]:
    """Follow prev pointers one step at a time."""
    prevs: dict[str, set] = {}
    for t, p in set(pairs):
        if t is not None:
            prevs.setdefault(t, set()).add(p)
    out = {}
    for start in prevs:
        if len(prevs[start]) > 1:
            out[start] = (None, None)
            continue
        seen = {start}
        cur, steps = start, 0
        while True:
            ps = prevs[cur]
            p = next(iter(ps)) if len(ps) == 1 else None
            if len(ps) != 1 or p is None or p == "" or p not in prevs:
                out[start] = (cur, steps)
                break
            if p in seen:
                out[start] = (None, None)
                break
            seen.add(p)
            cur, steps = p, steps + 1
    return out


def competition_rank(values: list, descending: bool = True) -> list[int]:
    def better(a, b):
        return a > b if descending else a < b
    return [1 + sum(1 for w in values if w is not None and v is not None and better(w, v))
            for v in values]
