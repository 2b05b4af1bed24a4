"""Chunk-parallel replay: how a stretch of a series maps its entry state to its exit state.

The autoscaling replay is a recursion over the rows of a series. Its state
before row i is two values: the previous estimate `p` and the position `t` of
the last row whose estimate fell. To replay a long series in parallel it is
cut into chunks (one per series and day by default). The entry state of a
chunk is not known until every earlier chunk has been replayed, so each
chunk is first summarised as a *transfer*: its exit state as a function of
any entry state.

The function is exact and small. Within a chunk starting at position k only
two facts about the entry state matter:

* `p`, compared with thresholds taken from the data (`p <= lo` scales out,
  `p > cap` scales in, `p > e` means the estimate fell), so every branch
  splits the entry values into half-open intervals `(a, b]`;
* `t`, only through whether it still blocks a scale-in, which depends on
  `tau = t - k` within `[-cooldown, -1]` (`-cooldown` stands for anything older).

The replay of a chunk is therefore run over *classes* of entry states: a
class is a set of pieces `(a, b] x [tau_lo, tau_hi]` sharing one current
state, either "still equal to p" or a constant. Classes split when a
threshold falls inside them and merge when they reach the same state;
almost always a scale-out, warm-up or scale-in makes every class constant
within a few rows, after which the rest of the chunk is a plain replay.

`apply` reads the exit state of one entry state off a transfer. Walking a
series' chunks in order through their transfers (a handful of rows per
chunk) yields each chunk's exact entry state, from which the chunks are
finally replayed in parallel (see `estimate.chunk_entries`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

# Position of the last fall of the estimate when it is too far back to block a scale-in.
NO_DECREASE = -(10**18)

INF = math.inf

# One piece of an entry domain: p in (p_lo, p_hi], tau in [t_lo, t_hi].
Piece = tuple[float, float, int, int]


def _split_p(pieces: list[Piece], x: float) -> tuple[list[Piece], list[Piece]]:
    """Pieces with p <= x and pieces with p > x."""
    le, gt = [], []
    for a, b, t0, t1 in pieces:
        if a < min(b, x):
            le.append((a, min(b, x), t0, t1))
        if max(a, x) < b:
            gt.append((max(a, x), b, t0, t1))
    return le, gt


def _split_tau(pieces: list[Piece], thr: int) -> tuple[list[Piece], list[Piece]]:
    """Pieces with tau < thr and pieces with tau >= thr."""
    lt, ge = [], []
    for a, b, t0, t1 in pieces:
        if t0 <= min(t1, thr - 1):
            lt.append((a, b, t0, min(t1, thr - 1)))
        if max(t0, thr) <= t1:
            ge.append((a, b, max(t0, thr), t1))
    return lt, ge


def _coalesce(pieces: list[Piece]) -> list[Piece]:
    """The same domain in fewer pieces: join neighbours along p, then along tau."""
    out = pieces
    while True:
        before = len(out)
        out = sorted(out, key=lambda q: (q[2], q[3], q[0]))
        joined: list[Piece] = []
        for q in out:
            last = joined[-1] if joined else None
            if last and last[2] == q[2] and last[3] == q[3] and last[1] == q[0]:
                joined[-1] = (last[0], q[1], q[2], q[3])
            else:
                joined.append(q)
        joined.sort(key=lambda q: (q[0], q[1], q[2]))
        out = []
        for q in joined:
            last = out[-1] if out else None
            if last and last[0] == q[0] and last[1] == q[1] and last[3] + 1 == q[2]:
                out[-1] = (q[0], q[1], last[2], q[3])
            else:
                out.append(q)
        if len(out) == before:
            return out


def _replay_from(pos, lo, hi, cap, start: int, prev: float, last_dec: int, warm: float, cooldown: int) -> tuple[float, int]:
    """Plain replay of rows start.. from a known state; returns the exit state."""
    window = cooldown - 1
    for r in range(start, len(pos)):
        i = pos[r]
        if i <= 2:
            e = warm
        else:
            e = hi[r] if lo[r] >= prev else prev
            if i >= cooldown and last_dec < i - window and cap[r] < e:
                e = cap[r]
        if e < prev:
            last_dec = i
        prev = e
    return prev, last_dec


def transfer(
    pos: Sequence[int],
    first: Sequence[float],
    lo: Sequence[float],
    hi: Sequence[float],
    cap: Sequence[float],
    warm: float,
    cooldown: int,
) -> list[tuple]:
    """Exit state of one chunk for every entry state.

    `pos` are the rows' positions in the series (consecutive, starting at the
    chunk start k); `first` is s(unitps) (used at position 0 only), `lo`, `hi`
    the scaled min and max of the previous two rates and `cap` the scaled max
    of the previous fifteen. Returns pieces
    `(p_lo, p_hi, tau_lo, tau_hi, follows_p, value, dec_from_entry, dec)`:
    for entries in the piece the exit estimate is `p` itself when `follows_p`
    else `value`, and the exit position of the last fall is the entry's when
    `dec_from_entry` else `dec`.
    """
    n = len(pos)
    k = int(pos[0])
    window = cooldown - 1
    # A class: (pieces, follows_p, value, dec) with dec None = "the entry's t".
    # A series' first chunk has no entry state: nothing fell before position 0.
    start_dec = NO_DECREASE if k == 0 else None
    classes: list[tuple[list[Piece], bool, float, int | None]] = [([(-INF, INF, -cooldown, -1)], True, 0.0, start_dec)]
    r = 0
    while r < n:
        i = int(pos[r])
        stepped: list[tuple[list[Piece], bool, float, int | None]] = []
        for pieces, follows, v, dec in classes:
            # New estimate before the fall test: (pieces, follows_p, value).
            if i == 0:
                cand = [(pieces, False, first[r])]
            elif i <= 2:
                cand = [(pieces, False, warm)]
            else:
                if follows:
                    le, gt = _split_p(pieces, lo[r])
                    cand = [(le, False, hi[r]), (gt, True, 0.0)]
                else:
                    cand = [(pieces, False, hi[r] if lo[r] >= v else v)]
                if i >= cooldown:
                    scaled = []
                    for cp, cf, cv in cand:
                        if not cp:
                            continue
                        if dec is None:
                            free, blocked = _split_tau(cp, i - window - k)
                        elif dec < i - window:
                            free, blocked = cp, []
                        else:
                            free, blocked = [], cp
                        if blocked:
                            scaled.append((blocked, cf, cv))
                        if free:
                            if cf:
                                le, gt = _split_p(free, cap[r])
                                scaled += [(gt, False, cap[r]), (le, True, 0.0)]
                            else:
                                scaled.append((free, False, cap[r] if cap[r] < cv else cv))
                    cand = scaled
            # Fall test against the previous estimate (p itself or the constant v).
            for cp, cf, cv in cand:
                if not cp:
                    continue
                if i == 0:
                    stepped.append((cp, cf, cv, dec))
                elif follows and not cf:
                    keep, fell = _split_p(cp, cv)
                    if keep:
                        stepped.append((keep, False, cv, dec))
                    if fell:
                        stepped.append((fell, False, cv, i))
                elif not follows and cv < v:
                    stepped.append((cp, cf, cv, i))
                else:
                    stepped.append((cp, cf, cv, dec))
        # Forget falls that can no longer block, then merge classes in the same state.
        nxt = i + 1
        merged: dict[tuple, list[Piece]] = {}
        for cp, cf, cv, dec in stepped:
            if dec is None and nxt - k > window:
                dec = NO_DECREASE
            elif dec is not None and dec < nxt - window:
                dec = NO_DECREASE
            key = (cf, 0.0 if cf else cv, dec)
            merged.setdefault(key, []).extend(cp)
        # Coalescing only shortens the description of a domain; it is done
        # once a class has gathered enough pieces to be worth it.
        classes = [(_coalesce(cp) if len(cp) > 8 else cp, cf, cv, dec) for (cf, cv, dec), cp in merged.items()]
        r += 1
        if len(classes) == 1 and not classes[0][1] and classes[0][3] is not None:
            _, _, v, dec = classes[0]
            v, dec = _replay_from(pos, lo, hi, cap, r, v, dec, warm, cooldown)
            return [(-INF, INF, -cooldown, -1, False, v, False, dec)]
        if all(not cf and dec is not None for _, cf, _, dec in classes):
            return _settled(classes, pos, lo, hi, cap, r, warm, cooldown)
    out = []
    for pieces, follows, v, dec in classes:
        for a, b, t0, t1 in _coalesce(pieces):
            out.append((a, b, t0, t1, follows, v, dec is None, NO_DECREASE if dec is None else dec))
    return out


def _settled(classes, pos, lo, hi, cap, start: int, warm: float, cooldown: int) -> list[tuple]:
    """Rest of `transfer` once every class holds a constant estimate and a
    known last fall: no class can split any more, only merge. The states
    (estimate, last fall) are replayed directly and carry their entry pieces
    along unchanged."""
    window = cooldown - 1
    members: dict[tuple[float, int], list[list[Piece]]] = {}
    for pieces, _, v, dec in classes:
        members.setdefault((v, dec), []).append(pieces)
    for r in range(start, len(pos)):
        i = pos[r]
        moved: dict[tuple[float, int], list[list[Piece]]] = {}
        for (v, dec), groups in members.items():
            if i <= 2:
                e = warm
            else:
                e = hi[r] if lo[r] >= v else v
                if i >= cooldown and dec < i - window and cap[r] < e:
                    e = cap[r]
            if e < v:
                dec = i
            if dec < i + 1 - window:
                dec = NO_DECREASE
            moved.setdefault((e, dec), []).extend(groups)
        members = moved
        if len(members) == 1:
            ((v, dec),) = members
            v, dec = _replay_from(pos, lo, hi, cap, r + 1, v, dec, warm, cooldown)
            return [(-INF, INF, -cooldown, -1, False, v, False, dec)]
    out = []
    for (v, dec), groups in members.items():
        for a, b, t0, t1 in _coalesce([q for g in groups for q in g]):
            out.append((a, b, t0, t1, False, v, False, dec))
    return out


def apply(pieces: Sequence[tuple], k: int, p: float, t: int, cooldown: int) -> tuple[float, int]:
    """Exit state of a chunk starting at k, from its transfer pieces and entry (p, t).

    A single piece covers every entry state; it is also the only form a
    series' first chunk takes, whose entry estimate is undefined (NaN)."""
    if len(pieces) == 1:
        _, _, _, _, follows, v, from_entry, dec = pieces[0]
        return (p if follows else v), (t if from_entry else dec)
    tau = max(t - k, -cooldown)
    for a, b, t0, t1, follows, v, from_entry, dec in pieces:
        if a < p <= b and t0 <= tau <= t1:
            return (p if follows else v), (t if from_entry else dec)
    raise RuntimeError(f"no transfer piece holds entry state p={p}, t={t} of the chunk at {k}")
