"""Vectorised kernels of the per-taxi status fold, shared by batch and streaming.

The fold keeps one state ``(status, since)`` per taxi and takes the taxi's
events in ``seq`` order.  For a stored state ``(s0, t0)`` and an event
``(s, t)``:

* no state: ``init``, the state becomes ``(s, t)``;
* ``t <= t0``: ``stale``, nothing changes (on a tie the earlier arrival wins);
* ``t > t0`` and ``s == s0``: ``same``; the state stays, unless ``refresh`` is
  on, in which case ``since`` moves to ``t``;
* otherwise ``change``: the state becomes ``(s, t)``.

Without ``refresh`` the fold is not "latest event wins": arrivals busy@10,
busy@30, idle@20 end in idle.  It is still computable without a per-event
Python loop.  Let ``next(e)`` be the first later event whose status differs
from ``e``'s and whose time is greater.  Once an event ``e`` changes the state,
the next change is exactly ``next(e)``; so the changes form a chain, and all
other events are ``same`` or ``stale`` relative to the chain element before
them.  With ``refresh`` the state is simply the running maximum of times (the
earliest arrival among ties).

For a hot taxi the events are cut into chunks of consecutive ``seq``.  Each
chunk is summarised as a function from incoming state to outgoing state
(:func:`chunk_summary`), the summaries are composed in order per taxi
(:func:`compose_chunks`), and each chunk then replays with its exact incoming
state (:func:`replay`), all in parallel.

The chunk function is exact and compact.  With incoming ``(s0, t0)`` the
first event that changes the state is the first event with status != s0 and
time > t0; that is always a running-maximum record of the events whose status
is not s0.  So, per incoming status, the function is a step function of t0
whose steps are those records, and the outgoing state of a step is the end of
the chain that starts at its record.  Adjacent steps with the same end merge.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

INIT = "init"
SAME = "same"
CHANGE = "change"
STALE = "stale"

NO_STATE = -2  # incoming code meaning "no stored state"
_MIN = np.iinfo(np.int64).min

# Summary row kinds.
KIND_EMPTY = 0  # the taxi had no state when the chunk started
KIND_STATUS = 1  # incoming status equals cls_status
KIND_OTHER = 2  # incoming status appears nowhere in the chunk
KIND_ANY = 3  # any incoming status (refresh mode)
SUMMARY_COLUMNS = ["kind", "cls_status", "threshold_us", "out_status", "out_us"]


def sorted_events(pdf: pd.DataFrame) -> pd.DataFrame:
    """Events in seq order, one per seq (rows repeating a seq are copies)."""
    return pdf.sort_values("seq", kind="stable").drop_duplicates("seq", keep="first").reset_index(drop=True)


def status_codes(statuses: pd.Series, incoming_status) -> tuple[np.ndarray, np.ndarray, int]:
    """Integer codes of the statuses, their texts, and the incoming status's code.

    The incoming code is -1 when that status is not among the events, and
    NO_STATE when there is no incoming state.
    """
    codes, uniques = pd.factorize(statuses, use_na_sentinel=False)
    uniques = np.asarray(uniques, dtype=object)
    if incoming_status is None:
        return codes.astype(np.int64), uniques, NO_STATE
    hit = np.flatnonzero(uniques == incoming_status)
    return codes.astype(np.int64), uniques, int(hit[0]) if hit.size else -1


def _first_after(codes: np.ndarray, t: np.ndarray, i: int, start: int) -> int:
    """First k >= start with codes[k] != codes[i] and t[k] > t[i], else -1."""
    n = len(codes)
    k, step = start, 64
    while k < n:
        end = min(n, k + step)
        hit = np.flatnonzero((codes[k:end] != codes[i]) & (t[k:end] > t[i]))
        if hit.size:
            return k + int(hit[0])
        k, step = end, step * 8
    return -1


def next_change(codes: np.ndarray, t: np.ndarray) -> np.ndarray:
    """``next(e)`` for every event: the first later event with another status
    and a greater time, or -1.

    Usually that is the first event of the next run of equal statuses; the few
    events for which it is not are searched in growing blocks.
    """
    n = len(codes)
    nxt = np.full(n, -1, dtype=np.int64)
    if n < 2:
        return nxt
    boundary = np.flatnonzero(codes[1:] != codes[:-1]) + 1
    if boundary.size == 0:
        return nxt
    run = np.zeros(n, dtype=np.int64)
    run[boundary] = 1
    run = np.cumsum(run)
    starts = np.concatenate(([0], boundary))
    has_next = run + 1 < starts.size
    nd = np.full(n, -1, dtype=np.int64)
    nd[has_next] = starts[run[has_next] + 1]
    ok = has_next & (t[np.where(has_next, nd, 0)] > t)
    nxt[ok] = nd[ok]
    for i in np.flatnonzero(has_next & ~ok):
        nxt[i] = _first_after(codes, t, int(i), int(nd[i]))
    return nxt


def chain_end(nxt: np.ndarray) -> np.ndarray:
    """For every event, the last element of the chain e, next(e), next(next(e)), ..."""
    n = len(nxt)
    root = np.where(nxt >= 0, nxt, np.arange(n))
    while True:
        jumped = root[root]
        if np.array_equal(jumped, root):
            return root
        root = jumped


def replay(codes: np.ndarray, t: np.ndarray, in_code: int, in_t: int, refresh: bool):
    """Fold events (in seq order) from an incoming state.

    Returns ``(outcome, before, after)``: outcome texts, and for each event the
    index of the event whose state held before and after it (-1 for the
    incoming state).
    """
    n = len(t)
    idx = np.arange(n)
    if refresh:
        base = _MIN if in_code == NO_STATE else in_t
        prev_max = np.maximum.accumulate(np.concatenate(([base], t)))[:-1]
        moved = t > prev_max
        if in_code == NO_STATE and n:
            moved[0] = True
        after = np.maximum.accumulate(np.where(moved, idx, -1))
        before = np.concatenate(([-1], after[:-1]))
        before_code = np.where(before >= 0, codes[np.maximum(before, 0)], in_code)
        outcome = np.where(moved, np.where(codes == before_code, SAME, CHANGE), STALE).astype(object)
    else:
        nxt = next_change(codes, t)
        if in_code == NO_STATE:
            entry = 0 if n else -1
        else:
            cand = np.flatnonzero((codes != in_code) & (t > in_t))
            entry = int(cand[0]) if cand.size else -1
        changed = np.zeros(n, dtype=bool)
        k = entry
        while k >= 0:
            changed[k] = True
            k = int(nxt[k])
        after = np.maximum.accumulate(np.where(changed, idx, -1))
        before = np.concatenate(([-1], after[:-1]))
        before_t = np.where(before >= 0, t[np.maximum(before, 0)], in_t if in_code != NO_STATE else _MIN)
        outcome = np.where(changed, CHANGE, np.where(t <= before_t, STALE, SAME)).astype(object)
    if in_code == NO_STATE and n:
        outcome[0] = INIT
    return outcome, before, after


def fold_frame(events: pd.DataFrame, in_status, in_since, refresh: bool) -> pd.DataFrame:
    """Fold one taxi's (or one chunk's) events from an incoming state.

    ``events`` has ``taxi_id, seq, publish_us, event_status, event_us``; the
    result adds ``outcome, prev_status, status, since_us``.
    """
    ev = sorted_events(events)
    if ev.empty:
        return ev.assign(outcome=[], prev_status=[], status=[], since_us=[])
    codes, uniques, in_code = status_codes(ev["event_status"], in_status)
    t = ev["event_us"].to_numpy(dtype=np.int64)
    outcome, before, after = replay(codes, t, in_code, 0 if in_since is None else int(in_since), refresh)
    texts = uniques[codes]
    in_text = None if in_code == NO_STATE else in_status
    in_t = None if in_code == NO_STATE else int(in_since)
    prev_status = np.where(before >= 0, texts[np.maximum(before, 0)], in_text).astype(object)
    prev_status[outcome == INIT] = None
    status = np.where(after >= 0, texts[np.maximum(after, 0)], in_text).astype(object)
    since = np.where(after >= 0, t[np.maximum(after, 0)], in_t if in_t is not None else 0)
    return ev.assign(outcome=outcome, prev_status=prev_status, status=status, since_us=since.astype(np.int64))


def chunk_summary(events: pd.DataFrame, refresh: bool) -> list[tuple]:
    """The chunk as a function of its incoming state.

    Rows ``(kind, cls_status, threshold_us, out_status, out_us)``.  Given
    incoming ``(s0, t0)``, take the rows of kind KIND_STATUS with cls_status s0,
    or else those of KIND_OTHER (KIND_ANY in refresh mode); the outgoing state
    is that of the first row, by threshold, whose threshold exceeds t0, and
    the incoming state when there is none.  A KIND_EMPTY row gives the outgoing
    state when there is no incoming state.
    """
    ev = sorted_events(events)
    codes, uniques, _ = status_codes(ev["event_status"], None)
    t = ev["event_us"].to_numpy(dtype=np.int64)
    texts = uniques[codes]
    rows: list[tuple] = []
    if refresh:
        best = int(np.argmax(t))  # first index of the maximum: earliest arrival wins ties
        rows.append((KIND_EMPTY, None, None, texts[best], int(t[best])))
        rows.append((KIND_ANY, None, int(t[best]), texts[best], int(t[best])))
        return rows
    end = chain_end(next_change(codes, t))
    rows.append((KIND_EMPTY, None, None, texts[end[0]], int(t[end[0]])))
    for cls in list(range(len(uniques))) + [-1]:
        kind = KIND_STATUS if cls >= 0 else KIND_OTHER
        cls_text = uniques[cls] if cls >= 0 else None
        members = np.flatnonzero(codes != cls)
        if members.size == 0:
            rows.append((kind, cls_text, None, None, None))
            continue
        tt = t[members]
        prev_max = np.concatenate(([_MIN], np.maximum.accumulate(tt)[:-1]))
        records = members[tt > prev_max]
        ends = end[records]
        last_of_run = np.concatenate((ends[1:] != ends[:-1], [True]))
        for r, e in zip(records[last_of_run], ends[last_of_run]):
            rows.append((kind, cls_text, int(t[r]), texts[e], int(t[e])))
    return rows


def apply_summary(rows: pd.DataFrame, state):
    """Outgoing state of one chunk, given its summary rows and incoming state."""
    if state is None:
        hit = rows[rows["kind"] == KIND_EMPTY]
        return hit["out_status"].iloc[0], int(hit["out_us"].iloc[0])
    s0, t0 = state
    own = rows[(rows["kind"] == KIND_STATUS) & (rows["cls_status"] == s0)]
    if own.empty:
        own = rows[rows["kind"].isin([KIND_OTHER, KIND_ANY])]
    steps = own[own["threshold_us"].notna() & (own["threshold_us"] > t0)]
    if steps.empty:
        return state
    first = steps.sort_values("threshold_us").iloc[0]
    return first["out_status"], int(first["out_us"])


def compose_chunks(summaries: pd.DataFrame, seed_status, seed_since) -> list[tuple]:
    """Incoming state of every chunk of one taxi: ``(chunk, has_state, status, since_us)``."""
    state = None if seed_status is None else (seed_status, int(seed_since))
    out = []
    for chunk, rows in summaries.groupby("chunk", sort=True):
        out.append((int(chunk), state is not None, None if state is None else state[0], None if state is None else state[1]))
        state = apply_summary(rows, state)
    return out


# ---------------------------------------------------------------------------
# Many taxis at once: partitions sorted by (taxi_id, chunk, kind, seq).
#
# ``kind`` 0 rows carry a segment's incoming state (status, since) and sort
# first; ``kind`` 1 rows are events.  Everything below is vectorised across
# segments, so a partition with thousands of small taxis costs a handful of
# numpy passes rather than one pandas call per taxi.
# ---------------------------------------------------------------------------


def _segment_bounds(seg: np.ndarray):
    n = len(seg)
    starts = np.flatnonzero(np.concatenate(([True], seg[1:] != seg[:-1]))) if n else np.zeros(0, np.int64)
    ends = np.concatenate((starts[1:], [n])) if n else np.zeros(0, np.int64)
    return starts, ends


def next_change_segmented(codes: np.ndarray, t: np.ndarray, seg: np.ndarray, seg_end_of_row: np.ndarray) -> np.ndarray:
    """:func:`next_change` for many segments at once; chains never leave a segment."""
    n = len(codes)
    nxt = np.full(n, -1, dtype=np.int64)
    if n < 2:
        return nxt
    boundary = np.flatnonzero((codes[1:] != codes[:-1]) | (seg[1:] != seg[:-1])) + 1
    run = np.zeros(n, dtype=np.int64)
    run[boundary] = 1
    run = np.cumsum(run)
    starts = np.concatenate(([0], boundary))
    has_next = run + 1 < starts.size
    nd = np.full(n, -1, dtype=np.int64)
    nd[has_next] = starts[run[has_next] + 1]
    has_next &= np.where(has_next, seg[np.maximum(nd, 0)] == seg, False)
    ok = has_next & (t[np.where(has_next, nd, 0)] > t)
    nxt[ok] = nd[ok]
    for i in np.flatnonzero(has_next & ~ok):
        end = int(seg_end_of_row[i])
        found = _first_after(codes[:end], t[:end], int(i), int(nd[i]))
        nxt[i] = found
    return nxt


def fold_sorted(pdf: pd.DataFrame, refresh: bool) -> pd.DataFrame:
    """Fold a frame of complete segments sorted by (taxi_id, chunk, kind, seq).

    Returns one row per distinct event seq with the fold's output columns.
    """
    taxi = pdf["taxi_id"].to_numpy(np.int64)
    chunk = pdf["chunk"].to_numpy(np.int64)
    kind = pdf["kind"].to_numpy(np.int64)
    seq_all = pdf["seq"].to_numpy(np.int64)
    new_seg = np.ones(len(pdf), dtype=bool)
    new_seg[1:] = (taxi[1:] != taxi[:-1]) | (chunk[1:] != chunk[:-1])
    seg_all = np.cumsum(new_seg) - 1
    nseg = int(seg_all[-1]) + 1 if len(seg_all) else 0

    is_in = kind == 0
    status_all = pdf["event_status"].to_numpy(object)
    t_all = pdf["event_us"].to_numpy(np.int64)
    has_state = np.zeros(nseg, dtype=bool)
    has_state[seg_all[is_in]] = True
    in_text = np.full(nseg, None, dtype=object)
    in_text[seg_all[is_in]] = status_all[is_in]
    in_t = np.zeros(nseg, dtype=np.int64)
    in_t[seg_all[is_in]] = t_all[is_in]

    ev = np.flatnonzero(~is_in)
    seg_e, seq_e = seg_all[ev], seq_all[ev]
    dup = np.zeros(len(ev), dtype=bool)
    dup[1:] = (seg_e[1:] == seg_e[:-1]) & (seq_e[1:] == seq_e[:-1])
    rows = ev[~dup]
    m = len(rows)
    if m == 0:
        return pd.DataFrame({c: [] for c in _FOLD_COLUMNS})
    seg = seg_all[rows]
    t = t_all[rows]
    texts_raw = status_all[rows]
    codes_all, uniques = pd.factorize(np.concatenate((texts_raw, in_text[has_state])), use_na_sentinel=False)
    uniques = np.asarray(uniques, dtype=object)
    codes = codes_all[:m].astype(np.int64)
    in_code = np.full(nseg, NO_STATE, dtype=np.int64)
    in_code[has_state] = codes_all[m:]

    starts, ends = _segment_bounds(seg)
    start_of_row = np.repeat(starts, ends - starts)
    end_of_row = np.repeat(ends, ends - starts)
    is_first = np.arange(m) == start_of_row
    row_has = has_state[seg]
    row_in_code = in_code[seg]
    row_in_t = in_t[seg]
    idx = np.arange(m)

    if refresh:
        cum = pd.Series(t).groupby(seg).cummax().to_numpy(np.int64)
        prev = np.concatenate(([_MIN], cum[:-1]))
        prev[is_first] = _MIN
        prev_max = np.maximum(prev, np.where(row_has, row_in_t, _MIN))
        moved = t > prev_max
        moved[is_first & ~row_has] = True
    else:
        nxt = next_change_segmented(codes, t, seg, end_of_row)
        cand = (row_has & (codes != row_in_code) & (t > row_in_t)) | (is_first & ~row_has)
        entry = np.minimum.reduceat(np.where(cand, idx, m), starts)
        frontier = entry[entry < ends]
        moved = np.zeros(m, dtype=bool)
        while frontier.size:
            moved[frontier] = True
            frontier = nxt[frontier]
            frontier = frontier[frontier >= 0]

    acc = np.maximum.accumulate(np.where(moved, idx, -1))
    after = np.where(acc >= start_of_row, acc, -1)
    before = np.concatenate(([-1], after[:-1]))
    before[is_first] = -1
    safe_before = np.maximum(before, 0)
    safe_after = np.maximum(after, 0)
    if refresh:
        before_code = np.where(before >= 0, codes[safe_before], row_in_code)
        outcome = np.where(moved, np.where(codes == before_code, SAME, CHANGE), STALE).astype(object)
    else:
        before_t = np.where(before >= 0, t[safe_before], np.where(row_has, row_in_t, _MIN))
        outcome = np.where(moved, CHANGE, np.where(t <= before_t, STALE, SAME)).astype(object)
    init = is_first & ~row_has
    outcome[init] = INIT

    texts = uniques[codes]
    row_in_text = in_text[seg]
    prev_status = np.where(before >= 0, texts[safe_before], row_in_text).astype(object)
    prev_status[init] = None
    status = np.where(after >= 0, texts[safe_after], row_in_text).astype(object)
    since = np.where(after >= 0, t[safe_after], row_in_t).astype(np.int64)
    src = pdf.iloc[rows]
    return pd.DataFrame(
        {
            "taxi_id": taxi[rows],
            "seq": seq_all[rows],
            "publish_us": src["publish_us"].to_numpy(np.int64),
            "event_status": texts_raw,
            "event_us": t,
            "outcome": outcome,
            "prev_status": prev_status,
            "status": status,
            "since_us": since,
        }
    )


_FOLD_COLUMNS = ["taxi_id", "seq", "publish_us", "event_status", "event_us", "outcome", "prev_status", "status", "since_us"]


def fold_sorted_batches(batches, refresh: bool):
    """Fold an iterator of Arrow batches of one sorted partition.

    A segment may continue into the next batch, which then starts from the state
    that this one ends in, so only one batch is held however long a segment is.
    """
    last = last_seq = None
    for pdf in batches:
        if pdf.empty:
            continue
        if last is not None:
            same = (pdf["taxi_id"].to_numpy() == last["taxi_id"]) & (pdf["chunk"].to_numpy() == last["chunk"])
            if same[0]:
                copies = same & (pdf["kind"].to_numpy() != 0) & (pdf["seq"].to_numpy() == last_seq)
                if copies.all():
                    continue
                pdf = pd.concat([pd.DataFrame([last]), pdf[~copies]], ignore_index=True)
        folded = fold_sorted(pdf, refresh)
        last, last_seq = pdf.iloc[-1].to_dict(), None
        if last["kind"] != 0:
            state = folded.iloc[-1]
            last_seq = int(last["seq"])
            last |= {"kind": 0, "seq": -1, "event_status": state["status"], "event_us": int(state["since_us"])}
        if len(folded):
            yield folded


# ---------------------------------------------------------------------------
# Chunk functions as values: composing consecutive chunks.
#
# A chunk's effect is a step function from incoming state to outgoing state
# (see :func:`chunk_summary`).  Composing two of them gives another step
# function of the same shape, so a hot taxi's chunk summaries can be combined
# in a tree instead of one long chain in a single task.
# ---------------------------------------------------------------------------


class StepFunction:
    """Outgoing state of one or more consecutive chunks, given the incoming one.

    ``empty``: state reached without incoming state.  ``by_status[s]``: steps
    ``(threshold, state)`` for incoming status ``s`` (an empty list means the
    incoming state passes through); ``default``: steps for any other status.
    An incoming ``(s0, t0)`` takes the first step whose threshold exceeds t0.
    """

    def __init__(self, empty, by_status: dict, default: list, kind_default: int = KIND_OTHER):
        self.empty = empty
        self.by_status = by_status
        self.default = default
        self.kind_default = kind_default

    def steps(self, status) -> list:
        return self.by_status.get(status, self.default)

    def apply(self, state):
        if state is None:
            return self.empty
        for threshold, out in self.steps(state[0]):
            if threshold > state[1]:
                return out
        return state

    def then(self, other: "StepFunction") -> "StepFunction":
        """This chunk followed by ``other``."""

        def chain(mine: list, theirs: list) -> list:
            composed = [(thr, other.apply(out)) for thr, out in mine]
            last = mine[-1][0] if mine else None
            composed += [(thr, out) for thr, out in theirs if last is None or thr > last]
            return _merge_steps(composed)

        statuses = set(self.by_status) | set(other.by_status)
        by_status = {s: chain(self.steps(s), other.steps(s)) for s in statuses}
        return StepFunction(other.apply(self.empty), by_status, chain(self.default, other.default), self.kind_default)

    @classmethod
    def from_rows(cls, rows: pd.DataFrame) -> "StepFunction":
        empty, by_status, default, kind_default = None, {}, [], KIND_OTHER
        for r in rows.sort_values("threshold_us", na_position="first").itertuples(index=False):
            kind = int(r.kind)
            if kind == KIND_EMPTY:
                empty = (r.out_status, int(r.out_us))
                continue
            steps = by_status.setdefault(r.cls_status, []) if kind == KIND_STATUS else default
            if kind != KIND_STATUS:
                kind_default = kind
            if not pd.isna(r.threshold_us):
                steps.append((int(r.threshold_us), (r.out_status, int(r.out_us))))
        return cls(empty, by_status, default, kind_default)

    def to_rows(self) -> list[tuple]:
        rows = [(KIND_EMPTY, None, None, self.empty[0], self.empty[1])]
        for status, steps in self.by_status.items():
            if not steps:
                rows.append((KIND_STATUS, status, None, None, None))
            rows += [(KIND_STATUS, status, thr, out[0], out[1]) for thr, out in steps]
        rows += [(self.kind_default, None, thr, out[0], out[1]) for thr, out in self.default]
        return rows


def _merge_steps(steps: list) -> list:
    """Drop steps whose output equals the next step's (keep the last of a run)."""
    return [s for i, s in enumerate(steps) if i + 1 == len(steps) or steps[i + 1][1] != s[1]]


def compose_chunk_summaries(summaries: pd.DataFrame) -> list[tuple]:
    """Summary rows of consecutive chunks composed into one, in chunk order."""
    total = None
    for _, rows in summaries.groupby("chunk", sort=True):
        f = StepFunction.from_rows(rows)
        total = f if total is None else total.then(f)
    return total.to_rows()


def summarise_sorted_batches(batches, refresh: bool):
    """Summary rows of every chunk in an iterator of Arrow batches sorted by (taxi_id, chunk, seq).

    The parts of a chunk that lie in different batches are composed, so only one batch
    is held.  An event repeated in the next batch changes nothing.
    """
    key, total = None, None
    for pdf in batches:
        for part_key, events in pdf.groupby(["taxi_id", "chunk"], sort=False):
            part = StepFunction.from_rows(pd.DataFrame(chunk_summary(events, refresh), columns=SUMMARY_COLUMNS))
            if part_key == key:
                total = total.then(part)
                continue
            if key is not None:
                yield summary_frame(*key, total.to_rows())
            key, total = part_key, part
    if key is not None:
        yield summary_frame(*key, total.to_rows())


def summary_frame(taxi_id: int, chunk: int, rows: list[tuple]) -> pd.DataFrame:
    """Summary rows of one chunk (or group of chunks) of a taxi as a table."""
    out = pd.DataFrame(rows, columns=SUMMARY_COLUMNS)
    out.insert(0, "chunk", int(chunk))
    out.insert(0, "taxi_id", int(taxi_id))
    out["threshold_us"] = out["threshold_us"].astype("Int64")
    out["out_us"] = out["out_us"].astype("Int64")
    return out
