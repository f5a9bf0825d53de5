"""A small causal self-attention model over subword ids, in numpy.

One attention layer looks at the last 16 subwords. A token's query, key, value and own
contribution are rows of one table; what is left is batched matrix products over blocks of
16 positions, each of which sees its own block and the one before it: windows of 32 overlap
by half, and every token is scored once. The next subword's probability is that of its
class, which the layer predicts, times its share in the class, which is counted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterline.llm.packed import ragged

SPAN = 16
_HEAD, _SIZE = 8, 16
_PARTS = np.cumsum([_HEAD, _HEAD, _SIZE])
_WIDTH = 2 * _HEAD + 2 * _SIZE
_BLOCKS = 128
_NEIGHBOURS = 64
_PIECE = 1 << 18  # subwords that are laid out or counted at a time

# Causal: position i of a block sees the 16 positions that end with itself.
_seen = np.arange(2 * SPAN)[None, :] - np.arange(SPAN)[:, None]
_SEEN = (_seen > 0) & (_seen <= SPAN)


def in_blocks(ids: np.ndarray, offsets: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets of every text in blocks of 16, and which blocks begin a text.

    The input is the subword before the target, `start` at a text's beginning; targets past
    a text's end are -1.
    """
    sizes = np.diff(offsets)
    blocks = -(-sizes // SPAN)
    first = np.zeros(int(blocks.sum()), bool)
    at = np.cumsum(blocks) - blocks
    first[at[blocks > 0]] = True
    place = ragged(at * SPAN, sizes)
    targets = np.full(len(first) * SPAN, -1, np.int32)
    targets[place] = ids
    inputs = np.full(len(targets) + 1, start, ids.dtype)
    inputs[1:][place] = ids
    inputs = inputs[:-1]
    inputs[at[blocks > 0] * SPAN] = start
    return inputs.reshape(-1, SPAN), targets.reshape(-1, SPAN), first


@dataclass
class AttentionModel:
    table: np.ndarray  # for each subword: query, key, value, own contribution
    distance: np.ndarray  # what each place in sight adds to the attention score
    layer: np.ndarray
    bias: np.ndarray
    classes: np.ndarray  # of each subword
    share: np.ndarray  # natural log of each subword's share in its class

    def parameters(self) -> list[np.ndarray]:
        """What training changes, the table of subwords first."""
        return [self.table, self.distance, self.layer, self.bias]

    def _attend(self, inputs: np.ndarray, first: np.ndarray, before: np.ndarray | None):
        rows = self.table[inputs]
        query, key, value, own = np.split(rows, _PARTS, axis=2)
        last = self.table[before if before is not None else np.zeros(SPAN, np.int64)][None]
        _, key0, value0, _ = np.split(last, _PARTS, axis=2)
        two = lambda head, x: np.concatenate((np.concatenate((head, x[:-1])), x), axis=1)
        keys, values = two(key0, key), two(value0, value)
        weights = query @ keys.transpose(0, 2, 1)
        weights += self.distance
        np.exp(weights, out=weights)
        weights *= _SEEN
        weights[first, :, :SPAN] = 0
        total = weights.sum(2, keepdims=True)
        mixed = (weights @ values) / total
        return query, keys, values, weights, total, np.maximum(mixed + own, 0)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log of each target's probability; 0 where there is none."""
        out = np.zeros(targets.shape, np.float32)
        room = np.empty((_BLOCKS * SPAN, self.layer.shape[1]), np.float32)
        for at in range(0, len(inputs), _BLOCKS):
            some = slice(at, at + _BLOCKS)
            *_, hidden = self._attend(inputs[some], first[some], inputs[at - 1] if at else None)
            scores = np.matmul(hidden.reshape(-1, _SIZE), self.layer, out=room[: hidden.shape[0] * SPAN])
            scores += self.bias
            wanted = targets[some].reshape(-1)
            own = scores[np.arange(len(wanted)), self.classes[wanted]]
            np.exp(scores, out=scores)
            own = own - np.log(scores @ np.ones(scores.shape[1], np.float32)) + self.share[wanted]
            out[some] = np.where(wanted >= 0, own, 0).reshape(-1, SPAN)
        return out


def columns(times: np.ndarray) -> np.ndarray:
    """A column for each subword as a neighbour: the most frequent have their own, the rest share one."""
    column = np.full(len(times), _NEIGHBOURS - 1)
    frequent = np.argsort(-times, kind="stable")[: _NEIGHBOURS - 1]
    column[frequent] = np.arange(len(frequent))
    return column


def neighbours(ids: np.ndarray, column: np.ndarray) -> np.ndarray:
    """How often each subword follows each column."""
    pairs = np.zeros(len(column) * _NEIGHBOURS, np.int32)
    for at in range(0, len(ids) - 1, 4 * _PIECE):
        some = ids[at : at + 4 * _PIECE + 1]
        pairs += np.bincount(some[1:].astype(np.int64) * _NEIGHBOURS + column[some[:-1]], minlength=len(pairs)).astype(np.int32)
    return pairs.astype(np.float32).reshape(-1, _NEIGHBOURS)


def _classes(times: np.ndarray, pairs: np.ndarray, count: int) -> np.ndarray:
    """Group subwords by what stands before them: k-means on their neighbours' distribution."""
    used = np.flatnonzero(times)
    points = pairs[used]
    seen = points.sum(1, keepdims=True)
    points /= seen * points.sum(0) / max(1, points.sum()) + 1e-6
    np.log1p(points, out=points)
    points *= np.minimum(1, seen / 20)
    weight = times[used].astype(np.float64)
    centres = points[np.argsort(-weight, kind="stable")[:count]]
    near = np.zeros(len(used), np.int64)
    for _ in range(12 if len(used) else 0):
        near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        mass = np.bincount(near, weight, len(centres))
        sums = np.stack([np.bincount(near, weight * points[:, k], len(centres)) for k in range(points.shape[1])], 1)
        centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], centres).astype(np.float32)
    classes = np.zeros(len(times), np.int64)
    classes[used] = near
    return classes


def untrained(times: np.ndarray, pairs: np.ndarray, classes: int = 192) -> AttentionModel:
    """A model that knows how frequent subwords are and which are alike; the last id ends texts."""
    random = np.random.default_rng(7)
    group = _classes(times, pairs, classes - 1)
    group[-1] = classes - 1
    smooth = times + 0.05
    share = np.log(smooth / np.bincount(group, smooth, classes)[group]).astype(np.float32)
    scale = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    frequent = np.log(np.bincount(group, smooth, classes) + 1e-9)
    frequent = np.maximum(frequent - frequent.max(), -50).astype(np.float32)
    return AttentionModel(scale(len(times), _WIDTH), np.zeros((SPAN, 2 * SPAN), np.float32), scale(_SIZE, classes), frequent, group, share)


def fit(model: AttentionModel, ids: np.ndarray, rounds: int = 1, turn: int = 0, least_steps: int = 600, batch: int = 384, rate: float = 0.05) -> np.ndarray:
    """Fit the model by Adam to texts that each end with the last id; how often each subword was met.

    This is call number `turn` of `rounds`, each with texts of its own. Every stretch of them is
    used once, or more often where that makes fewer than the call's share of `least_steps`.
    """
    end = len(model.share) - 1
    offsets = np.append(0, np.flatnonzero(ids == end) + 1)
    cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, len(ids), _PIECE)), len(offsets) - 1))
    parts = [in_blocks(ids[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], end) for a, b in zip(cuts, cuts[1:])]
    inputs, targets, first = (np.concatenate(part) for part in zip(*parts))
    del parts
    met = np.zeros(len(model.share), np.float32)
    random = np.random.default_rng(7)
    starts = np.arange(0, len(inputs), batch)
    passes = -(-least_steps // (rounds * max(1, len(starts))))
    order = np.concatenate([random.permutation(starts) for _ in range(passes)])
    room = np.empty((batch * SPAN, model.layer.shape[1]), np.float32)
    params = model.parameters()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step, at in enumerate(order.tolist(), 1):
        some = slice(at, at + batch)
        x, y, begins = inputs[some], targets[some].reshape(-1), first[some].copy()
        begins[0] = True
        query, keys, values, weights, total, hidden = model._attend(x, begins, None)
        flat = hidden.reshape(-1, _SIZE)
        # Each row holds the classes' errors times the row's total; `share` takes that out again.
        wrong = np.matmul(flat, model.layer, out=room[: len(flat)])
        wrong += model.bias
        np.clip(wrong, -80, 80, out=wrong)
        np.exp(wrong, out=wrong)
        sums = wrong @ np.ones(wrong.shape[1], np.float32)
        wrong[np.arange(len(y)), model.classes[y]] -= sums
        share = ((y >= 0) / max(1, (y >= 0).sum())).astype(np.float32) / sums
        back = ((wrong @ model.layer.T) * share[:, None] * (flat > 0)).reshape(hidden.shape)
        to_layer = (wrong.T @ (flat * share[:, None])).T
        weights = weights / total
        to_weights = back @ values.transpose(0, 2, 1)
        to_scores = weights * (to_weights - (to_weights * weights).sum(2, keepdims=True))
        to_keys, to_values = to_scores.transpose(0, 2, 1) @ query, weights.transpose(0, 2, 1) @ back
        rows = np.concatenate((to_scores @ keys, to_keys[:, SPAN:], to_values[:, SPAN:], back), axis=2)
        # What a block learns about the one before it.
        rows[:-1, :, _HEAD : _PARTS[2]] += np.concatenate((to_keys[1:, :SPAN], to_values[1:, :SPAN]), axis=2)
        by_id = np.argsort(x.reshape(-1), kind="stable")
        ordered = x.reshape(-1)[by_id]
        begin = np.append(0, np.flatnonzero(ordered[1:] != ordered[:-1]) + 1)
        used = ordered[begin]
        table = np.add.reduceat(rows.reshape(-1, _WIDTH)[by_id], begin)
        met[used] += np.diff(np.append(begin, len(by_id)))
        now = rate * min(1, step / 50) * (1 - (turn + step / (len(order) + 1)) / rounds)
        for p, (mean, square), part, g in zip(params, moments, (used, ..., ..., ...), (table, to_scores.sum(0), to_layer, share @ wrong)):
            mean[part] = 0.9 * mean[part] + 0.1 * g
            square[part] = 0.99 * square[part] + 0.01 * g * g
            p[part] -= now * (mean[part] / (1 - 0.9**step)) / (np.sqrt(square[part] / (1 - 0.99**step)) + 1e-8)
    return met
