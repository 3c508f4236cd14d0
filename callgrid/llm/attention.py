"""A causal self-attention language model over subword ids, trained and run in numpy.

Texts are cut into blocks.  Each block attends to itself and to the block before
it, so context windows overlap and every token is scored once.  Ids are predicted
in two steps, their class and then the id within it, so a token costs a few dozen
outputs instead of one for each id of the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from callgrid.llm.text import offsets_of

BLOCK = 16
WIDTH, HEADS, HEAD, HIDDEN = 32, 1, 24, 48
#: Blocks that are scored at once.
SLICE = 512
MASKED = -1e9
#: Softmax terms stay finite in single precision without a search for their maximum.
MOST = 60.0
WEIGHTS = ("embed", "query", "key", "value", "near", "mix", "shift", "to_class", "to_id")


def classes_of(counts: np.ndarray, classes: int = 32) -> np.ndarray:
    """Class of each id; classes have like sums of the square roots of their counts.

    Ids without a count share the last class.
    """
    order = np.argsort(-counts, kind="stable")
    mass = np.cumsum(np.sqrt(counts[order]))
    found = np.full(len(counts), classes, np.int64)
    found[order] = np.minimum((mass - np.sqrt(counts[order])) / max(mass[-1], 1e-9) * classes, classes - 1)
    found[counts == 0] = classes
    return np.unique(found, return_inverse=True)[1]


@dataclass
class Blocks:
    """Padded inputs of every block and the one before it, and where real targets stand."""

    inputs: np.ndarray
    first: np.ndarray
    real: np.ndarray
    targets: np.ndarray


def blocks_of(ids: np.ndarray, offsets: np.ndarray, end: int) -> Blocks:
    """Blocks of texts that all end in ``end``, which also stands before their first id."""
    lengths = np.diff(offsets)
    counts = -(-lengths // BLOCK)
    starts = offsets_of(counts)
    at = np.arange(offsets[-1]) + np.repeat(starts[:-1] * BLOCK - offsets[:-1], lengths)
    shifted = np.empty(len(ids), np.int64)
    shifted[1:] = ids[:-1]
    shifted[offsets[:-1]] = end
    flat = np.full((starts[-1] + 1) * BLOCK, end, np.int64)
    flat[BLOCK + at] = shifted
    rows = flat.reshape(-1, BLOCK)
    return Blocks(np.concatenate([rows[:-1], rows[1:]], axis=1), starts[:-1], at, ids)


class AttentionModel:
    """Log probabilities of subword ids given those before them.

    ``counts`` holds how often each id of the vocabulary occurs in the training
    texts; it sets the classes, and the probabilities before any training.  Ids
    that never occur share one row of weights and are equally likely.
    """

    def __init__(self, counts: np.ndarray, end: int, seed: int = 7):
        seen = np.flatnonzero(counts)
        self.row_of = np.full(len(counts), len(seen), np.int64)
        self.row_of[seen] = np.arange(len(seen))
        self.unseen = max(1, len(counts) - len(seen))
        self.end = self.row_of[end]
        counts = np.append(counts[seen], 0)
        self.classes = classes_of(counts)
        self.members = [np.flatnonzero(self.classes == c) for c in range(self.classes.max() + 1)]
        self.place = np.empty(len(counts), np.int64)
        for members in self.members:
            self.place[members] = np.arange(len(members))
        smooth = counts + 0.5
        sums = np.array([smooth[m].sum() for m in self.members])
        self.class_bias = np.log(sums / sums.sum()).astype(np.float32)
        self.id_bias = np.log(smooth / sums[self.classes]).astype(np.float32)
        random = np.random.default_rng(seed)

        def draw(*shape: int, scale: float = 1.0) -> np.ndarray:
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.embed = draw(len(counts), WIDTH, scale=0.3)
        self.query, self.key, self.value = (draw(WIDTH, HEADS * HEAD, scale=WIDTH**-0.5) for _ in range(3))
        self.near = np.zeros((HEADS, 2 * BLOCK), np.float32)
        self.near[:] = -0.2 * np.arange(2 * BLOCK) * np.arange(1, HEADS + 1)[:, None]
        self.mix = draw(WIDTH + HEADS * HEAD, HIDDEN, scale=(WIDTH + HEADS * HEAD) ** -0.5)
        self.shift = np.zeros(HIDDEN, np.float32)
        self.to_class = np.zeros((HIDDEN, len(self.members)), np.float32)
        self.to_id = np.zeros((len(counts), HIDDEN), np.float32)

    def _attend(self, q: np.ndarray, k: np.ndarray, v: np.ndarray, head: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention shares and what they gather, with later ids and other texts masked."""
        back = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)
        share = q @ k.transpose(0, 2, 1)
        share += np.where(back >= 0, self.near[head][np.maximum(back, 0)], MASKED).astype(np.float32)
        share[first, :, :BLOCK] = MASKED
        np.exp(np.minimum(share, MOST, out=share), out=share)
        share /= (share @ np.ones(2 * BLOCK, np.float32))[..., None]
        return share, share @ v

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of each id of texts that end in the end id."""
        ids = self.row_of[ids]
        parts = blocks_of(ids, offsets, self.end)
        out = np.empty(len(ids), np.float32)
        for block in range(0, len(parts.inputs), SLICE):  # bounds the memory that a long text takes
            some = slice(*np.searchsorted(parts.real, [block * BLOCK, (block + SLICE) * BLOCK]))
            first = parts.first[slice(*np.searchsorted(parts.first, [block, block + SLICE]))] - block
            out[some] = self._score(Blocks(parts.inputs[block : block + SLICE], first, parts.real[some] - block * BLOCK, ids[some]))
        out[ids == len(self.id_bias) - 1] -= np.log(self.unseen)
        return out

    def _score(self, parts: Blocks) -> np.ndarray:
        tables = self._tables()
        own = parts.inputs[:, BLOCK:]
        mixed = tables["own"][own]
        for h in range(HEADS):
            q, k, v = tables["query"][h][own], tables["key"][h][parts.inputs], tables["value"][h][parts.inputs]
            gathered = self._attend(q, k, v, h, parts.first)[1]
            mixed += gathered @ self.mix[WIDTH + h * HEAD : WIDTH + (h + 1) * HEAD]
        # In order of their classes, so that each class finds its rows side by side.
        order = np.argsort(self.classes.astype(np.int16)[parts.targets], kind="stable")
        targets = parts.targets[order]
        wanted = self.classes[targets]
        hidden = np.maximum(mixed.reshape(-1, HIDDEN)[parts.real[order]], 0)
        logits = hidden @ self.to_class + self.class_bias
        found = logits[np.arange(len(targets)), wanted] - _log_sum(logits)
        bounds = np.searchsorted(wanted, np.arange(len(self.members) + 1))
        place = self.place[targets]
        for c in np.flatnonzero(np.diff(bounds)):
            rows = slice(bounds[c], bounds[c + 1])
            logits = hidden[rows] @ tables["to_id"][c]
            logits += tables["id_bias"][c]
            found[rows] += logits[np.arange(len(logits)), place[rows]] - _log_sum(logits)
        out = np.empty_like(found)
        out[order] = found
        return out

    def _tables(self) -> dict:
        """What each id contributes, worked out once for all texts."""
        if not hasattr(self, "_ready"):
            cut = [slice(h * HEAD, (h + 1) * HEAD) for h in range(HEADS)]
            self._ready = {name: [np.ascontiguousarray(self.embed @ getattr(self, name)[:, c]) for c in cut] for name in ("query", "key", "value")}
            self._ready["own"] = self.embed @ self.mix[:WIDTH] + self.shift
            self._ready["id_bias"] = [self.id_bias[m] for m in self.members]
            self._ready["to_id"] = [np.ascontiguousarray(self.to_id[m].T) for m in self.members]
        return self._ready

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_ready"}

    def gradients(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the ids of some texts and its gradient for each weight."""
        parts = blocks_of(ids, offsets, self.end)
        size = len(ids)
        # Blocks overlap, so each id is worked out once and then paired with the block before.
        inputs = np.concatenate([parts.inputs[:1, :BLOCK], parts.inputs[:, BLOCK:]])
        x = self.embed[inputs]
        own = x[1:]
        heads, gathered = [], [own]
        for h in range(HEADS):
            cut = slice(h * HEAD, (h + 1) * HEAD)
            q, k, v = own @ self.query[:, cut], _paired(x @ self.key[:, cut]), _paired(x @ self.value[:, cut])
            share, out = self._attend(q, k, v, h, parts.first)
            heads.append((q, k, v, share))
            gathered.append(out)
        gathered = np.concatenate(gathered, axis=2).reshape(-1, WIDTH + HEADS * HEAD)
        seen = gathered[parts.real]
        hidden = np.maximum(seen @ self.mix + self.shift, 0)
        wanted = self.classes[parts.targets]
        grads = {name: np.zeros_like(getattr(self, name)) for name in WEIGHTS}
        loss, error = _softmax_error(hidden @ self.to_class + self.class_bias, wanted, size)
        grads["to_class"] = hidden.T @ error
        d_hidden = error @ self.to_class.T
        order = np.argsort(wanted, kind="stable")
        bounds = np.searchsorted(wanted[order], np.arange(len(self.members) + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            rows, members = order[bounds[c] : bounds[c + 1]], self.members[c]
            weights = self.to_id[members]
            more, error = _softmax_error(hidden[rows] @ weights.T + self.id_bias[members], self.place[parts.targets[rows]], size)
            loss += more
            grads["to_id"][members] = error.T @ hidden[rows]
            d_hidden[rows] += error @ weights
        d_hidden *= hidden > 0
        grads["mix"], grads["shift"] = seen.T @ d_hidden, d_hidden.sum(axis=0)
        d_gathered = np.zeros_like(gathered)
        d_gathered[parts.real] = d_hidden @ self.mix.T
        d_gathered = d_gathered.reshape(len(own), BLOCK, -1)
        d_x = np.zeros_like(x)
        d_x[1:] = d_gathered[..., :WIDTH]
        back = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)
        flat = x.reshape(-1, WIDTH)
        for h, (q, k, v, share) in enumerate(heads):
            cut = slice(h * HEAD, (h + 1) * HEAD)
            d_out = d_gathered[..., WIDTH + h * HEAD : WIDTH + (h + 1) * HEAD]
            d_v = share.transpose(0, 2, 1) @ d_out
            d_share = d_out @ v.transpose(0, 2, 1)
            d_share -= (d_share * share).sum(axis=2, keepdims=True)
            d_share *= share
            grads["near"][h] = np.bincount(np.maximum(back, 0).ravel(), (d_share.sum(axis=0) * (back >= 0)).ravel(), 2 * BLOCK)
            d_q, d_k, d_v = d_share @ k, _unpaired(d_share.transpose(0, 2, 1) @ q), _unpaired(d_v)
            grads["query"][:, cut] = own.reshape(-1, WIDTH).T @ d_q.reshape(-1, HEAD)
            grads["key"][:, cut] = flat.T @ d_k.reshape(-1, HEAD)
            grads["value"][:, cut] = flat.T @ d_v.reshape(-1, HEAD)
            d_x[1:] += d_q @ self.query[:, cut].T
            d_x += d_k @ self.key[:, cut].T + d_v @ self.value[:, cut].T
        used = inputs.ravel()
        order = np.argsort(used, kind="stable")
        distinct, begin = np.unique(used[order], return_index=True)
        grads["embed"][distinct] = np.add.reduceat(d_x.reshape(-1, WIDTH)[order], begin, axis=0)
        return loss, grads


def _paired(rows: np.ndarray) -> np.ndarray:
    """Each block behind the one before it."""
    return np.concatenate([rows[:-1], rows[1:]], axis=1)


def _unpaired(pairs: np.ndarray) -> np.ndarray:
    """For each block the sum over both pairs that it is part of."""
    out = np.zeros((len(pairs) + 1, BLOCK, pairs.shape[2]), pairs.dtype)
    out[1:] = pairs[:, BLOCK:]
    out[:-1] += pairs[:, :BLOCK]
    return out


def _log_sum(logits: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials in each row."""
    return np.log(np.exp(np.minimum(logits, MOST, out=logits)) @ np.ones(logits.shape[1], np.float32))


def _softmax_error(logits: np.ndarray, wanted: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """Share of the mean loss that these rows add, and its gradient for the logits."""
    rows = np.arange(len(wanted))
    logits -= logits.max(axis=1, keepdims=True)
    chances = np.exp(logits)
    chances /= chances.sum(axis=1, keepdims=True)
    loss = -np.log(np.maximum(chances[rows, wanted], 1e-30)).sum() / size
    chances[rows, wanted] -= 1
    return float(loss), chances / np.float32(size)


class Adam:
    """Moves a model's weights along their gradients, by Adam's running averages."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.mean = {name: np.zeros_like(getattr(model, name)) for name in WEIGHTS}
        self.square = {name: np.zeros_like(getattr(model, name)) for name in WEIGHTS}

    def step(self, ids: np.ndarray, offsets: np.ndarray, rate: float) -> float:
        """Learn from some texts, given as rows of the model's tables; return the loss before."""
        loss, grads = self.model.gradients(ids, offsets)
        self.steps += 1
        pace = rate * np.sqrt(1 - 0.98**self.steps) / (1 - 0.9**self.steps)
        for name, grad in grads.items():
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.02 * (grad * grad - self.square[name])
            getattr(self.model, name)[...] -= np.float32(pace) * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)
        return loss


def train(model: AttentionModel, ids: np.ndarray, offsets: np.ndarray, steps: int = 600, batch: int = 3072, rate: float = 1.5e-2, seed: int = 7) -> list[float]:
    """Fit the weights to texts by Adam with a falling rate; return the loss of each step."""
    ids = model.row_of[ids]
    random = np.random.default_rng(seed)
    adam = Adam(model)
    order, at, losses = np.empty(0, np.int64), 0, []
    for step in range(steps if len(offsets) > 1 else 0):
        chosen, total = [], 0
        while total < batch and len(chosen) < len(offsets) - 1:
            if at == len(order):
                order, at = random.permutation(len(offsets) - 1), 0
            chosen.append(order[at])
            total += offsets[order[at] + 1] - offsets[order[at]]
            at += 1
        texts = [ids[offsets[i] : offsets[i + 1]] for i in chosen]
        pace = rate * min(1.0, (step + 1) / 20) * (1 - step / steps)
        losses.append(adam.step(np.concatenate(texts), offsets_of(np.array([len(t) for t in texts])), pace))
    return losses


def learn_once(adam: Adam, ids: np.ndarray, offsets: np.ndarray, batch: int = 16384, rate: float = 6e-3) -> None:
    """Learn from every id of some texts once, in order.

    A step takes ``batch`` ids, which bounds its memory; what a text has beyond
    them is learned in the next step.
    """
    ids = adam.model.row_of[ids]
    for start in range(0, len(ids), batch):
        end = min(start + batch, len(ids))
        inner = offsets[slice(*np.searchsorted(offsets, [start + 1, end]))]
        adam.step(ids[start:end], np.concatenate([[start], inner, [end]]) - start, rate)
