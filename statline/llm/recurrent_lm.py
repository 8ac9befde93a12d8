"""A gated recurrent language model over words, and the likelihood that it gives whole documents.

The model's state is carried from window to window, so a document's likelihood covers all of it, while
learning follows errors back only within a window. Its output is factored into classes: first the class
of the next word, then the word within it. The most frequent words have classes of their own, with weights
for each word; all others share a class with the words that begin alike, and within it have the share of
their count, so every word of the corpus, and an unknown one, has a probability.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.words import VALUES, Words, mix, portions, saved, words

#: Words with weights of their own, words in each of their classes, classes of all other words, size of the state.
HEAD, WITHIN, TAIL, STATE = 2048, 64, 64, 16
#: Words whose counts every task has at hand; those of rarer ones are joined.
COUNTED = 100_000
#: Words of each document in a window, and documents read side by side while learning and while scoring.
WINDOW, LEARNED_TOGETHER, SCORED_TOGETHER = 32, 96, 256
#: The size of a change of the weights; there is one after every window.
RATE = 0.01
#: The end of a document, as a word.
END = np.uint64(1)


@dataclass
class Vocabulary:
    """The most frequent words by hash, with their counts and ranks, and what the classes of the others sum to."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    tail: np.ndarray
    tokens: int
    types: int


def word_class(found: Words) -> np.ndarray:
    """One of ``TAIL`` classes, by a word's first two bytes in lower case."""
    first = VALUES[found.data[found.starts]]
    second = np.where(found.stops - found.starts > 1, VALUES[found.data[np.minimum(found.starts + 1, len(found.data) - 1)]], np.uint64(0)) if len(first) else first
    return (mix(first * np.uint64(3) + second) % np.uint64(TAIL)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        found = words(batch["text"])
        order = np.argsort(found.hashes, kind="stable")
        ordered = found.hashes[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        hashes = np.append(ordered[first], END)
        counts = np.append(np.diff(np.append(first, len(ordered))), len(batch))
        classes = np.append(word_class(found)[order[first]], 0)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(classes), pa.array(counts)], ["word", "class", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Each word's hash, class and count, ends of texts included."""
    return saved(texts.select("text").mapInArrow(_count, "word long, class long, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")).where("n > 0"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # A histogram says which count about COUNTED words reach, so only these are sent, however many partitions there are.
    step = F.floor(16 * F.log2("n"))
    frequent, least = 0, None
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        frequent += row["words"]
        if frequent > COUNTED:
            break
        least = row["n"]
    top = counts.where(F.col("n") >= (least or 2 ** 62)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    tail = np.full(TAIL, 0.5)
    for row in counts.groupBy("class").agg(F.sum(F.col("n") + 0.5).alias("n")).collect():
        tail[row["class"]] += row["n"]
    head = top[:HEAD]
    np.subtract.at(tail, head["class"].to_numpy(), head["n"].to_numpy() + 0.5)
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], top["n"].to_numpy()[order], order, tail, tokens, types)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for many rows, in parts so small that they are computed in one thread: a task has one core."""
    size = max(1, 200_000 // (a.shape[1] * b.shape[1]))
    parts = len(a) // size
    whole = parts * size
    return np.concatenate([(a[:whole].reshape(parts, size, -1) @ b).reshape(whole, b.shape[1]), a[whole:] @ b]) if parts else a @ b


def joint(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` for many rows, in such parts."""
    size = max(1, 200_000 // (a.shape[1] * b.shape[1]))
    parts = len(a) // size
    whole = parts * size
    if not parts:
        return a.T @ b
    return (a[:whole].reshape(parts, size, -1).transpose(0, 2, 1) @ b[:whole].reshape(parts, size, -1)).sum(axis=0) + a[whole:].T @ b[whole:]


def exponentials(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of scores and their sum in each row; large scores are lowered first, which changes no share."""
    if scores.size and (scores.max() > 60 or scores.min() < -60):
        scores -= scores.max(axis=1, keepdims=True)
    shares = np.exp(scores)
    return shares, shares.sum(axis=1)


class Model:
    """The network's weights, in single precision."""

    def __init__(self, known: Vocabulary):
        rng, classes = np.random.default_rng(1), HEAD // WITHIN + TAIL
        sizes = {"input": (HEAD + TAIL, 3 * STATE), "state": (STATE, 3 * STATE), "class": (STATE, classes), "class_bias": (classes,), "word": (HEAD // WITHIN, STATE, WITHIN), "word_bias": (HEAD // WITHIN, WITHIN)}
        self.weights = {name: rng.normal(0, 0.0 if "bias" in name else 0.1, size).astype(np.float32) for name, size in sizes.items()}
        head = np.full(HEAD, 0.01)
        inside = known.ranks < HEAD
        head[known.ranks[inside]] = known.counts[inside]
        head = head.reshape(-1, WITHIN)
        self.weights["word_bias"][:] = np.log(head / head.sum(axis=1, keepdims=True))
        self.weights["class_bias"][:] = np.log(np.concatenate([head.sum(axis=1), known.tail]) / (head.sum() + known.tail.sum()))
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        self.steps = 0

    def states(self, tokens: np.ndarray, state: np.ndarray, going_on: np.ndarray) -> tuple[np.ndarray, list]:
        """The state after each step over ``tokens`` (steps x documents), and what learning needs; it is 0 where a document begins."""
        inputs, recurrent, out, kept = self.weights["input"][tokens], self.weights["state"], [], []
        for given, carried in zip(inputs, going_on):
            state = state * carried
            own = state @ recurrent
            gates = 0.5 * np.tanh(0.5 * (given[:, :2 * STATE] + own[:, :2 * STATE])) + 0.5
            update, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
            kept.append((state, update, reset, new, own[:, 2 * STATE:]))
            state = new + update * (state - new)
            out.append(state)
        return np.stack(out), kept

    def predict(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The logarithmic probability of each target (within its class only for frequent words), and the error of the states."""
        w, each = self.weights, np.arange(len(targets))
        classes = np.where(targets < HEAD, targets // WITHIN, targets - HEAD + HEAD // WITHIN)
        scores = product(states, w["class"]) + w["class_bias"]
        shares, total = exponentials(scores)
        out, errors = scores[each, classes] - np.log(total), None
        if grads is not None:
            shares /= total[:, None]
            shares[each, classes] -= 1
            grads["class"], grads["class_bias"] = joint(states, shares), shares.sum(axis=0)
            errors = product(shares, w["class"].T)
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(HEAD // WITHIN + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            rows = order[bounds[c]:bounds[c + 1]]
            target, here = targets[rows] % WITHIN, np.arange(len(rows))
            scores = product(states[rows], w["word"][c]) + w["word_bias"][c]
            shares, total = exponentials(scores)
            out[rows] += scores[here, target] - np.log(total)
            if grads is not None:
                shares /= total[:, None]
                shares[here, target] -= 1
                grads["word"][c], grads["word_bias"][c] = joint(states[rows], shares), shares.sum(axis=0)
                errors[rows] += product(shares, w["word"][c].T)
        return out, errors

    def learn(self, tokens: np.ndarray, kept: list, states: np.ndarray, targets: np.ndarray, real: np.ndarray, going_on: np.ndarray) -> None:
        """Change the weights after one window; errors go back to its first word."""
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        flat = np.zeros_like(states)
        flat[real] = self.predict(states[real], targets[real], grads)[1]
        before, update, reset, new, own = (np.stack(part) for part in zip(*kept))
        to_new, to_update, to_reset = (1 - update) * (1 - new * new), (before - new) * update * (1 - update), own * reset * (1 - reset)
        later, inputs, through = np.zeros_like(states[0]), *np.zeros((2, *tokens.shape, 3 * STATE), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            error = flat[t] + later
            d_new = error * to_new[t]
            through[t, :, :STATE], through[t, :, STATE:2 * STATE] = error * to_update[t], d_new * to_reset[t]
            through[t, :, 2 * STATE:], inputs[t, :, 2 * STATE:] = d_new * reset[t], d_new
            later = (error * update[t] + through[t] @ self.weights["state"].T) * going_on[t]
        inputs[:, :, :2 * STATE] = through[:, :, :2 * STATE]
        grads["state"] = joint(before.reshape(-1, STATE), through.reshape(-1, 3 * STATE))
        order = np.argsort(tokens, axis=None, kind="stable")
        ordered = tokens.reshape(-1)[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        grads["input"][ordered[first]] = np.add.reduceat(inputs.reshape(-1, 3 * STATE)[order], first)
        self.steps += 1
        for name, grad in grads.items():
            grad /= real.sum()
            mean, square = self.moments[name]
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            self.weights[name] -= RATE * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-6)

    def read(self, documents: list[np.ndarray], together: int, learning: bool = False) -> np.ndarray:
        """Go through whole documents, each a sequence of tokens; return their likelihoods, or learn from every window.

        Documents follow each other in up to ``together`` lanes of about equal length, so that windows are full.
        """
        out, lanes = np.zeros(len(documents)), [(0, k, []) for k in range(min(together, len(documents)))]
        for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
            length, k, lane = lanes[0]
            heapq.heapreplace(lanes, (length + len(documents[i]), k, [*lane, i]))
        lanes.sort(reverse=True)
        lengths = np.array([length for length, _, _ in lanes])
        tokens = [np.concatenate([documents[i] for i in lane]) for _, _, lane in lanes]
        owners = [np.repeat(lane, [len(documents[i]) for i in lane]) for _, _, lane in lanes]
        state = np.zeros((len(lanes), STATE), np.float32)
        # Before each document stands the end of another.
        last, owner = np.full(len(lanes), documents[0][-1] if documents else 0), np.full(len(lanes), -1)
        begin = 0
        while active := int((lengths > begin).sum()):
            # When few lanes are left, windows get longer, so that each has about as many words.
            size = min(WINDOW * max(1, together // active), int(lengths[0]) - begin)
            targets, own = np.zeros((active, size), np.int64), np.full((active, size), -1)
            for k in range(active):
                part = slice(begin, min(begin + size, lengths[k]))
                targets[k, :part.stop - begin], own[k, :part.stop - begin] = tokens[k][part], owners[k][part]
            inputs = np.concatenate([last[:active, None], targets[:, :-1]], axis=1).T
            going_on = (own == np.concatenate([owner[:active, None], own[:, :-1]], axis=1)).T[:, :, None].astype(np.float32)
            last, owner, targets, own = targets[:, -1], own[:, -1], targets.T, own.T
            real = own >= 0
            # The state before a word predicts it.
            states, kept = self.states(inputs, state[:active], going_on)
            state = states[-1]
            if learning:
                self.learn(inputs, kept, states, targets, real, going_on)
            else:
                out += np.bincount(own[real], self.predict(states[real], targets[real])[0], len(documents))
            begin += size
        return out


def _tokens(found: Words, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For each word its place in the vocabulary, or -1, and the token that the model reads."""
    at = np.minimum(np.searchsorted(known.hashes, found.hashes), len(known.hashes) - 1)
    at = np.where(known.hashes[at] == found.hashes, at, -1)
    ranks = np.where(at >= 0, known.ranks[at], HEAD)
    return at, np.where(ranks < HEAD, ranks, HEAD + word_class(found))


def _sequences(found: Words, tokens: np.ndarray, end: int) -> list[np.ndarray]:
    return [np.append(tokens[a:b], end) for a, b in zip(found.bounds[:-1], found.bounds[1:])]


def _end(known: Vocabulary) -> int:
    at = int(np.searchsorted(known.hashes, END))
    rank = int(known.ranks[at]) if at < len(known.hashes) and known.hashes[at] == END else HEAD
    return rank if rank < HEAD else HEAD


def train(texts: DataFrame, known: Vocabulary) -> Model:
    """A model learned from all texts.

    Each partition goes through its texts from the same start and learns from all of them; the weights
    are then averaged by the number of words, in a tree, so the driver gets only a few of them.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = Model(known), 0
        for batch in portions(batches):
            found = words(batch["text"])
            n += len(found.hashes)
            model.read(_sequences(found, _tokens(found, known)[1], _end(known)), LEARNED_TOGETHER, learning=True)
        if model.steps:
            yield pa.RecordBatch.from_arrays([pa.array([float(n)]), pa.array([np.concatenate([w.reshape(-1) for w in model.weights.values()]).tobytes()])], ["n", "weights"])

    def merge(a: tuple[float, np.ndarray], b: tuple[float, np.ndarray]) -> tuple[float, np.ndarray]:
        return a[0] + b[0], (a[0] * a[1] + b[0] * b[1]) / (a[0] + b[0])

    model = Model(known)
    parts = texts.select("text").mapInArrow(learn, "n double, weights binary").rdd.map(lambda r: (r.n, np.frombuffer(bytes(r.weights), np.float32)))
    _, flat = parts.treeAggregate((1e-9, np.concatenate([w.reshape(-1) for w in model.weights.values()])), merge, merge)
    at = 0
    for name, w in model.weights.items():
        model.weights[name] = flat[at:at + w.size].astype(np.float32).reshape(w.shape)
        at += w.size
    return model


def score_documents(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely each whole document is, in logarithms to base 10.

    The counts and the model come from the documents for which ``held_out`` is false. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that were learned from),
    ``train_tokens``, ``base_score`` (by the words' counts alone) and ``score`` (by the model). A null text is
    an empty one, whose only token is its end. Each row of the input gives one row.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text_column).cast("binary").alias("text"))
    learned = rows.where("not held_out")
    counts = count_words(learned)
    known = vocabulary(counts)
    model = train(learned, known)
    model.moments = {}
    every = np.log10(known.tokens + 0.5 * (known.types + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance, tail = np.append(np.log10(known.counts + 0.5), 0.0), np.log10(known.tail)
        end = _end(known)
        at_end = np.flatnonzero(known.hashes == END)
        for batch in portions(batches):
            found = words(batch["text"])
            at, tokens = _tokens(found, known) if len(known.hashes) else (np.full(len(found.hashes), -1), HEAD + word_class(found))
            likely = model.read(_sequences(found, tokens, end), SCORED_TOGETHER) / np.log(10)
            single = np.append(0, np.cumsum(chance[at]))
            within = np.append(0, np.cumsum(np.where(tokens >= HEAD, chance[at] - tail[np.maximum(tokens - HEAD, 0)], 0.0)))
            seen = np.append(0, np.cumsum(at >= 0))
            a, b = found.bounds[:-1], found.bounds[1:]
            ends = (chance[at_end[0]], 1) if len(at_end) else (np.log10(0.5), 0)
            rest = found.hashes[at < 0].view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(at < 0))[found.bounds].astype(np.int32)), pa.array(rest))
            n = b - a + 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(n), pa.array(seen[b] - seen[a] + ends[1]), pa.array(single[b] - single[a] + ends[0] - n * every),
                 pa.array(likely + within[b] - within[a] + (ends[0] - tail[0] if end >= HEAD else 0.0)), lists],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rest"])

    kind = documents.select(id_column).dtypes[0][1]
    scored = saved(rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rest array<long>")).withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("chance"))
    more, chance = F.coalesce("more", F.lit(0)), F.coalesce("chance", F.lit(0.0))
    return scored.join(rare, "row", "left").select("doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
                                                   (F.col("base_score") + chance).alias("base_score"), (F.col("score") + chance).alias("score"))
