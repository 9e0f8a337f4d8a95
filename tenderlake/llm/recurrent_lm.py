"""Scores texts with a gated recurrent language model trained in numpy.

The model predicts each word from all words before it.  Its output is factored: first the
class of the next word, then the word within the class.  Frequent words have classes of
their own kind; all others form one class and are told apart by how often the corpus holds
them, so every word of every text gets a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.batches import groups, id_and_bytes, slices
from tenderlake.llm.common import ascii_lower
from tenderlake.plans.context import stage

HIDDEN, CLASSES, MODEL_WORDS, KNOWN_WORDS = 32, 64, 4096, 131_072
MOST = 2.0  # bound of the output weights, which keeps exp() of their sums finite
WINDOW = 32  # steps that errors are carried back
TOGETHER = 1 << 20  # tokens that a task lays out at a time
LEAST = 200_000  # tokens that a task fits on at least, if there are as many
PIECES, UNIT = 64, 1 << 24  # weights are averaged in so many pieces, as multiples of 1 / UNIT
OUTSIDE, END = 0, 1  # numbers of any word that isn't modelled, and of the end of a text
GAP = r"[\x20\x09-\x0D]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, column ``text``; combined in each task before the shuffle."""
    words = F.split(ascii_lower(F.coalesce("text", F.lit(""))), GAP)
    return docs.select(F.explode(words).alias("word")).filter("word <> ''").groupBy("word").agg(F.count("*").alias("n"))


class Vocabulary:
    """Bounded part of the corpus statistics that every task holds.

    The ``KNOWN_WORDS`` most frequent words have their counts here, the first ``MODEL_WORDS``
    of them are modelled.  ``total`` tokens and ``different`` tokens include the end."""

    def __init__(self, words: list[tuple[str, int]], total: int, different: int, ends: int):
        self.total, self.different = total, different
        self.number = {w.encode(): i for i, (w, _) in enumerate(words, start=2)}
        counts = np.array([0, ends] + [n for _, n in words], float)
        self.log_base = np.log10((counts + 0.1) / self.denominator)
        self.log_base[OUTSIDE] = 0  # added from the full counts
        self.modelled = min(len(counts), MODEL_WORDS)
        inside = 10 ** self.log_base[1 : self.modelled]
        self.log_outside = float(np.log10(max(1 - inside.sum(), 1e-12)))
        self.ends = ends

    @property
    def denominator(self) -> float:
        return self.total + 0.1 * (self.different + 1)

    def tokens(self, text: bytes | None) -> tuple[np.ndarray, list[bytes]]:
        """Numbers of a text's words and its end, and the words that have none."""
        numbers, rest = [], []
        for part in slices(text):
            words = part.lower().split()
            found = np.fromiter(map(self.number.get, words, [OUTSIDE] * len(words)), np.int32, len(words))
            rest += [words[i] for i in np.flatnonzero(found == OUTSIDE).tolist()]
            numbers.append(found)
        return np.concatenate([*numbers, np.array([END], np.int32)]), rest

    def classes(self) -> np.ndarray:
        """Class of each modelled number: outside words alone, the others in order of frequency so
        that the classes have about the same share of the square roots of the probabilities."""
        mass = np.cumsum(10 ** (self.log_base[1 : self.modelled] / 2))
        return np.concatenate([[0], 1 + np.minimum((mass / mass[-1] * (CLASSES - 1)).astype(int), CLASSES - 2)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of column ``at`` of each row of ``x``, and the rows' sums of exp(x), which
    takes the place of ``x``."""
    chosen = x[np.arange(len(x)), at]
    p = np.exp(x, out=x)
    total = p.sum(axis=1)
    return chosen - np.log(total), total


class RecurrentModel:
    """Gated recurrent unit with a class-factored softmax.

    ``classes`` holds the class of each number, in ascending order: a class is a range of numbers."""

    def __init__(self, classes: np.ndarray, p: dict[str, np.ndarray] | None = None, seed: int = 3):
        self.classes = classes
        self.moments: tuple[int, dict, dict] | None = None
        self.starts = np.flatnonzero(np.diff(classes, prepend=-1))
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = p or {
            "input": draw(len(classes), 3 * HIDDEN), "back": draw(HIDDEN, 3 * HIDDEN),
            "class": draw(HIDDEN, CLASSES), "class_bias": np.zeros(CLASSES, np.float32),
            "word": draw(len(classes), HIDDEN), "word_bias": np.zeros(len(classes), np.float32),
        }

    def step(self, h: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, tuple]:
        a, u = self.p["input"][tokens], h @ self.p["back"]
        gates = _sigmoid(a[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(a[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
        return new + z * (h - new), (h, tokens, z, r, new, u[:, 2 * HIDDEN :])

    def log_p(self, h: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token after the state in the same row of ``h``."""
        order, goal, groups = self._by_class(tokens)
        h = h[order]
        logs, _ = _softmax(h @ self.p["class"] + self.p["class_bias"], self.classes[goal])
        for rows, members in groups:
            scores = h[rows] @ self.p["word"][members].T + self.p["word_bias"][members]
            logs[rows] += _softmax(scores, goal[rows] - members.start)[0]
        out = np.empty_like(logs)
        out[order] = logs
        return out

    def _by_class(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """The order that sorts ``tokens``, the sorted tokens, and for each class that has several
        members and occurs, its range among them and its range of numbers."""
        order = np.argsort(tokens.astype(np.uint16), kind="stable")  # two bytes are sorted by counting
        goal = tokens[order]
        ends = [*self.starts[1:], len(self.classes)]
        cuts = np.searchsorted(goal, [*self.starts, len(self.classes)])
        ranges = zip(cuts, cuts[1:], self.starts, ends, strict=False)
        return order, goal, [(slice(i, j), slice(a, b)) for i, j, a, b in ranges if j > i and b > a + 1]

    def gradients(self, h: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray], float]:
        """One window of truncated backpropagation: ``tokens`` is (steps, streams), ``h`` the state
        before it.  Returns the state after it, the gradients and the mean loss."""
        steps, streams = tokens.shape
        states, kept = np.empty((steps, streams, HIDDEN), np.float32), []
        for t in range(steps):
            states[t] = h
            h, memory = self.step(h, tokens[t])
            h[tokens[t] == END] = 0  # the next text starts anew
            kept.append(memory)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        order, goal, groups = self._by_class(tokens.ravel())
        flat, n = states.reshape(-1, HIDDEN)[order], tokens.size
        at = self.classes[goal]
        error = flat @ self.p["class"] + self.p["class_bias"]
        logs, sums = _softmax(error, at)
        loss = -logs.sum()
        error /= sums[:, None]
        error[np.arange(n), at] -= 1
        g["class"], g["class_bias"] = flat.T @ error, error.sum(axis=0)
        d_flat = error @ self.p["class"].T
        for rows, members in groups:
            weights, place = self.p["word"][members], goal[rows] - members.start
            error = flat[rows] @ weights.T + self.p["word_bias"][members]
            logs, sums = _softmax(error, place)
            loss -= logs.sum()
            error /= sums[:, None]
            error[np.arange(len(place)), place] -= 1
            g["word"][members], g["word_bias"][members] = error.T @ flat[rows], error.sum(axis=0)
            d_flat[rows] += error @ weights
        d_state = np.empty_like(d_flat)
        d_state[order] = d_flat
        d_state = d_state.reshape(states.shape)
        d, d_input = np.zeros_like(h), np.empty((steps, streams, 3 * HIDDEN), d_flat.dtype)
        for t in range(steps - 1, -1, -1):
            before, token, z, r, new, u = kept[t]
            d[token == END] = 0
            d_a, keep = d_input[t], d * z
            d_new = (d - keep) * (1 - new * new)
            np.multiply(keep * (1 - z), before - new, out=d_a[:, :HIDDEN])
            np.multiply(d_new * u, r * (1 - r), out=d_a[:, HIDDEN : 2 * HIDDEN])
            d_a[:, 2 * HIDDEN :] = d_new
            d_u = d_a.copy()
            d_u[:, 2 * HIDDEN :] *= r
            g["back"] += before.T @ d_u
            d = keep + d_u @ self.p["back"].T + d_state[t]
        first = np.flatnonzero(np.diff(goal, prepend=-1))  # one sum for each different token
        g["input"][goal[first]] = np.add.reduceat(d_input.reshape(n, -1)[order], first)
        return h, {k: v / n for k, v in g.items()}, float(loss / n)

    def fit(self, streams: np.ndarray, epochs: int, rate: float) -> list[float]:
        """Adam over windows of ``streams``, (length, streams); states go on from window to window,
        and Adam's moments from call to call."""
        zeros = lambda: {k: np.zeros_like(x) for k, x in self.p.items()}
        n, m, v = self.moments or (0, zeros(), zeros())
        losses = []
        for _ in range(epochs):
            h = np.zeros((streams.shape[1], HIDDEN), np.float32)
            for start in range(0, len(streams), WINDOW):
                h, g, loss = self.gradients(h, streams[start : start + WINDOW])
                losses.append(loss)
                n += 1
                for k in self.p:
                    m[k] += 0.1 * (g[k] - m[k])
                    v[k] += 0.01 * (g[k] * g[k] - v[k])
                    self.p[k] -= rate * (m[k] / (1 - 0.9**n)) / (np.sqrt(v[k] / (1 - 0.99**n)) + 1e-6)
                    np.clip(self.p[k], -MOST, MOST, out=self.p[k])
        self.moments = n, m, v
        return losses

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each whole text.  All texts advance together, longest first; the
        state is carried from window to window until a text ends."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        total, h = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        held: list[tuple] = []

        def settle() -> None:
            if held:
                states, tokens, owner = (np.concatenate(x) for x in zip(*held, strict=True))
                total[:] += np.bincount(owner, self.log_p(states, tokens), len(total))
                held.clear()

        size = 0
        for t in range(int(lengths[0]) if len(lengths) else 0):
            active = int(np.searchsorted(-lengths, -t, side="left"))
            tokens = flat[starts[:active] + t]
            h = h[:active]
            held.append((h, tokens, np.arange(active)))
            h, _ = self.step(h, tokens)
            size += active
            if size > 1 << 15:
                settle()
                size = 0
        settle()
        out = np.empty(len(texts))
        out[order] = total / np.log(10)
        return out


def _modelled(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    return np.where(tokens < vocabulary.modelled, tokens, OUTSIDE)


class LanguageModel:
    """Counts of all words, the vocabulary that tasks hold, and the recurrent model, which was
    fitted on ``fitted_tokens`` tokens in each round."""

    def __init__(self, counts: DataFrame, vocabulary: Vocabulary, model: RecurrentModel, fitted_tokens: int):
        self.counts, self.vocabulary, self.model, self.fitted_tokens = counts, vocabulary, model, fitted_tokens


def _fit_round(texts: DataFrame, shared: Broadcast, model: RecurrentModel, streams: int, rate: float) -> int:
    """Each partition of ``texts`` goes on from the weights of ``model`` over its own texts; the
    average, weighted by tokens, takes their place.  Returns the number of tokens.

    Weights are added up as whole numbers, so the order in which partitions end doesn't matter."""
    start = texts.sparkSession.sparkContext.broadcast((model.classes, model.p))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (classes, weights) = shared.value, start.value
        own = RecurrentModel(classes, {k: v.copy() for k, v in weights.items()})
        held, size, seen = [], 0, 0

        def learn() -> None:
            line = np.concatenate(held)
            width = min(streams, len(line))
            # the last stream is filled up from the start of the line, so no token is left out
            own.fit(np.resize(line, -(-len(line) // width) * width).reshape(width, -1).T, 1, rate)

        for batch in batches:
            for text in batch["text"]:
                held.append(_modelled(words.tokens(text.as_py())[0], words))
                size += len(held[-1])
                if size >= TOGETHER:
                    learn()
                    held, size, seen = [], 0, seen + size
        if held:
            learn()
        if seen + size:
            flat = np.rint(np.concatenate([own.p[k].ravel() for k in own.p]).astype(float) * UNIT).astype("<i8")
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(range(PIECES), pa.int32()), "n": pa.array([seen + size] * PIECES, pa.int64()),
                "total": pa.array([(x * (seen + size)).tobytes() for x in np.array_split(flat, PIECES)], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for piece, n, total in zip(*(batch[c] for c in ("piece", "n", "total")), strict=True):
                before = sums.get(piece.as_py(), (0, 0))
                sums[piece.as_py()] = before[0] + n.as_py(), before[1] + np.frombuffer(total.as_py(), "<i8")
        for piece, (n, total) in sums.items():
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array([piece], pa.int32()), "n": pa.array([n], pa.int64()), "total": pa.array([total.tobytes()], pa.binary())})

    schema = "piece int, n bigint, total binary"
    added = sorted(texts.mapInArrow(fit, schema).repartition("piece").mapInArrow(add, schema).collect())
    start.unpersist()
    if not added:
        return 0
    flat = np.concatenate([np.frombuffer(r["total"], "<i8") / (r["n"] * UNIT) for r in added]).astype(np.float32)
    ends = np.cumsum([w.size for w in model.p.values()])[:-1]
    model.p = {k: x.reshape(w.shape) for (k, w), x in zip(model.p.items(), np.split(flat, ends), strict=True)}
    return added[0]["n"]


def train(docs: DataFrame, text_col: str = "text", streams: int = 256, epochs: int = 2, rate: float = 0.03) -> LanguageModel:
    """Learn from all of ``docs``.  The recurrent weights are fitted by all partitions at once, each
    on its own texts, and averaged after each of ``epochs`` rounds; the learning rate falls from
    round to round.  An empty table teaches nothing, and all words are then equally unknown."""
    texts = docs.select(F.col(text_col).alias("text"))
    counts = stage(word_counts(texts), "word-counts")
    n, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = texts.count()
    frequent = counts.filter(F.octet_length("word") <= 64).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS - 2)
    vocabulary = Vocabulary([tuple(r) for r in frequent.collect()], n + ends, different + (ends > 0), ends)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    model, fitted = RecurrentModel(vocabulary.classes()), 0
    # Small partitions are put together: weights that have hardly moved would average to little.
    parts = texts.select(F.col("text").cast("binary").alias("text")).coalesce(max(1, (n + ends) // LEAST))
    for done in range(epochs):
        fitted = _fit_round(parts, shared, model, streams, rate * (1 - done / epochs))
    return LanguageModel(counts, vocabulary, model, fitted)


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability by word frequency alone) and ``score`` (log10 probability by the model).

    A text is its words, A-Z lower-cased, and one end.  Null and empty texts are the end alone.
    Rows are scored one by one, repeated ones alike; an empty table stays empty.  Words that
    tasks don't hold are looked up in the full counts by a join."""
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.model))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, row string, n_tokens bigint, n_known bigint, base_score double, score double, rest array<binary>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        words, recurrent = shared.value
        for batch in batches:
            for ids, texts in groups(batch, 32 << 20):
                tokens, rest = zip(*map(words.tokens, texts), strict=True)
                base = np.array([words.log_base[t].sum() for t in tokens])
                inside = [_modelled(t, words) for t in tokens]
                # a word outside the model: its share of all such words
                outside = np.array([words.log_base[t[m == OUTSIDE]].sum() - words.log_outside * (m == OUTSIDE).sum() for t, m in zip(tokens, inside, strict=True)])
                known = [len(t) - len(r) - (not words.ends) for t, r in zip(tokens, rest, strict=True)]
                name = uuid4().hex
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, batch.schema.field("doc_id").type), pa.array([f"{name}-{i}" for i in range(len(ids))]),
                    pa.array([len(t) for t in tokens], pa.int64()), pa.array(known, pa.int64()), pa.array(base),
                    pa.array(recurrent.score(inside) + outside), pa.array(rest, pa.list_(pa.binary())),
                ], ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rest"])

    scored = stage(id_and_bytes(docs, id_col, text_col).mapInArrow(score, schema), "scored-texts")
    log_p: Column = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / model.vocabulary.denominator)
    rare = (
        scored.select("row", F.explode(F.col("rest").cast("array<string>")).alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("row").agg(F.sum(log_p).alias("more"), F.count("n").alias("more_known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("doc_id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
