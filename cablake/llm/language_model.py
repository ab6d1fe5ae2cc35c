"""Log-likelihood of whole documents under a recurrent language model.

Words have no fixed vocabulary, so the output is factored by class: a gated
recurrent network predicts the class of the next token from all before it, and
a token's share of its class follows from its count.  The most frequent words
and the end of a text are classes of their own, other words are classed by the
size of their count, and all unknown words are one class.

Counts cover every training document.  They stay distributed: words are dealt
by hash to buckets, and each group of documents asks the buckets for the counts
of its own words.  A word that no training document has is unknown; its share of
that class is the probability of its spelling, letter by letter, so invented
words are rated by how much they look like real ones.  The network learns from every training document too, by
truncated backpropagation over stored runs of text, whose weights are averaged
after each pass.
Its state is carried from window to window, so a score covers the complete
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import FOLD, SPACE, Words, distinct, mix, slices, split_sliced, text_buffer
from cablake.runtime import materialize

# Text of a group of documents that is learned from and of one that is scored, and
# text whose words share a bucket.  A group takes as many steps as its longest
# document has words, so larger ones are scored with fewer steps.
GROUP_BYTES, SCORED_BYTES, BUCKET_BYTES = 4 << 20, 8 << 20, 16 << 20
TOP_WORDS, COUNT_CLASSES = 32, 40
UNKNOWN, END = TOP_WORDS + COUNT_CLASSES, TOP_WORDS + COUNT_CLASSES + 1
CLASSES = END + 1
UNITS, WINDOW = 24, 32
# Most runs of text that a task learns from side by side, and most texts that it scores so.
RUNS, TEXTS = 12, 512
LETTERS = np.where(SPACE, np.uint8(32), FOLD)
TOP = pa.struct([("hash", pa.int64()), ("count", pa.int64())])


def _group_words(text: pa.ChunkedArray) -> Words:
    return split_sliced(text.combine_chunks() if isinstance(text, pa.ChunkedArray) else text)


def _by_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where the words of each bucket begin, in ordered ``hashes``: a bucket is
    a range of hashes."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.concatenate([np.searchsorted(hashes, edges), [len(hashes)]])


def _ranks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every hash among the different ones in order, and how often
    each different one occurs."""
    # Hashes that carry their index in the lowest bits sort much faster than by argsort.
    # Only hashes that differ in no other bits can come out of order.
    bits = np.uint64(len(hashes).bit_length())
    order = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
    new = np.ones(len(hashes), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    ranks = np.empty(len(hashes), np.int64)
    ranks[order] = np.cumsum(new) - 1
    return ranks, np.diff(np.flatnonzero(new), append=len(hashes))


def _step(own: np.ndarray, before: np.ndarray, inner: np.ndarray, after: np.ndarray) -> None:
    """Write the states that follow ``before`` to ``after``.  ``own``, half the
    inputs of the gates and those of the new state, becomes the gates and what is
    new in the state; ``inner`` is the last state's part in that."""
    gates, n = own[..., :2 * UNITS, :], own[..., 2 * UNITS:, :]
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    np.multiply(gates[..., UNITS:, :], inner, out=after)
    n += after
    np.tanh(n, out=n)
    np.subtract(before, n, out=after)
    after *= gates[..., :UNITS, :]
    after += n


@dataclass
class Network:
    """A gated recurrent unit over token classes, with a softmax over the next
    class.  States and gates have a row per unit and a column per text.  Weights
    may be stacked, for networks that read at the same time."""

    x: np.ndarray  # inputs of the update gate, the reset gate and the new state, by class
    u: np.ndarray  # the same from the last state
    v: np.ndarray  # outputs by class
    b: np.ndarray

    def halved(self) -> tuple[np.ndarray, np.ndarray]:
        """``x`` and the transposed ``u`` as a step reads them: gates take half their inputs."""
        half = np.repeat(np.array([0.5, 1], self.u.dtype), [2 * UNITS, UNITS])
        return self.x * half, np.ascontiguousarray((self.u * half).mT)

    def score(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of the classes of each document, ``first[i]`` to
        ``first[i + 1]`` of ``classes``."""
        # Classes without weights are equally likely after every token.
        learned = self.v.any(axis=0)
        learned[END] = True
        place, fixed = np.cumsum(learned) - 1, float(np.exp(self.b[~learned]).sum())
        v, b, ones = np.ascontiguousarray(self.v[:, learned].T), self.b[learned][:, None], np.ones(learned.sum(), self.v.dtype)
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        size, start, total = size[order], first[:-1][order], np.zeros(len(order))
        x, u = self.halved()
        # Texts of like length are read together, as many as fit the processor's cache.
        for left in range(0, len(order), TEXTS):
            own_size, own_start = size[left:left + TEXTS], start[left:left + TEXTS]
            longest = int(own_size.max(initial=0))
            reading = np.searchsorted(-own_size, -np.arange(longest), "left").tolist()
            h, last = np.zeros((UNITS, len(own_size)), self.u.dtype), np.full(len(own_size), END)
            for begin in range(0, longest, WINDOW):
                live = reading[begin:begin + WINDOW]
                states, tokens = np.empty((UNITS, sum(live)), h.dtype), np.empty(sum(live), np.int64)
                done = 0
                for t, n in enumerate(live, begin):
                    h = h[:, :n]
                    own, before = np.ascontiguousarray(x.take(last[:n], axis=0).T), u @ h
                    own[:2 * UNITS] += before[:2 * UNITS]
                    after = np.empty_like(h)
                    _step(own, h, before[2 * UNITS:], after)
                    h, last = after, classes[own_start[:n] + t]
                    states[:, done:done + n], tokens[done:done + n] = h, last
                    done += n
                rows = np.concatenate([np.arange(n) for n in live])
                for i in range(0, len(rows), 4096):
                    part = slice(i, i + 4096)
                    out, own = v @ states[:, part], tokens[part]
                    out += b
                    chosen = np.where(learned[own], out[place[own], np.arange(len(own))], self.b[own])
                    # States lie between -1 and 1, so the exponentials stay finite.
                    total[left:left + TEXTS] += np.bincount(
                        rows[part], chosen - np.log(ones @ np.exp(out, out=out) + fixed), len(own_size))
        out = np.zeros(len(order))
        out[order] = total
        return out


class Room:
    """Arrays that every window writes anew, so that it need not ask the system for
    memory each time."""

    def __init__(self, kind: np.dtype):
        self.kind, self.kept = kind, {}

    def array(self, name: str, *shape: int) -> np.ndarray:
        size = int(np.prod(shape))
        if name not in self.kept or self.kept[name].size < size:
            self.kept[name] = np.empty(size, self.kind)
        return self.kept[name][:size].reshape(shape)


def _slopes(net: Network, seen: np.ndarray, wanted: np.ndarray, h: np.ndarray, end: int,
            room: Room | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """The states after a window of tokens, and how the loss of each stacked
    network changes with its weights.  Tokens are ordered by time, network and
    stream."""
    (steps, nets, streams), kinds, kind = seen.shape, net.b.shape[1], net.u.dtype
    room = room or Room(kind)
    which = np.arange(nets)[:, None]
    # After the end of a document the state begins anew.
    at, *ended = np.nonzero(seen == end)
    cuts = np.searchsorted(at, np.arange(steps + 1)).tolist()
    ended = [(ended[0][a:b], slice(None), ended[1][a:b]) for a, b in zip(cuts, cuts[1:])]
    x, u = net.halved()
    inputs, table, to_gates, to_new = seen + which * kinds, x.reshape(-1, 3 * UNITS), u[:, :2 * UNITS], u[:, 2 * UNITS:]
    states, owns = room.array("states", steps + 1, nets, UNITS + 1, streams), room.array("owns", steps, nets, 3 * UNITS, streams)
    inners, before = room.array("inners", steps, nets, UNITS, streams), room.array("before", nets, UNITS, streams)
    pair, rows = room.array("pair", nets, 2 * UNITS, streams), room.array("rows", nets, streams, 3 * UNITS)
    # A last row of ones carries the constants of the outputs.
    states[0, :, :UNITS], states[:, :, UNITS] = h, 1
    for t in range(steps):
        own, inner = owns[t], inners[t]
        before[:] = states[t, :, :UNITS]
        before[ended[t]] = 0
        own[:] = table.take(inputs[t], axis=0, out=rows, mode="clip").mT
        own[:, :2 * UNITS] += np.matmul(to_gates, before, out=pair)
        _step(own, before, np.matmul(to_new, before, out=inner), states[t + 1, :, :UNITS])
    h = states[steps, :, :UNITS].copy()

    outputs = np.ascontiguousarray(np.concatenate([net.v, net.b[:, None]], axis=1).mT)
    from_gates, from_new = net.u[..., :2 * UNITS].copy(), net.u[..., 2 * UNITS:].copy()
    dx, du, dv = (np.zeros((nets, *shape), kind) for shape in ((3 * UNITS, kinds), (3 * UNITS, UNITS), (kinds, UNITS + 1)))
    classes, chosen, carried = np.eye(kinds, dtype=kind), (wanted + which * kinds) * streams + np.arange(streams), np.zeros_like(h)
    of_classes, share = np.ones(kinds, kind), kind.type(1 / (steps * streams))
    wrong, hot, down = room.array("wrong", nets, kinds, streams), room.array("hot", nets, streams, kinds), room.array("down", nets, UNITS, streams)
    for t in range(steps - 1, -1, -1):
        own, inner, after = owns[t], inners[t], states[t + 1]
        np.matmul(outputs, after, out=wrong)
        np.exp(wrong, out=wrong)
        wrong *= (share / (of_classes @ wrong))[:, None]
        wrong.reshape(-1)[chosen[t]] -= share
        dv += wrong @ after.mT
        np.matmul(net.v, wrong, out=down)
        down += carried

        gates, n, to_update = own[:, :2 * UNITS], own[:, 2 * UNITS:], after[:, :UNITS]
        before[:] = states[t, :, :UNITS]
        before[ended[t]] = 0
        np.multiply(down, gates[:, :UNITS], out=carried)
        np.subtract(before, n, out=to_update)
        to_update *= down
        down -= carried
        n *= n
        np.subtract(1, n, out=n)
        n *= down
        np.multiply(n, gates[:, UNITS:], out=down)
        inner *= n
        gates *= np.subtract(1, gates, out=pair)
        gates[:, :UNITS] *= to_update
        gates[:, UNITS:] *= inner
        carried += from_gates @ gates
        carried += from_new @ down
        carried[ended[t]] = 0
        du[:, :2 * UNITS] += gates @ before.mT
        du[:, 2 * UNITS:] += down @ before.mT
        dx += own @ classes.take(seen[t], axis=0, out=hot, mode="clip")
    return h, [np.ascontiguousarray(w) for w in (dx.mT, du.mT, dv[..., :UNITS].mT, dv[..., UNITS])]


def read_runs(weights: list[np.ndarray], runs: list[np.ndarray], begun: float, done: float,
              streams: int = 128, end: int = END) -> list[list[np.ndarray]]:
    """What each of several runs of classes teaches a network with ``weights``,
    by backpropagation through windows of ``WINDOW`` tokens.  ``end`` closes every
    document of a run.  ``begun`` and ``done`` are the shares of the whole
    training before and after the runs; steps become smaller with them.

    Runs do not influence one another.  They are read side by side because work on
    a few large arrays takes less time than on many small ones."""
    order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
    # A run is cut into streams of equal length; its first tokens fill up the last one.
    length = np.array([-(-len(runs[i]) // streams) for i in order])
    rows = [np.concatenate([np.full((1, streams), end), np.resize(runs[i], (streams, n)).T]) for i, n in zip(order, length)]
    weights = [np.repeat(w[None], len(runs), axis=0) for w in weights]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    h, room = np.zeros((len(runs), UNITS, streams), np.float32), Room(np.dtype(np.float32))
    for count, begin in enumerate(range(0, int(length.max(initial=0)), WINDOW), 1):
        # Runs that fill the window are read together, those that end in it alone.
        whole, live = int((length >= begin + WINDOW).sum()), int((length > begin).sum())
        for own in [slice(0, whole)] * (whole > 0) + [slice(i, i + 1) for i in range(whole, live)]:
            stop = min(begin + WINDOW, int(length[own][0]))
            tokens = np.stack([r[begin:stop + 1] for r in rows[own]], axis=1, dtype=np.int64)
            h[own], slopes = _slopes(Network(*(w[own] for w in weights)), tokens[:-1], tokens[1:], h[own], end, room)
            rate = (0.01 * (1 - 0.9 * (begun + (done - begun) * stop / length[own]))).astype(np.float32)
            for w, g, m, s in zip(weights, slopes, mean, square):
                g, w, m, s = np.clip(g, -0.1, 0.1), w[own], m[own], s[own]
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate.reshape(-1, *[1] * (w.ndim - 1)) * (m / (1 - 0.9**count)) / (np.sqrt(s / (1 - 0.99**count)) + 1e-7)
    return [[w[order.index(i)] for w in weights] for i in range(len(runs))]


def new_weights(shares: np.ndarray, seed: int = 3) -> list[np.ndarray]:
    """Weights to begin with, from the number of tokens of each class."""
    rng, shares = np.random.default_rng(seed), shares + 0.5
    weights = [rng.normal(0, 0.1, (CLASSES, 3 * UNITS)), rng.normal(0, UNITS**-0.5, (UNITS, 3 * UNITS)),
               np.zeros((UNITS, CLASSES)), np.log(shares / shares.sum())]
    return [w.astype(np.float32) for w in weights]


def train_network(classes: np.ndarray, streams: int = 128, epochs: int = 3, seed: int = 3) -> Network:
    """Fit a network to one long run of classes, in which ``END`` closes every
    document."""
    weights = new_weights(np.bincount(classes, minlength=CLASSES), seed)
    for epoch in range(epochs):
        weights, = read_runs(weights, [classes], epoch / epochs, (epoch + 1) / epochs, streams)
    return Network(*weights)


def train_on_all(runs: DataFrame, epochs: int = 3) -> Network:
    """Fit a network to all ``runs(classes, totals)``: in each pass every run is
    read from the same weights, and the mean of what the runs taught, by their
    numbers of tokens, begins the next pass.  How runs are dealt to tasks makes no
    difference."""
    shares = np.zeros(CLASSES)
    for row in runs.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
        shares[row["pos"]] = row["total"]
    x, u, v, b = new_weights(shares)
    # A class that no run has keeps its first weights: there is nothing to learn about it.
    found = np.union1d(np.flatnonzero(shares), END)
    weights = [x[found], u, v[:, found], b[found]]
    place = np.zeros(CLASSES, np.uint8)
    place[found] = np.arange(len(found))

    def read_all(weights: list[np.ndarray], epoch: int):
        def work(batches):
            for batch in batches:
                # In sets of like size: a few runs left over would take longer each.
                for own in np.array_split(np.arange(len(batch)), -(-len(batch) // RUNS) or 1):
                    read = [place[np.frombuffer(batch.column(0)[int(i)].as_buffer(), np.uint8)] for i in own]
                    for classes, taught in zip(read, read_runs(weights, read, epoch / epochs, (epoch + 1) / epochs, end=int(place[END]))):
                        learned = np.concatenate([w.ravel() for w in taught]).astype(np.float64) * len(classes)
                        yield pa.RecordBatch.from_arrays([pa.array([learned.tolist()]), pa.array([len(classes)])], ["weights", "tokens"])
        return work

    cuts = np.cumsum([w.size for w in weights])[:-1]
    for epoch in range(epochs):
        learned = runs.select("classes").mapInArrow(read_all(weights, epoch), "weights array<double>, tokens long")
        # One row per weight reaches the driver, however many runs there are.
        mean = learned.select("tokens", F.posexplode("weights")).groupBy("pos").agg(
            (F.sum("col") / F.sum("tokens")).alias("mean")).where("mean IS NOT NULL").toPandas().sort_values("pos")["mean"].to_numpy()
        if len(mean):
            weights = [part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(mean, cuts), weights)]
    x[found], u, v[:, found], b[found] = weights
    return Network(x, u, v, b)


@dataclass
class Counts:
    """Totals of the training documents, and how a count makes a class."""

    tokens: int
    kinds: int
    documents: int
    top: np.ndarray  # hashes of the most frequent words, ordered
    mass: np.ndarray  # total of count + 0.5 by class

    def classes(self, hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Classes of words by their hashes and counts."""
        out = np.where(count > 0, TOP_WORDS + np.minimum(np.log2(np.maximum(count, 1)).astype(np.int64), COUNT_CLASSES - 1), UNKNOWN)
        if len(self.top):
            at = np.minimum(np.searchsorted(self.top, hashes), len(self.top) - 1)
            out = np.where((self.top[at] == hashes) & (count > 0), at, out)
        return out

    def base(self, count: np.ndarray) -> np.ndarray:
        """Base-10 logarithms of each token's smoothed share of all tokens."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.kinds + 1)))


def count_words(documents: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, hashes, counts, words, mass)``: the counts of all words of
    ``documents``, one row per bucket of hashes, with its most frequent words
    and its totals by class of count."""

    def partial(batches):
        for batch in batches:
            words = _group_words(batch.column(0))
            hashes, counts = np.unique(words.hash, return_counts=True)
            cuts = _by_bucket(hashes, buckets)
            own = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(own), *(pa.array([x[cuts[i]:cuts[i + 1]].tobytes() for i in own], pa.binary())
                                  for x in (hashes, counts.astype(np.int64)))], ["bucket", "hashes", "counts"])

    def total(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts")])
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
        hashes, counts = hashes[order][first], np.add.reduceat(counts[order], first)
        top = np.lexsort((hashes, -counts))[:TOP_WORDS]
        return pa.table({
            "bucket": table.column("bucket")[:1], "hashes": pa.array([hashes.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
            "tokens": [int(counts.sum())], "kinds": [len(counts)],
            "top": pa.array([[{"hash": int(h), "count": int(c)} for h, c in zip(hashes[top].view(np.int64), counts[top])]], pa.list_(TOP)),
            "mass": [np.bincount(np.log2(counts).astype(int), counts + 0.5, COUNT_CLASSES).tolist()]})

    return documents.select("text").mapInArrow(partial, "bucket long, hashes binary, counts binary").groupBy("bucket").applyInArrow(
        total, "bucket long, hashes binary, counts binary, tokens long, kinds long, top array<struct<hash: long, count: long>>, mass array<double>")


def _letters(text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The bytes of a column of texts, slice by slice: first and last row, the
    bytes with A-Z as a-z and white space as a space, and 256 times each byte plus
    the next one."""
    buffer, offsets = text_buffer(text)
    for a, b in slices(offsets):
        letters = LETTERS[buffer[offsets[a]:offsets[b]]]
        yield a, b, letters, letters[:-1].astype(np.uint16) << 8 | letters[1:]


def learn_spelling(documents: DataFrame) -> np.ndarray:
    """Base-10 logarithms of the probability of each byte after each other one in
    the words of ``documents``; a space begins and ends a word."""

    def count(batches):
        pairs = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, _, _, follow in _letters(batch.column(0)):
                pairs += np.bincount(follow, minlength=1 << 16)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "count"])

    # At most 65,536 rows.
    found = documents.select("text").mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    pairs = np.zeros(1 << 16)
    pairs[found.column("pair").to_numpy()] = found.column("count").to_numpy()
    pairs = pairs.reshape(256, 256) + 0.5
    # Several spaces in a row are no word.
    pairs[32, 32] = 0
    return np.log10(np.maximum(pairs, 1e-9) / pairs.sum(1, keepdims=True))


def spell(text: pa.Array, words: Words, spelling: np.ndarray) -> np.ndarray:
    """Base-10 logarithm of the probability of every word's spelling."""
    out = [np.zeros(0)]
    for a, b, letters, follow in _letters(text):
        start, end = (x[words.first[a]:words.first[b]] for x in (words.start, words.end))
        steps = np.cumsum(np.concatenate([[0], spelling.reshape(-1)[follow]]))
        out.append(spelling[32, letters[start]] + steps[end - 1] - steps[start] + spelling[letters[end - 1], 32])
    return np.concatenate(out)


def _totals(vocabulary: DataFrame, documents: int) -> Counts:
    sums = vocabulary.agg(F.sum("tokens"), F.sum("kinds")).first()
    top = vocabulary.select(F.inline("top")).orderBy(F.desc("count"), "hash").limit(TOP_WORDS).collect()
    by_count = vocabulary.select(F.posexplode("mass")).groupBy("pos").agg(F.sum("col").alias("mass")).collect()
    mass = np.full(CLASSES, 1.0)
    for row in by_count:
        mass[TOP_WORDS + row["pos"]] = row["mass"]
    for row in top:
        mass[TOP_WORDS + int(np.log2(row["count"]))] -= row["count"] + 0.5
    hashes = np.sort(np.array([r["hash"] for r in top], np.int64).view(np.uint64))
    return Counts((sums[0] or 0) + documents, (sums[1] or 0) + (documents > 0), documents, hashes, mass)


def _with_counts(documents: DataFrame, vocabulary: DataFrame, buckets: int, work, schema: str) -> DataFrame:
    """Apply ``work(table, words, counts)`` to each ``group`` of
    ``documents``, with the count of every word in training documents."""

    def ask(table: pa.Table) -> pa.Table:
        hashes = distinct(_group_words(table.column("text")).hash)
        cuts = _by_bucket(hashes, buckets)
        own = np.flatnonzero(np.diff(cuts))
        return pa.table({"bucket": pa.array(own), "group": pa.array(np.full(len(own), table.column("group")[0].as_py(), np.int64)),
                         "asked": pa.array([hashes[cuts[i]:cuts[i + 1]].tobytes() for i in own], pa.binary())})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if known.num_rows:
            hashes, counts = (np.frombuffer(known.column(c)[0].as_buffer(), k) for c, k in (("hashes", np.uint64), ("counts", np.int64)))
        hashes, counts = np.append(hashes, np.uint64(0)), np.append(counts, 0)
        out = []
        for own in asked.column("asked"):
            own = np.frombuffer(own.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(hashes[:-1], own), len(hashes) - 1)
            out.append(np.where(hashes[at] == own, counts[at], 0).tobytes())
        return pa.table({"group": asked.column("group"), "bucket": asked.column("bucket"), "counts": pa.array(out, pa.binary())})

    def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _group_words(table.column("text"))
        order = np.argsort(answers.column("bucket").to_numpy()) if answers.num_rows else []
        counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(answers.column("counts")[int(i)].as_buffer(), np.int64) for i in order)])
        return work(table, words, counts[_ranks(words.hash)[0]])

    asked = documents.groupBy("group").applyInArrow(ask, "bucket long, group long, asked binary")
    answers = asked.groupBy("bucket").cogroup(vocabulary.select("bucket", "hashes", "counts").groupBy("bucket")).applyInArrow(
        answer, "group long, bucket long, counts binary")
    return documents.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(apply, schema)


def _token_places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of words and of ends when every document gets an end token, and
    where each document begins."""
    first = words.first + np.arange(len(words.first))
    return np.arange(len(words.doc)) + words.doc, first[1:] - 1, first


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of
    every row of ``documents``, learned from the texts of ``training``.

    Tokens are the words and one end per text; A-Z count as a-z.  ``n_known``
    of them occur in the ``train_tokens`` training tokens.  ``score`` is the
    base-10 logarithm of the model's probability of the whole text, unknown words
    by their spelling, and
    ``base_score`` the same when every token is drawn by its smoothed count.
    Counts and the network's weights are learned from all training documents.

    A NULL or empty text has the end as its only token.  A NULL ``doc_id``
    stays NULL, repeated rows are scored each, and extra columns are ignored.
    Without training documents every word is unknown.
    """
    size, learned = (d.agg(F.sum(F.octet_length("text"))).first()[0] or 0 for d in (documents, training))
    buckets = max(size, learned) // BUCKET_BYTES + 1
    vocabulary = materialize(count_words(training, buckets), "word-counts")
    counts = _totals(vocabulary, training.count())

    def grouped(rows: DataFrame, groups: int) -> DataFrame:
        return rows.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"))

    def run_of_classes(table: pa.Table, words: Words, count: np.ndarray) -> pa.Table:
        # A training text counts itself; without its own words it looks like a new one.
        own, repeats = _ranks(mix(words.hash ^ mix(words.doc.astype(np.uint64) + np.uint64(1))))
        at, ends, first = _token_places(words)
        classes = np.full(first[-1], END, np.uint8)
        classes[at] = counts.classes(words.hash, np.maximum(count - repeats[own], 0))
        # In an order that does not depend on how rows arrive.
        texts = sorted((i is None, i or 0, classes[a:b].tobytes()) for i, a, b in zip(table.column("doc_id").to_pylist(), first[:-1], first[1:]))
        return pa.table({"classes": pa.array([b"".join(t[2] for t in texts)], pa.binary()),
                         "totals": pa.array([np.bincount(classes, minlength=CLASSES)], pa.list_(pa.int64()))})

    network = train_on_all(materialize(_with_counts(
        grouped(training, learned // GROUP_BYTES + 1), vocabulary, buckets, run_of_classes, "classes binary, totals array<long>"), "classes"))

    spelling = learn_spelling(training)

    def score(table: pa.Table, words: Words, count: np.ndarray) -> pa.Table:
        at, ends, first = _token_places(words)
        every, classes = np.full(first[-1], counts.documents, np.int64), np.full(first[-1], END)
        every[at], classes[at] = count, counts.classes(words.hash, count)
        share = np.where((classes == END) | (classes < TOP_WORDS), 0, np.log10((every + 0.5) / counts.mass[classes]))
        spelled = spell(table.column("text").combine_chunks(), words, spelling)
        share[at] = np.where(classes[at] == UNKNOWN, spelled, share[at])
        add = lambda values: np.add.reduceat(values, first[:-1])  # every document has a token
        return pa.table({
            "doc_id": table.column("doc_id"), "n_tokens": np.diff(first), "n_known": add((every > 0).astype(np.int64)),
            "train_tokens": np.full(len(first) - 1, counts.tokens), "base_score": add(counts.base(every)),
            "score": network.score(classes, first) / np.log(10) + add(share)})

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_counts(grouped(documents, size // SCORED_BYTES + 1), vocabulary, buckets, score, schema)
