"""Language-model scores of texts, beside a word-frequency baseline.

A causal self-attention model over subword ids predicts the class of the next
id; the id within its class follows its frequency in the training texts.  The
model is trained on all training texts, in shares side by side.  To score a text, overlapping
context windows slide over its ids, and each window scores only the ids that no
earlier window has, so every id is scored once and with context.  How a word
goes on after its first id is known from the counts of all training words,
which are mixed with the attention model's expectation.

Counts cover all training texts.  Those of the most frequent words and
continuations are looked up in tables of bounded size; the others are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import SLICE_BYTES, in_fold, map_batches, prepare
from markloom.llm.packing import default_tokenizer
from markloom.llm.subwords import WordSubwords, coder_of, spread
from markloom.llm.word_tree import NODES, WordTree, collect_tree, count_nodes, counts_add, most_frequent
from markloom.session import read_table

WIDTH = 16
WINDOW = 24
STRIDE = 16
CLASSES = 48
# Windows in a training step, and steps at least.
BATCH = 256
# Scores and logits are held to this, so that their exponentials fit 32-bit floats.
TOP = np.float32(60)
STEPS = 500
# Windows in a share of the training texts, until there are so many shares that these grow; rows of weights that are averaged together.
SHARE = STEPS * BATCH
SHARES = 1000
PART = 4096
# Bound of the lookup table of words.
FREQUENT = 500_000


def _windows(ids: np.ndarray, bounds: np.ndarray, start: int, end: int):
    """Context ids (-1: none), targets (-1: none) and text number of each window.

    Text i becomes start, ids..., and is asked for ids..., end.  Window w of a
    text scores places w * STRIDE onwards, the earlier WINDOW - STRIDE places
    are context only.
    """
    sizes = np.diff(bounds) + 1
    per_text = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), per_text)
    first = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    place = first[:, None] * STRIDE + np.arange(STRIDE - WINDOW, STRIDE)
    inside = (place >= 0) & (place < sizes[text][:, None])
    flat = np.concatenate([ids.astype(np.int64), [start]])
    origin = bounds[:-1][text][:, None]
    context = np.where(place == 0, start, flat[np.clip(origin + place - 1, 0, len(ids))])
    scored = place[:, WINDOW - STRIDE:]
    last = scored == (sizes[text] - 1)[:, None]
    targets = np.where(last, end, flat[np.clip(origin + scored, 0, len(ids))])
    return np.where(inside, context, -1), np.where(inside[:, WINDOW - STRIDE:], targets, -1), text


def _causal() -> np.ndarray:
    """Whether each scored place may look at each place of the window."""
    return np.arange(WINDOW)[None, :] <= np.arange(WINDOW - STRIDE, WINDOW)[:, None]


@dataclass
class AttentionModel:
    """Weights, each id's class, and its natural-log probability within the class.

    ``opening`` holds for a word's first id and the text's end, ``inner`` for a word's other ids.
    """

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    opening: np.ndarray
    inner: np.ndarray

    def __post_init__(self):
        w, scale = self.weights, np.float32(1 / math.sqrt(WIDTH))
        asks = lambda x: np.hstack([x @ w["query"] * scale, x])
        # Per id, and per place of the window: key, value and a one that sums the attention; query and the vector itself.
        self._offers = np.hstack([w["embed"] @ w["key"], w["embed"] @ w["value"], np.ones((len(w["embed"]), 1), dtype="f4")])
        self._offer_places = np.hstack([w["place"] @ w["key"], w["place"] @ w["value"], np.zeros((WINDOW, 1), dtype="f4")])
        self._asks, self._ask_places = asks(w["embed"]), asks(w["place"][WINDOW - STRIDE:])

    def class_logs(self, ids: np.ndarray, bounds: np.ndarray, start: int, end: int, batch: int = 128) -> np.ndarray:
        """Natural-log probability of the class of each text's ids and of its end, which follows them."""
        context, targets, _ = _windows(ids, bounds, start, end)
        found = []
        w, causal, ones = self.weights, _causal(), np.ones((CLASSES, 1), dtype="f4")
        for at in range(0, len(context), batch):
            c, t = context[at:at + batch], targets[at:at + batch].ravel()
            offers = self._offers[c]
            offers += self._offer_places
            asks = self._asks[c[:, WINDOW - STRIDE:]]
            asks += self._ask_places
            a = asks[..., :WIDTH] @ offers[..., :WIDTH].transpose(0, 2, 1)
            np.exp(np.minimum(a, TOP, out=a), out=a)
            a *= causal & (c >= 0)[:, None, :]
            met = a @ offers[..., WIDTH:]
            h = asks[..., WIDTH:] + met[..., :WIDTH] / np.maximum(met[..., WIDTH:], np.float32(1e-30))
            # One small product a window: larger ones would start threads that compete with other tasks.
            logits = h @ w["out"]
            logits += w["bias"]
            np.clip(logits, -TOP, TOP, out=logits)
            of = logits.reshape(-1, CLASSES)[np.arange(len(t)), self.classes[t]]
            np.exp(logits, out=logits)
            found.append((of - np.log((logits @ ones).ravel()))[t >= 0])
        return np.concatenate([np.zeros(0), *found])


def named_weights(rows: np.ndarray) -> dict[str, np.ndarray]:
    """The weights that lie one below the other in ``rows`` of WIDTH numbers, as views; the ids' vectors come first."""
    shapes = {"place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
    at = len(rows) - sum(math.prod(s) for s in shapes.values()) // WIDTH
    named = {"embed": rows[:at]}
    for name, shape in shapes.items():
        size = math.prod(shape) // WIDTH
        named[name] = rows[at:at + size].reshape(shape)
        at += size
    return named


def initial_weights(ids: int, seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((ids + WINDOW + 3 * WIDTH + CLASSES + CLASSES // WIDTH, WIDTH)).astype("f4")
    for name, w in named_weights(rows).items():
        w *= {"embed": 0.1, "place": 0.02, "bias": 0}.get(name, 0.25)
    return rows


def gradients(w: dict[str, np.ndarray], c: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The context ids of some windows, and the gradients of the cross entropy; that of ``embed`` has a row for each such id."""
    d, n, inside, tail = WIDTH, len(c), c >= 0, slice(WINDOW - STRIDE, WINDOW)
    scale, ones = np.float32(1 / math.sqrt(d)), np.ones((max(WINDOW, CLASSES), 1), dtype="f4")
    x = w["embed"][c] + w["place"]
    x[~inside] = 0
    flat, asks = x.reshape(-1, d), x[:, tail].reshape(-1, d)
    q = (asks @ (w["query"] * scale)).reshape(n, STRIDE, d)
    k, v = (flat @ w["key"]).reshape(x.shape), (flat @ w["value"]).reshape(x.shape)
    a = q @ k.transpose(0, 2, 1)
    np.exp(np.minimum(a, TOP, out=a), out=a)
    a *= _causal()
    a *= inside[:, None, :]
    a /= np.maximum(a @ ones[:WINDOW], np.float32(1e-30))
    met = (a @ v).reshape(-1, d)
    h = asks + met
    p = h @ w["out"] + w["bias"]
    np.exp(np.clip(p, -TOP, TOP, out=p), out=p)
    t = t.ravel()
    asked = np.flatnonzero(t >= 0)
    p *= (t >= 0)[:, None] / (p @ ones[:CLASSES] * np.float32(len(asked)))
    # Backwards from the cross entropy.
    p[asked, t[asked]] -= np.float32(1 / len(asked))
    g = {"out": h.T @ p, "bias": p.sum(0)}
    dh = p @ w["out"].T
    dmet = dh.reshape(n, STRIDE, d)
    ds = dmet @ v.transpose(0, 2, 1)
    ds -= ((dh * met) @ ones[:d]).reshape(n, STRIDE, 1)
    ds *= a
    dq, dk, dv = (ds @ k).reshape(-1, d), (ds.transpose(0, 2, 1) @ q).reshape(-1, d), (a.transpose(0, 2, 1) @ dmet).reshape(-1, d)
    g |= {"query": asks.T @ dq * scale, "key": flat.T @ dk, "value": flat.T @ dv}
    dx = (dk @ w["key"].T + dv @ w["value"].T).reshape(x.shape)
    dx[:, tail] += (dh + dq @ (w["query"].T * scale)).reshape(n, STRIDE, d)
    dx[~inside] = 0
    g["place"] = dx.sum(0)
    order = np.argsort(c, axis=None, kind="stable")
    ids = c.ravel()[order]
    first = np.flatnonzero(np.diff(ids, prepend=-2))
    rows = np.add.reduceat(dx.reshape(-1, d)[order], first, axis=0)
    real = ids[first] >= 0
    return ids[first][real], g | {"embed": rows[real]}


class Training:
    """Adam over windows of texts, from weights that are changed in place; ``expected`` steps bring the rate down."""

    def __init__(self, rows: np.ndarray, expected: float):
        self.rows, self.weights, self.expected = rows, named_weights(rows), expected
        self._moments = [named_weights(np.zeros_like(rows)) for _ in range(2)]
        self._steps, self._rng = 0, np.random.default_rng(1)
        # How often each row was used: ids by occurrence, the others in every window.
        self.used = np.zeros(len(rows))

    def learn(self, context: np.ndarray, targets: np.ndarray, passes: int = 1) -> None:
        """Use every window ``passes`` times; ``targets`` are classes (-1: not asked)."""
        ids = len(self.weights["embed"])
        self.used[:ids] += np.bincount(context[context >= 0], minlength=ids)
        self.used[ids:] += len(context)
        for _ in range(passes):
            order = self._rng.permutation(len(context))
            for at in range(0, len(order), BATCH):
                self._step(context[order[at:at + BATCH]], targets[order[at:at + BATCH]])

    def _step(self, context: np.ndarray, targets: np.ndarray) -> None:
        used, found = gradients(self.weights, context, targets)
        self._steps += 1
        step = self._steps
        rate = 0.01 * min(1, step / 20) * max(0.02, 1 - step / (self.expected + 1))
        for name, grad in found.items():  # ids that the batch lacks keep their moments
            where = used if name == "embed" else slice(None)
            first, second = (m[name] for m in self._moments)
            first[where] = m = np.float32(0.9) * first[where] + np.float32(0.1) * grad
            second[where] = s = np.float32(0.99) * second[where] + np.float32(0.01) * grad**2
            self.weights[name][where] -= np.float32(rate / (1 - 0.9**step)) * m / (np.sqrt(s / np.float32(1 - 0.99**step)) + np.float32(1e-8))


def _train_shares(texts: DataFrame, tokenizer: str, classes: np.ndarray, rows: np.ndarray, steps: float, passes: int) -> np.ndarray:
    """Train on each partition of ``texts`` from the weights ``rows``; returns the average of what the partitions learned.

    An id's vector is averaged by how often each partition met the id.
    """
    shared = texts.sparkSession.sparkContext.broadcast((classes, rows))

    def train(batches):
        (classes, rows), coder = shared.value, coder_of(tokenizer)
        training = Training(rows.copy(), steps * passes)
        for batch in batches:
            size = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.nbytes)))
            for at in range(0, batch.num_rows, size):
                ids, bounds = coder.encode(batch.column("text").slice(at, size))
                context, targets, _ = _windows(ids, bounds, coder.size - 2, coder.size - 1)
                training.learn(context, np.where(targets >= 0, classes[targets], -1), passes)
        if training.used.any():
            for part, at in enumerate(range(0, len(rows), PART)):
                used = training.used[at:at + PART]
                learned = training.rows[at:at + PART] * used[:, None]
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "learned": [learned.tobytes()], "used": [used.tobytes()]})

    def add(batches):
        sums = {}
        for batch in batches:
            for r in batch.to_pylist():
                of = [np.frombuffer(r[c]) for c in ("learned", "used")]
                sums[r["part"]] = [a + b for a, b in zip(sums[r["part"]], of)] if r["part"] in sums else of
        for part, (learned, used) in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "learned": [learned.tobytes()], "used": [used.tobytes()]})

    columns = "part int, learned binary, used binary"
    # One row for each PART of the weights.
    learned = texts.mapInArrow(train, columns).repartition(-(-len(rows) // PART), "part").mapInArrow(add, columns).collect()
    rows = rows.copy()
    for r in learned:
        used, at = np.frombuffer(r["used"]), r["part"] * PART
        mean = np.frombuffer(r["learned"]).reshape(-1, WIDTH) / np.maximum(used, 1)[:, None]
        rows[at:at + PART] = np.where(used[:, None] > 0, mean, rows[at:at + PART])
    return rows


def train_attention(docs: DataFrame, tokenizer: str, classes: np.ndarray, windows: int, share: int = SHARE) -> dict[str, np.ndarray]:
    """Train on all texts, each in one of several shares of about ``share`` of their ``windows``.

    The first share gives the others a common start, from which they learn side
    by side; their weights are averaged.  Few texts are gone through repeatedly.
    Shares go by the hash of a text, so they do not depend on how rows are stored.
    """
    shares = min(SHARES, -(-windows // share) or 1)
    steps = windows / shares / BATCH
    key = F.xxhash64("doc_id", "text")
    texts = docs.select("text", key.alias("key"))
    start = F.pmod("key", F.lit(shares)) == 0
    train = lambda part, rows, passes: _train_shares(part.sortWithinPartitions("key").select("text"), tokenizer, classes, rows, steps, passes)
    rows = train(texts.filter(start).repartition(1), initial_weights(len(classes)), math.ceil(STEPS / max(1, steps)))
    if shares > 1:
        rows = train(texts.filter(~start).repartition(shares - 1, "key"), rows, 1)
    return named_weights(rows)


def count_before(docs: DataFrame, tokenizer: str, frequent: np.ndarray, size: int) -> np.ndarray:
    """How often each id comes after each of at most 255 ``frequent`` ids (one column each) and after others (the last)."""
    column = np.full(size, 255)
    column[frequent] = np.arange(len(frequent))

    def start():
        coder = coder_of(tokenizer)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, bounds = coder.encode(batch.column("text"))
            pairs = ids[1:].astype(np.int64) * 256 + column[ids[:-1]]
            within = np.ones(len(ids) + 1, dtype=bool)
            within[bounds] = False
            pairs, n = np.unique(pairs[within[1:-1]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(n)], ["pair", "n"])

        return step

    counted = map_batches(docs.select("text"), start, "pair int, n long").groupBy("pair").agg(F.sum("n").cast("float").alias("n")).toArrow()
    before = np.zeros(size * 256, dtype="f4")
    before[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return before.reshape(size, 256)


def group_ids(before: np.ndarray, seed: int = 2) -> np.ndarray:
    """A class for each id, by k-means over the counts of what comes ``before`` it."""
    rng = np.random.default_rng(seed)
    classes = np.arange(len(before)) % CLASSES
    seen = np.flatnonzero(before.any(1))
    if not len(seen):
        return classes
    x = before[seen]
    weight = x.sum(1)
    x = np.sqrt(x / weight[:, None])
    centres = x[np.argsort(-weight, kind="stable")[:CLASSES]]
    for _ in range(12):
        own = (x @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
        sums = np.zeros((len(centres), 256), dtype="f4")
        np.add.at(sums, own, x * weight[:, None])
        total = np.bincount(own, weight, len(centres))[:, None]
        centres = np.where(total > 0, sums / np.maximum(total, 1), x[rng.integers(0, len(x), len(centres))]).astype("f4")
    classes[seen] = own
    return classes


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, A-Z in lower case; runs of white space may leave empty strings."""
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))


def _hash(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass"), 42) for w in words], dtype=np.uint64).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """(hash, word, n): occurrences of each word over all texts, with its 64-bit hash."""

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = pc.value_counts(_words(batch.column("text")).flatten())
            return pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["word", "n"])

        return step

    counted = map_batches(docs.select(F.col("text").cast("string").alias("text")), start, "word string, n long")
    totals = counted.filter("word != ''").groupBy("word").agg(F.sum("n").alias("n"))
    return totals.select(F.xxhash64("word").alias("hash"), "word", "n")


@dataclass
class TextModel:
    """The attention model and the counted continuations of words."""

    attention: AttentionModel
    tree: WordTree

    def log10(self, coder: WordSubwords, words: pa.DictionaryArray, first: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """log10 probability of each text, and its ids whose counts the table lacks, as (node, spelled, stop).

        Text i has the words from ``first[i]`` to ``first[i + 1]``.
        """
        pool, sizes = coder.encode_distinct(words.dictionary)
        places, bounds = spread(words, first, sizes)
        ids, end = pool[places], coder.size - 1
        model = self.attention
        logs = model.class_logs(ids, bounds, coder.size - 2, end)
        ends = bounds[1:] + np.arange(len(bounds) - 1)
        of = np.delete(logs, ends)
        tree = self.tree.expect(pool, sizes)
        opening = tree["first"][places]
        spelled = np.where(opening, np.inf, tree["spelled"][places] * np.exp(of + model.inner[ids]))
        each = np.where(opening, of + model.opening[ids], np.log(tree["passing"][places] + spelled)) + tree["fixed"][places]
        sums = np.concatenate([[0.0], np.cumsum(each)])[bounds]
        rest = np.zeros(len(ids), bool) if self.tree.complete else ~tree["known"][places]
        columns = [tree["node"][places[rest]], spelled[rest], tree["stop"][places[rest]]]
        open_nodes = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(rest)])[bounds].astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(c) for c in columns], ["node", "spelled", "stop"]),
        )
        return (np.diff(sums) + logs[ends] + model.opening[end]) / math.log(10), open_nodes


def _within(counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural-log probability of each id within its class."""
    smooth = counts + 0.1
    return np.log(smooth / np.bincount(classes, smooth, CLASSES)[classes])


def fit_model(docs: DataFrame, nodes: DataFrame, n_docs: int, tokenizer: str, table_nodes: int = NODES, share: int = SHARE) -> TextModel:
    """Learn from all ``n_docs`` texts and the counted ``nodes`` of their words; ``share`` is for ``train_attention``."""
    size = coder_of(tokenizer).size
    end = size - 1
    opens = F.when(F.col("parent") == 0, F.col("n")).otherwise(0)
    # One row for each id of the vocabulary at most.
    by_id = nodes.groupBy("id").agg(F.sum("n").alias("n"), F.sum(opens).alias("opens"), F.sum("ends").alias("ends")).toArrow()
    total, opening, ending = (np.bincount(by_id["id"].to_numpy(), by_id[c].to_numpy(), size) for c in ("n", "opens", "ends"))
    inner = total - opening
    opening[end] = n_docs
    tree = collect_tree(nodes, (ending + 0.5) / (total + 1), table_nodes)
    classes = group_ids(count_before(docs, tokenizer, np.argsort(-total, kind="stable")[:255], size))
    weights = train_attention(docs, tokenizer, classes, int(total.sum()) // STRIDE + n_docs, share)
    return TextModel(AttentionModel(weights, classes, _within(opening, classes), _within(inner, classes)), tree)


def language_model_scores(
    docs: DataFrame, tokenizer: str | None = None, frequent: int = FREQUENT, table_nodes: int = NODES
) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Tokens are words and one end for each text; a null text is empty.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, with
    counts from the rows outside the held-out seventh, and ``score`` is the
    model's log10 probability of the text, learned from the same rows.
    ``frequent`` and ``table_nodes`` bound the lookup tables of words and of their
    continuations and do not change results.
    """
    spark = docs.sparkSession
    prepare(spark)
    tokenizer = tokenizer or default_tokenizer()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    held_out = in_fold(F.col("doc_id"), 7, 2)
    training = docs.filter(~held_out)
    words = count_words(training).checkpoint(eager=True)
    n_docs = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = n_words + n_docs, distinct + (n_docs > 0)
    nodes = count_nodes(words, tokenizer).checkpoint(eager=True)
    top, everything = most_frequent(words.select("hash", "n"), frequent)
    top = top.toArrow()
    order = np.argsort(top["hash"].to_numpy())
    table = (top["hash"].to_numpy()[order], top["n"].to_numpy()[order])
    model = fit_model(training, nodes, n_docs, tokenizer, table_nodes=table_nodes)
    shared, complete = spark.sparkContext.broadcast((table, model)), model.tree.complete

    def start():
        (hashes, counts), model = shared.value
        coder = coder_of(tokenizer)
        counts = np.append(counts, 0)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = _words(batch.column("text"))
            coded = lists.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            keys = _hash(distinct)
            at = np.searchsorted(hashes, keys)
            hit = hashes[np.minimum(at, len(hashes) - 1)] == keys if len(hashes) else np.zeros(len(keys), bool)
            c = counts[np.where(hit, at, len(counts) - 1)]
            real = np.array([w != "" for w in distinct], dtype=bool)
            place = coded.indices.to_numpy(zero_copy_only=False)
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values[place])])[bounds])
            tokens = sums(real.astype(np.int64)) + 1
            logs = sums(np.where(hit & real, np.log10(c + 1.0), 0.0)) + math.log10(n_docs + 1)
            known = sums((hit & real).astype(np.int64)) + (n_docs > 0)
            open_ = ~hit & real & (not everything)
            rest = open_[place]
            ends = np.concatenate([[0], np.cumsum(rest)])[bounds]
            rare = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[place[rest]]))
            score, open_nodes = model.log10(coder, coded, bounds)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(tokens), pa.array(known.astype(np.int64)), pa.array(logs), pa.array(score), rare, open_nodes],
                ["doc_id", "row", "n_tokens", "known", "logs", "score", "rare", "nodes"])

        return step

    scored = map_batches(
        docs.withColumn("row", F.monotonically_increasing_id()), start,
        "doc_id long, row long, n_tokens long, known long, logs double, score double, rare array<long>,"
        " nodes array<struct<node:long,spelled:double,stop:double>>",
    ).checkpoint(eager=True)
    # Words outside the table: those never counted add nothing, so an inner join finds all that matter.
    met = scored.select("row", F.explode("rare").alias("hash")).join(words.select("hash", "n"), "hash")
    more = met.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    if not complete:
        met = scored.select("row", F.inline("nodes")).join(nodes.select("node", "n", "ends"), "node")
        spelled = met.groupBy("row").agg((F.sum(counts_add("spelled", "stop")) / math.log(10)).alias("more_score"))
        more = more.join(spelled, "row", "full")
    else:
        more = more.withColumn("more_score", F.lit(0.0))
    each = math.log10(n + v + 1)
    return scored.drop("rare", "nodes").join(more, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def language_model_scores_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return language_model_scores(read_table(spark, sf_dir, "documents"))
