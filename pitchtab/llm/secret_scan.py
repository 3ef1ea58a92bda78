"""Credentials in whole texts: fixed rules, and a small convolutional network for what they miss.

Rules find assignments to words like ``password``, access key ids and long hexadecimal strings. Every
other long token, and every shorter one that holds a digit or is assigned to something, is a candidate;
a character-level convolutional network reads all of it together with its surroundings and decides. The
network is trained on all labelled findings of a corpus: it starts on some of them, then tasks go on side by
side over all, and the networks that they get to are averaged. Its scores are calibrated on findings held back
from training, and its threshold keeps a given recall on them.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtab.session import cut_lineage

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")
#: What the network adds.
LEARNED = "learned"
_SIGN = r"[A-Za-z0-9+/_=-]"
#: Twelve characters or more; eight with a digit among them, or behind a colon, an equals sign or a quote.
TOKEN = re.compile(rf"""(?<!{_SIGN})(?:{_SIGN}{{12,}}+|(?=[A-Za-z+/_=-]*[0-9]){_SIGN}{{8,}}+|(?<=[:="'])(?:{_SIGN}){{8,}}+|(?<=[:=]\x20){_SIGN}{{8,}}+)""")

#: Code points that the network reads before a candidate, of it, and after it. Longer candidates are read in pieces.
BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
ALPHABET = 130
#: Findings of either label that training starts on, and findings that one task goes on with, about.
START, PART = 3_000, 30_000
RECALL = 0.98
#: Alphabets in which keys are written.
SPELLINGS = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters]

_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_HEX_RUN = bytes(104 if chr(c) in "0123456789abcdef" else 32 for c in range(256))


def rule_findings(text: str) -> list[tuple[int, int, str]]:
    """``start``, ``end``, ``kind`` of what the rules find, by start, then kind in the order of ``KINDS``."""
    data = text.encode("utf-8", "surrogatepass")
    lower = data.lower()
    found = []
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in data:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if b"h" * 16 in data.translate(_HEX_RUN):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def other_tokens(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Candidates outside the rules' findings."""
    free, at, taken = [], 0, [(start, end) for start, end, _ in found]
    for m in TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            free.append(m.span())
    return free


def is_mixed(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


def read_windows(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Character numbers around each span, each part in a fixed place, and the span each row belongs to.

    A span of more than ``INSIDE`` code points gives several rows. 0 stands where there is nothing.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.pad((np.minimum(codes, ALPHABET - 2) + 1).astype(np.uint8), (BEFORE, INSIDE + AFTER))
    pieces = np.array([(i, at, end) for i, (start, end) in enumerate(spans) for at in range(start, end, INSIDE)], int).reshape(-1, 3)
    start, end = pieces[:, 1:2], np.minimum(pieces[:, 2:], pieces[:, 1:2] + INSIDE)
    inside = codes[BEFORE + start + np.arange(INSIDE)] * (start + np.arange(INSIDE) < end)
    parts = [codes[start + np.arange(BEFORE)], inside, codes[BEFORE + end + np.arange(AFTER)]]
    return np.concatenate(parts, axis=1).astype(np.uint8), pieces[:, 0]


@dataclass(frozen=True)
class SecretNetwork:
    """Embedding, filters, output weights and the calibration curve; scores at or above ``threshold`` are secrets."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 2.0

    def score(self, windows: np.ndarray) -> np.ndarray:
        """How likely each window shows a secret."""
        weights = (self.embedding, self.filters, self.bias, self.out)
        logits = [_forward(weights, windows[at : at + 1024])[-1] for at in range(0, len(windows), 1024)]
        return _sigmoid(self.slope * np.concatenate([np.empty(0), *logits]) + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


SPAN = 5


def _forward(weights: tuple[np.ndarray, ...], windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Embedded runs of ``SPAN`` characters, where each filter answers most, its answers, and the logit."""
    embedding, filters, bias, out = weights
    chars = embedding[windows]
    runs = np.concatenate([chars[:, i : WIDTH - SPAN + 1 + i] for i in range(SPAN)], axis=2)
    answers = runs @ filters + bias
    # Once over the candidate itself and once over all: what it is, and what surrounds it.
    own = answers[:, BEFORE : BEFORE + INSIDE - SPAN + 1]
    at = np.concatenate([own.argmax(axis=1) + BEFORE, answers.argmax(axis=1)], axis=1)
    mean = np.maximum(own, 0).mean(axis=1)
    half = filters.shape[1]
    best = np.maximum(np.take_along_axis(np.concatenate([answers, answers], axis=2), at[:, None, :], axis=1)[:, 0], 0)
    features = np.concatenate([best, mean, np.ones((len(windows), 1))], axis=1)
    assert features.shape[1] == 3 * half + 1
    return runs, own, at, best, features, features @ out


def vary(windows: np.ndarray, labels: np.ndarray, plain: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Half of the findings changed in a way that keeps their label, with the help of ``plain`` windows.

    Secrets are spelled anew in one of ``SPELLINGS`` and move to the surroundings of an ordinary token, or to none.
    Some keep a word in front that names their service. Ordinary tokens turn to capitals or to a plain number, or are
    joined to others by a sign, some with a short number behind, as names of files and fields are.
    """
    out, own = windows.copy(), slice(BEFORE, BEFORE + INSIDE)
    alphabets = [np.frombuffer(a.encode(), np.uint8) + 1 for a in SPELLINGS]
    for i in np.flatnonzero(rng.random(len(labels)) < 0.5):
        row = np.zeros(WIDTH, np.uint8)
        other = plain[rng.integers(len(plain))]
        if labels[i]:
            if rng.random() < 0.7:
                row[:] = other
            length = rng.integers(12, INSIDE + 1)
            row[own] = 0
            row[BEFORE : BEFORE + length] = rng.choice(alphabets[rng.integers(len(alphabets))], length)
            kept = rng.random()
            if kept < 0.3:
                row[own] = windows[i, own]
            elif kept < 0.5 and length >= 20:
                word = other[own][: rng.integers(2, 8)]
                row[BEFORE : BEFORE + len(word) + 1] = [*np.where(word > 0, word, ord("_") + 1), ord("_") + 1]
        elif rng.random() < 0.3:
            row[:] = windows[i]
            if rng.random() < 0.7:
                row[own] = np.where((row[own] > ord("a")) & (row[own] <= ord("z") + 1), row[own] - 32, row[own])
            else:
                row[own] = np.where(row[own] > 0, rng.integers(ord("0"), ord("9") + 1, INSIDE) + 1, 0)
        else:
            row[:] = windows[i]
            number = str(rng.integers(1, 10 ** rng.integers(1, 9))).encode() if rng.random() < 0.6 else b""
            signs = np.frombuffer(b"_-/=+", np.uint8) + 1
            first, second = (part[own][part[own] > 0][: rng.integers(3, 16)] for part in (windows[i], other))
            joined = np.concatenate([first, rng.choice(signs, 1), second, rng.choice(signs, rng.integers(2)), np.frombuffer(number, np.uint8) + 1])
            row[own] = 0
            row[BEFORE : BEFORE + min(len(joined), INSIDE)] = joined[:INSIDE]
        out[i] = row
    return out


def _calibrate(logits: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns logits, each seen ``counts`` times, into likelihoods."""
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    # Labels a little inside 0 and 1 keep the curve finite where the two labels don't overlap.
    target = np.where(labels == 1, 1 - 1 / (counts[labels == 1].sum() + 2), 1 / (counts[labels == 0].sum() + 2))
    curve = np.array([0.1, 0.0])
    for _ in range(50):
        p = _sigmoid(x @ curve)
        curve = curve - np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (counts * (p - target)))
    return float(curve[0]), float(curve[1])


def _learn(weights: list[np.ndarray], windows: np.ndarray, labels: np.ndarray, plain: np.ndarray, rng: np.random.Generator, epochs: int = 1, rate: float = 0.01, batch: int = 64) -> None:
    """Improve ``weights`` in place on labelled windows, varied anew each time."""
    size, count = weights[0].shape[1], weights[1].shape[1]
    share = {label: max((labels == label).mean(), 1e-6) for label in (0, 1)}
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    used = rng.permutation(len(labels))
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        varied = vary(windows[used], labels[used], plain, rng)
        for at in range(0, len(used), batch):
            x, y = varied[at : at + batch], labels[used[at : at + batch]]
            runs, own, places, best, features, logit = _forward(tuple(weights), x)
            d_logit = (_sigmoid(logit) - y) * np.where(y == 1, 0.5 / share[1], 0.5 / share[0]) / len(y)
            d_features = d_logit[:, None] * weights[3]
            d_answers = np.zeros((len(y), WIDTH - SPAN + 1, count))
            rows, cols = np.arange(len(y))[:, None], np.arange(count)[None]
            for half in (0, 1):
                part = slice(half * count, (half + 1) * count)
                np.add.at(d_answers, (rows, places[:, part], cols), d_features[:, part] * (best[:, part] > 0))
            d_answers[:, BEFORE : BEFORE + own.shape[1]] += d_features[:, None, 2 * count : 3 * count] * (own > 0) / own.shape[1]
            d_runs = d_answers @ weights[1].T
            d_chars = np.zeros((len(y), WIDTH, size))
            for i in range(SPAN):
                d_chars[:, i : WIDTH - SPAN + 1 + i] += d_runs[:, :, i * size : (i + 1) * size]
            d_embedding = np.stack([np.bincount(x.ravel(), d_chars[:, :, k].ravel(), ALPHABET) for k in range(size)], axis=1)
            gradients = [
                d_embedding,
                runs.reshape(-1, SPAN * size).T @ d_answers.reshape(-1, count),
                d_answers.sum(axis=(0, 1)),
                features.T @ d_logit,
            ]
            step += 1
            for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _arrays(windows: list[bytes], labels: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH), np.array(labels, np.int64)


def _go_on(findings: DataFrame, weights: list[np.ndarray], first: tuple[np.ndarray, np.ndarray], seed: int) -> list[np.ndarray]:
    """Train on every partition of ``findings`` from the same ``weights`` on; returns the average of what they get to."""
    known, known_labels = first
    plain = known[known_labels == 0]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column("window").to_pylist(), b.column("label").to_pylist()) for b in batches]
        windows, labels = _arrays([w for ws, _ in columns for w in ws], [y for _, ys in columns for y in ys])
        if not len(labels):
            return
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        # Some known findings of both labels go along, as secrets are rare.
        again = np.concatenate([rng.choice(np.flatnonzero(known_labels == want), len(labels) // 16 + 16) for want in (0, 1)])
        own = [w.copy() for w in weights]
        _learn(own, np.concatenate([windows, known[again]]), np.concatenate([labels, known_labels[again]]), plain, rng, rate=0.002, batch=256)
        yield pa.RecordBatch.from_pydict({"n": [len(labels)], "weights": [np.concatenate([w.ravel() for w in own]).tobytes()]})

    parts = findings.mapInArrow(learn, "n long, weights binary").collect()
    mean = np.average([np.frombuffer(p["weights"]) for p in parts], axis=0, weights=[p["n"] for p in parts])
    ends = np.cumsum([w.size for w in weights])[:-1]
    return [part.reshape(w.shape) for part, w in zip(np.split(mean, ends), weights, strict=True)]


def _logit_counts(findings: DataFrame, weights: list[np.ndarray], plain: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logits of ``findings`` as they are and in four variations, in hundredths rounded down; their labels; how often each occurs."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for b in batches:
            windows, labels = _arrays(b.column("window").to_pylist(), b.column("label").to_pylist())
            for at in range(0, len(labels), 1024):
                some, truth = windows[at : at + 1024], labels[at : at + 1024]
                for shown in (some, *(vary(some, truth, plain, rng) for _ in range(4))):
                    logit = np.floor(100 * np.clip(_forward(tuple(weights), shown)[-1], -1000, 1000)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"logit": logit, "label": truth})

    rows = findings.mapInArrow(judge, "logit long, label long").groupBy("logit", "label").count().orderBy("logit", "label").collect()
    logits, labels, counts = np.array(rows, np.int64).reshape(-1, 3).T
    return logits / 100, labels, counts


def train_network(findings: DataFrame, n: int, recall: float = RECALL, epochs: int = 30, seed: int = 5) -> SecretNetwork:
    """Train on four fifths of the ``n`` labelled findings; the rest calibrate the scores.

    The threshold is the highest that keeps ``recall`` of the held-back secrets, varied ones included.
    Without findings of both labels nothing is ever added to the rules' findings.
    """
    rng = np.random.default_rng(seed)
    size, count = 8, 16
    weights = [
        rng.normal(0, 0.3, (ALPHABET, size)),
        rng.normal(0, 0.3, (SPAN * size, count)),
        np.zeros(count),
        rng.normal(0, 0.1, 3 * count + 1),
    ]
    used, held = findings.where(~F.col("held")), findings.where("held")
    first = [r for want in (0, 1) for r in used.where(F.col("label") == want).orderBy(F.xxhash64("window"), "window").limit(START).collect()]
    windows, labels = _arrays([bytes(r["window"]) for r in first], [r["label"] for r in first])
    if len(set(labels.tolist())) < 2 or held.select("label").distinct().count() < 2:
        return SecretNetwork(*weights)
    plain = windows[labels == 0]
    _learn(weights, windows, labels, plain, rng, epochs)
    # The same findings meet in the same order each time.
    used, held = (part.repartition(math.ceil(n / PART), "window").sortWithinPartitions("window") for part in (used, held))
    weights = _go_on(used, weights, (windows, labels), seed)
    logits, truth, counts = _logit_counts(held, weights, plain, seed)
    slope, offset = _calibrate(logits, truth, counts)
    secret = truth == 1
    kept = np.cumsum(counts[secret]) > int((1 - recall) * counts[secret].sum())
    return SecretNetwork(*weights, slope, offset, float(_sigmoid(slope * logits[secret][kept.argmax()] + offset)))


def labelled_findings(df: DataFrame, text_col: str = "text") -> tuple[DataFrame, int]:
    """All distinct findings to train on, and their number: what the rules find is secret, other letters-only or digits-only tokens are not.

    Columns: ``window``, ``label``, and ``held`` for the fifth, by hash, that is held back from training.
    """

    @F.arrow_udf("array<struct<window:binary,label:int>>")
    def label(batch: pa.Array) -> pa.Array:
        out = []
        for t in batch.to_pylist():
            found = rule_findings(t)
            secret = [ASSIGN.match(t, start).span(2) if kind == "assign" else (start, end) for start, end, kind in found]
            plain = [(start, end) for start, end in other_tokens(t, found) if not is_mixed(t[start:end])]
            rows, owners = read_windows(t, secret + plain)
            out.append([{"window": w.tobytes(), "label": int(i < len(secret))} for w, i in zip(rows, owners, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("window", pa.binary()), ("label", pa.int32())])))

    texts = df.where(F.col(text_col).isNotNull())
    rows = texts.select(F.explode(label(F.col(text_col))).alias("f")).select("f.*").distinct()
    findings = cut_lineage(rows.withColumn("held", F.pmod(F.xxhash64(F.lit("held"), "window"), F.lit(5)) == 0))
    return findings, findings.count()


def secret_spans(text: Column, network: SecretNetwork) -> Column:
    """Secrets of each whole text as ``kind``, ``start``, ``end``, by start, then kind; none for null."""

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        order = {k: n for n, k in enumerate((*KINDS, LEARNED))}
        for texts in batches:
            found, windows, owners = [], [np.empty((0, WIDTH), np.uint8)], []
            for i, item in enumerate(texts):
                t = item.as_py() or ""
                found.append(rule_findings(t))
                others = other_tokens(t, found[-1])
                if others:
                    rows, spans = read_windows(t, others)
                    windows.append(rows)
                    owners += [(i, *others[n]) for n in spans]
            likely = np.flatnonzero(network.score(np.concatenate(windows)) >= network.threshold)
            # A long token is a secret if any piece of it looks like one.
            for i, start, end in sorted({owners[n] for n in likely}):
                found[i].append((start, end, LEARNED))
            yield pa.array(
                [[{"kind": k, "start": s, "end": e} for s, e, k in sorted(own, key=lambda f: (f[0], order[f[2]]))] for own in found], kind
            )

    return scan(text)


def find_secrets(df: DataFrame, text_col: str = "text", spans_col: str = "secrets", network: SecretNetwork | None = None) -> DataFrame:
    """``df`` with ``spans_col``: the secrets of the whole text.

    Without a ``network`` one is trained on findings in ``df`` itself. Positions count code points, ends
    are exclusive. Null and empty texts have none; a column named ``spans_col`` is replaced.
    """
    network = network or train_network(*labelled_findings(df, text_col))
    return df.withColumn(spans_col, secret_spans(F.col(text_col), network))
