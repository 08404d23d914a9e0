"""Find passwords, keys and tokens in documents by patterns and a small trained network.

Three patterns find secrets of known form. What they find in the corpus also serves as
labelled examples for a character-level convolutional network, which then judges every other
long run of key-like characters together with the text around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsettle.session import stored

#: Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "model")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Every long hex string and access key lies inside one such run.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: The network reads this many characters of a run at a time, and so many on either side.
INSIDE, AROUND = 48, 16
WIDTH = INSIDE + 2 * AROUND
#: Alphabets that keys are commonly written in, beside those of the patterns.
_CAPITALS, _SMALL, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = (_CAPITALS + _SMALL + _DIGITS, _CAPITALS + _DIGITS, _SMALL + _DIGITS, _CAPITALS + _SMALL + _DIGITS + "+/", _CAPITALS + _SMALL)
#: It learns from all examples, in shares of about so many that are studied side by side.
SHARE = 5000
#: After each round, of so many passes over a share, the shares' networks are averaged.
ROUNDS, PASSES = 4, 4
#: Share of secrets that the threshold has to let through, in every alphabet.
RECALL = 0.98


def pattern_findings(text: str, runs: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the patterns' matches, by place and then by kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for start, end in runs:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text, start, end)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text, start, end)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _views(text: str, start: int, end: int) -> list[str]:
    """The run in pieces, each with its surroundings; the run's own characters follow a mark."""
    views = []
    for k in range(start, end, INSIDE):
        before, own, after = text[max(0, k - AROUND) : k], text[k : min(end, k + INSIDE)], text[min(end, k + INSIDE) :][:AROUND]
        views.append(f"{before:>{AROUND}}\0{own}\0{after}")
    return views


def _candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, the patterns' ``findings``, and all ``candidates`` with what the network reads."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            findings, candidates = [], []
            for text in batch["text"]:
                text = text or ""
                runs = [m.span() for m in _RUN.finditer(text)]
                found = pattern_findings(text, runs)
                findings.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                candidates.append([
                    {"start": s, "end": e, "known": any(a < e and s < b for _, a, b in found), "views": _views(text, s, e)}
                    for s, e in runs
                ])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "findings": findings, "candidates": candidates})

    spans = "start int, end int"
    schema = f"doc_id long, findings array<struct<kind string, {spans}>>, candidates array<struct<{spans}, known boolean, views array<string>>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, schema)


def _parts(view: str) -> tuple[str, str, str]:
    """What stands before a run, the run, and what follows it."""
    if view.count("\0") == 2:
        return tuple(view.split("\0"))
    end = view.index("\0", AROUND + 1)  # the text holds the mark too, but the first has a fixed place
    return view[:AROUND], view[AROUND + 1 : end], view[end + 1 :]


def encode(views: list[str]) -> np.ndarray:
    """Character codes of fixed width: 0 pads, 1-96 stand around a run, 97-192 inside it."""
    codes = np.zeros((len(views), WIDTH), np.int64)
    for row, view in zip(codes, views, strict=True):
        before, own, after = _parts(view)
        for at, part, shift in ((0, before, 1), (AROUND, own, 97), (AROUND + len(own), after, 1)):
            chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            row[at : at + len(chars)] = np.where((chars >= 32) & (chars < 127), chars - 32, 95) + shift
    return codes


def random_keys(alphabet: str, n: int, rng: np.random.Generator) -> list[str]:
    """Keys of any length that a view holds."""
    return ["".join(rng.choice(list(alphabet), rng.integers(16, INSIDE + 1))) for _ in range(n)]


@dataclass
class Network:
    """One convolution over characters, its largest and mean responses, and a linear layer."""

    kernel: np.ndarray  # (positions, codes, filters): a convolution over one-hot characters
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    threshold: float = 0.5

    @classmethod
    def fresh(cls, rng: np.random.Generator, width: int = 5, filters: int = 16) -> Network:
        return cls(rng.normal(0, 0.2, (width, 193, filters)), np.zeros(filters), rng.normal(0, 0.2, 2 * filters), np.zeros(1))

    def _respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = codes.shape[1] - len(self.kernel) + 1
        response = self.bias + sum(table[codes[:, k : k + n]] for k, table in enumerate(self.kernel))
        response = np.maximum(response, 0)
        return response, np.concatenate((response.max(axis=1), response.mean(axis=1)), axis=1)

    def score(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._respond(codes[k : k + 1024])[1] for k in range(0, len(codes), 1024)]
        return 1 / (1 + np.exp(-(np.concatenate(parts) @ self.weights + self.offset))) if parts else np.zeros(0)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of the fields."""
        response, pooled = self._respond(codes)
        error = (1 / (1 + np.exp(-(pooled @ self.weights + self.offset))) - labels) / len(labels)
        filters, n = response.shape[2], response.shape[1]
        back = np.repeat((error[:, None] * self.weights[filters:] / n)[:, None, :], n, axis=1)
        top = response.argmax(axis=1)
        rows, columns = np.indices(top.shape)
        back[rows, top, columns] += error[:, None] * self.weights[:filters]
        back *= response > 0
        kernel, cells = np.empty_like(self.kernel), codes[:, :, None] * filters + np.arange(filters)
        for k in range(len(kernel)):
            kernel[k] = np.bincount(cells[:, k : k + n].ravel(), back.ravel(), kernel[k].size).reshape(kernel[k].shape)
        return [kernel, back.sum(axis=(0, 1)), pooled.T @ error, error.sum(keepdims=True)]

    def values(self) -> np.ndarray:
        """All that is learned, in one row."""
        return np.concatenate([v.ravel() for v in (self.kernel, self.bias, self.weights, self.offset)])

    def with_values(self, row: np.ndarray) -> Network:
        """A network of this shape that has learned ``row``."""
        fields = (self.kernel, self.bias, self.weights, self.offset)
        parts = np.split(row, np.cumsum([v.size for v in fields])[:-1])
        return Network(*(part.reshape(v.shape).copy() for part, v in zip(parts, fields, strict=True)))

    def trained(self, codes: np.ndarray, labels: np.ndarray, passes: int, rng: np.random.Generator) -> Network:
        """What this network becomes after some passes over the examples, by Adam's method."""
        network = self.with_values(self.values())
        values = [network.kernel, network.bias, network.weights, network.offset]
        speed, size, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(passes):
            for batch in np.array_split(rng.permutation(len(codes)), -(-len(codes) // 64)):
                step += 1
                for value, m, v, g in zip(values, speed, size, network.gradients(codes[batch], labels[batch]), strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    value -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return network


def lesson(views: list[str], known: np.ndarray, held: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """What a share of the examples teaches, ``codes, labels``, and what tests it, ``codes, kinds``.

    The patterns know few forms, so random keys of other alphabets are added. These and the known
    secrets also appear in the places of other runs. So the network learns that a secret looks
    random, and not which form it has or what surrounds it. The tests are the known secrets that
    are ``held`` back (kind 0) and new random keys of each alphabet, all in such places.
    """
    parts = [_parts(view) for view in views]
    places = [parts[k] for k in np.flatnonzero(~known)] or parts

    def elsewhere(keys: list[str]) -> np.ndarray:
        chosen = [places[k] for k in rng.integers(0, len(places), len(keys))]
        return encode([f"{before}\0{key}\0{after}" for key, (before, _, after) in zip(keys, chosen, strict=True)])

    # Together as many as the other runs, so that unknown keys among these hardly count.
    each = -(-len(places) // len(ALPHABETS))
    own = encode([views[k] for k in np.flatnonzero(~held)])
    moved = [elsewhere([parts[k][1] for k in np.flatnonzero(~held & known)]), *(elsewhere(random_keys(a, each, rng)) for a in ALPHABETS)]
    codes = np.concatenate((own, *moved))
    tests = [elsewhere([parts[k][1] for k in np.flatnonzero(held)]), *(elsewhere(random_keys(a, 200, rng)) for a in ALPHABETS)]
    kinds = np.repeat(np.arange(len(tests)), [len(t) for t in tests])
    return codes, np.append(known[~held], np.ones(len(codes) - len(own), bool)), np.concatenate(tests), kinds


def _lessons(examples: DataFrame) -> DataFrame:
    """One row for each network and share of its examples, with the arrays of ``lesson`` as bytes."""

    def prepare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("view")
        arrays = lesson(rows["view"].tolist(), rows["known"].to_numpy(bool), rows["held"].to_numpy(bool), np.random.default_rng(key))
        return pd.DataFrame([(*key, *(a.astype(np.uint8).tobytes() for a in arrays))])

    n = max(1, -(-examples.count() // SHARE))
    held = F.col("known") & (F.pmod(F.xxhash64("view", F.lit("held")), F.lit(5)) == 0)
    shares = examples.withColumn("share", F.pmod(F.xxhash64("view"), F.lit(n))).withColumn("held", held)
    schema = "network int, share long, codes binary, labels binary, tests binary, kinds binary"
    return stored(shares.repartitionByRange(n, "share").groupBy("network", "share").applyInPandas(prepare, schema), "secret-lessons")


def _codes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, WIDTH).astype(np.int64)


def fit(examples: DataFrame) -> dict[int, Network]:
    """A network for each number in ``examples(network, view, known)``, trained on all its rows.

    In each round every share of the examples trains a copy of the network, and the copies'
    mean goes into the next round. A fifth of the secrets is held back for the threshold. This is
    the highest that finds the share ``RECALL`` of them and of random keys in every alphabet.
    """
    lessons = _lessons(examples)
    start = Network.fresh(np.random.default_rng(7))
    networks = {row.network: start for row in lessons.select("network").distinct().collect()}
    for turn in range(ROUNDS):

        def study(batches: Iterator[pd.DataFrame], networks: dict[int, Network] = networks, turn: int = turn) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    labels = np.frombuffer(row.labels, np.uint8).astype(float)
                    better = networks[row.network].trained(_codes(row.codes), labels, PASSES, np.random.default_rng((turn, row.network, row.share)))
                    yield pd.DataFrame({"network": [row.network], "n": [float(len(labels))], "learned": [better.values()]})

        studied = lessons.select("network", "share", "codes", "labels").mapInPandas(study, "network int, n double, learned array<double>")
        means = studied.groupBy("network").agg(Summarizer.mean(array_to_vector("learned"), F.col("n")).alias("learned")).collect()
        # Single precision, so that the order in which the shares are added does not matter.
        networks = {row.network: start.with_values(row.learned.toArray().astype(np.float32).astype(float)) for row in means}

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                scores = np.floor(networks[row.network].score(_codes(row.tests)) * 10000) / 10000  # few different ones
                yield pd.DataFrame({"network": row.network, "kind": np.frombuffer(row.kinds, np.uint8).astype(int), "score": scores})

    tested = lessons.select("network", "tests", "kinds").mapInPandas(test, "network int, kind int, score double")
    found = tested.groupBy("network", "kind").agg(F.percentile("score", F.lit(1 - RECALL)).alias("score"))
    for row in found.groupBy("network").agg(F.min("score").alias("threshold")).collect():
        networks[row.network].threshold = row.threshold
    return networks


def train(candidates: DataFrame) -> Network | None:
    """A network trained on all the patterns' findings and all other runs, or None where either lack.

    Some of the other runs may be secrets that no pattern knows. So each half of the examples is
    first judged by a network trained on the other half, and other runs that pass for secrets
    there are left out of the final training.
    """
    runs = candidates.select(F.explode("candidates").alias("c")).select("c.known", F.explode("c.views").alias("view"))
    half = F.pmod(F.xxhash64("view", F.lit("half")), F.lit(2)).cast("int")
    examples = stored(runs.groupBy("view").agg(F.max("known").alias("known")).withColumn("half", half), "secret-examples")
    classes = {(row.half, row.known) for row in examples.select("half", "known").distinct().collect()}
    if len({known for _, known in classes}) < 2:
        return None
    used = examples
    if len(classes) == 4:
        judges = fit(examples.select((1 - F.col("half")).alias("network"), "view", "known"))

        def suspect(views: pd.Series, halves: pd.Series) -> pd.Series:
            result = np.zeros(len(views), bool)
            for number, judge in judges.items():
                judged = (halves == number).to_numpy()
                result[judged] = judge.score(encode(views[judged].tolist())) >= judge.threshold
            return pd.Series(result)

        kept = stored(examples.filter(F.col("known") | ~F.pandas_udf(suspect, "boolean")("view", "half")), "secret-examples")
        used = examples if kept.filter(~F.col("known")).isEmpty() else kept
    return fit(used.select(F.lit(0).alias("network"), "view", "known"))[0]


def find_secrets(docs: DataFrame) -> DataFrame:
    """All findings of each row of ``docs``: ``doc_id, findings`` with ``kind, start, end``.

    Places count code points, ends are exclusive. Kinds ``assign``, ``access`` and ``hex`` come
    from patterns; ``model`` marks runs of at least 16 key-like characters
    that no pattern touches and the network takes for secrets. Null and empty texts have no
    findings; repeated rows give repeated results; where the patterns find nothing in the
    whole table there is nothing to learn from and only they count.
    """
    candidates = stored(_candidates(docs), "secret-candidates")
    network = train(candidates)
    if network is None:
        return candidates.select("doc_id", "findings")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge(views: pd.Series) -> pd.Series:
        """For each document, the largest score of each candidate's views."""
        model, flat, owner = shared.value, [], []
        for row, runs in enumerate(views):
            for run, parts in enumerate(runs):
                flat += list(parts)
                owner += [(row, run)] * len(parts)
        best = [[0.0] * len(runs) for runs in views]
        different, scores = list(dict.fromkeys(flat)), {}
        for k in range(0, len(different), 4096):
            part = different[k : k + 4096]
            scores.update(zip(part, model.score(encode(part)).tolist(), strict=True))
        for (row, run), view in zip(owner, flat, strict=True):
            best[row][run] = max(best[row][run], scores[view])
        return pd.Series(best)

    unknown = candidates.withColumn("candidates", F.filter("candidates", lambda c: ~c["known"]))
    scores = F.pandas_udf(judge, "array<double>")(F.col("candidates.views"))
    likely = F.filter(F.arrays_zip("candidates", scores.alias("score")), lambda x: x["score"] >= network.threshold)
    added = F.transform(
        likely, lambda x: F.struct(F.lit("model").alias("kind"), x["candidates"]["start"].alias("start"), x["candidates"]["end"].alias("end"))
    )
    # Added runs overlap no other finding, so the start alone orders them.
    placed = F.array_sort(F.transform(F.concat("findings", added), _sortable))
    return unknown.select("doc_id", F.transform(placed, lambda x: x["finding"]).alias("findings"))


def _sortable(finding):
    rank = F.array_position(F.array(*map(F.lit, KINDS)), finding["kind"])
    return F.struct(finding["start"].alias("start"), rank.alias("rank"), finding.alias("finding"))
