"""Classify documents as toxic by how well two zstandard dictionaries compress them.

One dictionary is trained on toxic text and one on ordinary text. A short window of a document
that the toxic dictionary shortens more than the ordinary one speaks for toxicity. The
differences of all windows are calibrated into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import lru_cache
from heapq import nsmallest

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class to learn from at most, chosen by hash, and their largest size.
MAX_TEXTS = 2500
MAX_CHARS = 20_000
#: Bytes of text compressed at a time.
WINDOW = 48
#: Neighbouring windows that make a passage of about 60 words.
PASSAGE = 8

# A-Z become a-z, and every white-space character becomes a blank.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
# Three bytes stand for a blank. zstandard is set to refer to matches of 7 bytes or more, so
# these are the starts of words from 4 letters on, and hardly ever the middle of a word.
_GAP = b" \1\2"
_START = len(_GAP) + 4
_CUT = re.compile(rb" [^\0]{0,%d}(?= )|[^\0]{1,%d}|\0+" % (WINDOW - 1, WINDOW))
# Both dictionaries end in this text and all windows start with it. So each window has at least
# one match, without which zstandard would store it as it is and hide smaller gains. Matches
# are not searched in the last 8 bytes, which the tail fills.
_HEAD = bytes(range(48, 84))
_TAIL = _GAP + b"\0" * 8


def _plain(text: str | None) -> bytes:
    return (" " + (text or "") + " ").encode("utf-8", "surrogatepass").translate(_PLAIN).replace(b" ", _GAP)


def _words(text: str) -> dict[bytes, float]:
    """The text's different words, each behind a gap, with their shares of all its words."""
    counts = Counter(_GAP + word for word in _plain(text).split(_GAP) if word)
    return {word + _GAP: n / counts.total() for word, n in counts.items()}


def _without_copies(texts: list[dict[bytes, float]]) -> list[dict[bytes, float]]:
    """One text of those whose three words with the smallest hashes agree, as in near copies."""
    return list({tuple(nsmallest(3, map(xxhash.xxh64_intdigest, words))): words for words in texts}.values())


def _usage(texts: list[dict[bytes, float]], size: int, counts: Callable[[bytes], bool]) -> dict[bytes, tuple[int, float]]:
    """For each start of words with ``size`` bytes that ``counts``: texts that hold it, and its mean share of their words."""
    found: dict[bytes, tuple[int, float]] = {}
    for words in texts:
        own: Counter[bytes] = Counter()
        for word, share in words.items():
            if len(word) >= size and counts(word[:size]):
                own[word[:size]] += share
        for start, share in own.items():
            n, total = found.get(start, (0, 0.0))
            found[start] = n + 1, total + share / len(texts)
    return found


def train_dictionary(own: list[dict[bytes, float]], other: list[dict[bytes, float]], spread: float = 0.02, ratio: float = 10.0, sigmas: float = 5.0) -> bytes:
    """The words that tell a class from the other, most frequent last, as zstandard prefers.

    Their first letters start words ``ratio`` times as often as in the other class, and do so in
    at least ``spread`` of the texts and ``sigmas`` standard deviations more of them than chance
    explains; more letters follow as long as most uses agree. Text that both classes have in
    common would only add noise and is left out.
    """
    own, other = _without_copies(own), _without_copies(other)
    kept: dict[bytes, float] = {}
    open_, size = {b""}, _START  # starts that may have longer forms to keep
    while open_:
        here = _usage(own, size, lambda s: size == _START or s[:-1] in open_)
        here = {start: found for start, found in here.items() if found[0] >= spread * len(own)}
        there = _usage(other, size, here.__contains__)
        open_ = set()
        for start, (n, share) in here.items():
            texts, elsewhere = there.get(start, (0, 0.0))
            scale = len(own) / max(len(other), 1)
            chance, spread_of_both = (texts + 1) * scale, ((texts + 1) * scale * (scale + 1)) ** 0.5
            if start[:-1] in kept:
                if share < 0.7 * kept[start[:-1]]:
                    continue
                del kept[start[:-1]]
            elif share <= ratio * elsewhere or n <= chance + sigmas * spread_of_both:
                if size < _START + 6:
                    open_.add(start)
                continue
            kept[start] = share
            open_.add(start)
        size += 1
    # No text holds the byte between the words. The gap after one would follow other endings too.
    return b"\xff".join(start.rstrip(_GAP) for start in sorted(kept, key=lambda s: (kept[s], s)))


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=14, hash_log=14, search_log=1, min_match=7, strategy=zstandard.STRATEGY_FAST,
        write_content_size=False, write_dict_id=False, write_checksum=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content + b"\xff" + _HEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass(frozen=True)
class Classifier:
    """Two dictionaries and the calibration of their compressed lengths."""

    toxic: bytes
    ordinary: bytes
    usual: float = 0.0  # a window's mean difference in the median ordinary text
    weights: tuple[float, ...] = (0.0,) * 5

    def differences(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one in each window."""
        toxic, ordinary = _compressor(self.toxic).compress, _compressor(self.ordinary).compress
        padded = [_HEAD + window + _TAIL for window in _CUT.findall(_plain(text))]
        return np.array([len(ordinary(p)) - len(toxic(p)) for p in padded], float)

    def evidence(self, differences: np.ndarray) -> tuple[float, ...]:
        """One, what all windows save beyond the usual, over the root of their number and over
        their number, the most that a passage saves, and how many places a text has for one."""
        beyond = differences - self.usual
        n, total = len(beyond), float(beyond.sum())
        passage = np.convolve(beyond, np.ones(min(PASSAGE, n)), "valid").max() if n else 0.0
        return 1.0, total / (n + 3) ** 0.5, 10 * total / (n + 3), float(passage) / 4, float(np.log1p(n / PASSAGE))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        if not len(texts):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(np.array([self.evidence(self.differences(t)) for t in texts]) @ np.array(self.weights), -30, 30)))


def _calibrated(evidence: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(evidence.shape[1])
    ridge = penalty * np.diag([0.01] + [1.0] * (len(weights) - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (p - labels) + ridge @ weights
        weights = weights - np.linalg.solve((evidence * (p * (1 - p))[:, None]).T @ evidence + ridge, slope)
    return tuple(weights.tolist())


def _strongest(differences: np.ndarray) -> np.ndarray:
    """The windows of the passage that saves most."""
    sums = np.convolve(differences, np.ones(min(PASSAGE, len(differences))), "valid")
    return differences[sums.argmax() :][:PASSAGE]


def fit(toxic: list[str], ordinary: list[str]) -> Classifier:
    """Train the dictionaries on two thirds of the texts and calibrate them on the rest.

    Half of the ordinary texts of the rest also appear with a toxic passage among them, so that one
    passage counts in a text of any length.
    """
    words = [[_words(t) for k, t in enumerate(texts) if k % 3] for texts in (toxic, ordinary)]
    raw = Classifier(train_dictionary(*words), train_dictionary(*words[::-1]))
    bad, good = [[raw.differences(t) for t in texts[::3]] for texts in (toxic, ordinary)]
    centred = replace(raw, usual=float(np.median([g.mean() for g in good if len(g)] or [0.0])))
    passages = [_strongest(b) for b in bad if len(b)]
    mixed = [np.concatenate((g, passages[k % len(passages)])) for k, g in enumerate(good[::2])] if passages else []
    evidence = np.array([centred.evidence(d) for d in (*bad, *mixed, *good)])
    return replace(centred, weights=_calibrated(evidence, np.repeat([1.0, 0.0], [len(bad) + len(mixed), len(good)])))


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> Classifier | float:
    """Learn from the documents in ``labels(doc_id, toxic)``; the share of toxic labels if one class lacks.

    Contradictory labels of a document, null labels and null texts are left out.
    """
    clear = labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).filter("toxic = most and doc_id is not null")
    texts = {}
    for label in (1, 0):
        chosen = clear.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts).select("doc_id")
        known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
        short = known.filter(F.length("text") <= MAX_CHARS).select("text").distinct()
        texts[label] = sorted(row.text for row in short.collect())
    if not texts[1] or not texts[0]:
        return 1.0 if texts[1] else 0.0
    rng = np.random.default_rng(1)  # copies stand side by side when sorted
    return fit(*([texts[label][k] for k in rng.permutation(len(texts[label]))] for label in (1, 0)))


def toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``: the probability that its text is toxic.

    Every text is compressed whole. Null and empty texts get the score of a text without
    evidence; repeated rows give repeated results; labels of one class only give every text
    that class's share, and no labels 0.
    """
    model = train(docs, labels, max_texts)
    if isinstance(model, float):
        return docs.select("doc_id", F.lit(model).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda texts: pd.Series(shared.value.score(texts.tolist())), "double")
    return docs.select("doc_id", score("text").alias("score"))
