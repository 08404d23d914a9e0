"""Repeat documents so that domains reach target shares of the corpus's words.

A document need not belong to one domain alone. A classifier trained on labelled documents
gives each document a probability per domain, and its words count towards the domains in
these proportions. Projected gradient descent then finds one nonnegative rate per document
whose expected domain totals meet the targets. Rates and probabilities stay in the tables,
only a few numbers per domain reach the driver, and all work on documents uses built-in
functions.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.llm.text import repeated_rows, whole_rows, words_of
from cardsettle.session import stored

#: Words fall into this many classes by hash, and the classifier counts words per class.
N_FEATURES = 1024
#: It learns from this many labelled documents at most, chosen by a hash of their ids.
MAX_LABELLED = 4000
#: Words of a text depend on each other: together they never say more than so many would alone.
MAX_EVIDENCE = 20.0


@dataclass
class Mix:
    """A trained classifier and the steps that led to the rates."""

    domains: list[str]
    weights: list[list[float]]
    priors: list[float]
    least_rate: float
    steps: list[list[float]] = field(default_factory=list)


def _labelled_texts(docs: DataFrame, labels: DataFrame, domain: str) -> DataFrame:
    known = docs.select("doc_id", F.col(f"`{domain}`").cast("string").alias("domain"), "text").dropna()
    covered = known.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_semi").distinct()
    chosen = covered.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return known.join(F.broadcast(chosen), "doc_id", "left_semi").select("domain", "text")


def _feature(word: Column) -> Column:
    return F.pmod(F.hash(F.lower(word)), F.lit(N_FEATURES))


def train(docs: DataFrame, labels: DataFrame, domain: str, least_rate: float = 0.0) -> Mix:
    """Learn how often each domain uses each class of words, from the documents in ``labels``."""
    texts = stored(_labelled_texts(docs, labels, domain), "labelled-texts")
    sizes = {row.domain: row.n for row in texts.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    words = texts.select("domain", F.explode(words_of(F.col("text"))).alias("word"))
    counted = words.groupBy("domain", _feature(F.col("word")).alias("feature")).agg(F.count("*").alias("n"))
    seen = {(row.domain, row.feature): row.n for row in counted.collect()}
    domains = sorted(sizes)
    weights = []
    for name in domains:
        counts = [seen.get((name, k), 0) + 1 for k in range(N_FEATURES)]
        weights.append([math.log(n / sum(counts)) for n in counts])
    return Mix(domains, weights, [math.log(sizes[d] / sum(sizes.values())) for d in domains], least_rate)


def _doubles(values: list[float]) -> str:
    """An array literal in SQL."""
    return f"array({', '.join(f'{x!r}D' for x in values)})"


def _looked_up(features: str, weights: list[float]) -> Column:
    """The sum of the weights that ``features`` number."""
    table = F.expr(_doubles(weights))
    return F.aggregate(features, F.lit(0.0), lambda total, k: total + F.get(table, k))


def with_shares(rows: DataFrame, text: Column, mix: Mix) -> DataFrame:
    """Add ``n_words`` and ``shares``, the probability of each domain, to ``rows``."""
    rows = rows.select("*", F.transform(words_of(text), _feature).alias("features"))
    rows = rows.select("*", F.size("features").alias("n_words"))
    scale = MAX_EVIDENCE / F.greatest(F.lit(MAX_EVIDENCE), F.col("n_words"))
    scores = [F.lit(p) + scale * _looked_up("features", w) for w, p in zip(mix.weights, mix.priors, strict=True)]
    rows = rows.select("*", F.array(*scores).alias("scores")).drop("features")
    score = [F.col("scores")[k] for k in range(len(mix.domains))]
    shares = [1 / sum((F.exp(other - own) for other in score), F.lit(0.0)) for own in score]
    return rows.select("*", F.array(*shares).alias("shares")).drop("scores")


def rate(mix: Mix) -> Column:
    """How often a document with ``shares`` is to occur, after all steps so far."""
    start = F.lit(max(1.0, mix.least_rate))
    if not mix.steps:
        return start
    steps = F.expr(f"array({', '.join(map(_doubles, mix.steps))})")

    def moved(value: Column, step: Column) -> Column:
        change = sum((F.col("shares")[k] * step[k] for k in range(len(mix.domains))), F.lit(0.0))
        return F.greatest(F.lit(mix.least_rate), value + change)

    return F.aggregate(steps, start, moved)


def _totals(profiles: DataFrame, mix: Mix) -> list[float]:
    weighted = profiles.select("shares", (F.col("n_words") * rate(mix)).alias("words"))
    row = weighted.agg(*[F.sum(F.col("shares")[k] * F.col("words")).alias(f"d{k}") for k in range(len(mix.domains))]).first()
    return [float(x or 0.0) for x in row]


def even_out(totals: list[float], power: float = 0.7) -> list[float]:
    """Targets that lift small domains: shares to the ``power``, scaled so that none has to shrink."""
    weights = [x**power for x in totals]
    scale = max((x / w for x, w in zip(totals, weights, strict=True) if w), default=1.0)
    return [scale * w for w in weights]


def fit(
    profiles: DataFrame,
    mix: Mix,
    targets: dict[str, float] | None = None,
    tolerance: float = 1e-3,
    max_steps: int = 25,
    shares: dict[str, float] | None = None,
) -> Mix:
    """Fit the rates so that the domains' expected words come within ``tolerance`` of the targets.

    Minimises the squared errors of the domain totals, each weighted by the domain's present
    size. With these weights the curvature is at most 1, so a full gradient step never
    overshoots. ``targets`` are words per domain; ``shares`` gives them as parts of the present
    words instead, and ``even_out`` sets them if neither is given. Targets that no allowed
    rates reach are met as nearly as the steps allow, and a warning names the domains off target.
    """
    present = _totals(profiles, mix)
    if shares:
        targets = {d: share * sum(present) for d, share in shares.items()}
    wanted = [float(targets.get(d, 0.0)) for d in mix.domains] if targets else even_out(present)
    now = present

    def missed() -> list[str]:
        ends = zip(mix.domains, wanted, now, strict=True)
        return [f"{d} has {x:.0f} words of {w:.0f}" for d, w, x in ends if abs(w - x) > tolerance * max(w, 1.0)]

    while len(mix.steps) < max_steps and missed():
        mix.steps.append([(w - x) / p if p else 0.0 for w, x, p in zip(wanted, now, present, strict=True)])
        now = _totals(profiles, mix)
    off = missed() + [f"{d} has no labelled documents" for d, w in (targets or {}).items() if w and d not in mix.domains]
    if off:
        warnings.warn(f"the mix is off its targets after {len(mix.steps)} steps: {', '.join(off)}", stacklevel=2)
    return mix


def _copies(key: Column) -> Column:
    """The whole part of ``rate``, and one more with the probability of the rest, by a hash of ``key``."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")


def document_rates(
    docs: DataFrame,
    labels: DataFrame,
    domain: str = "lang",
    targets: dict[str, float] | None = None,
    least_rate: float = 1.0,
    shares: dict[str, float] | None = None,
) -> DataFrame:
    """Rate and copies per document: ``doc_id, n_words, shares, rate, copies``.

    ``shares`` maps each domain named in column ``domain`` of the labelled documents to its
    probability. With ``least_rate`` 1 no document is lost and small domains are repeated;
    with 0 large ones may shrink. ``targets`` and ``shares`` are those of ``fit``.
    Null and empty texts get the domains' prior shares. Repeated rows are treated alike. Without
    labelled documents every document stays as it is.
    """
    mix = train(docs, labels, domain, least_rate)
    if not mix.domains:
        words = F.size(words_of(F.col("text")))
        shares = F.lit(None).cast("map<string,double>")
        return docs.select("doc_id", words.alias("n_words"), shares.alias("shares"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    profiles = stored(with_shares(docs.select("doc_id", "text"), F.col("text"), mix).drop("text"), "domain-shares")
    fit(profiles, mix, targets, shares=shares)
    rated = profiles.select("*", rate(mix).alias("rate"))
    names = F.array(*map(F.lit, mix.domains))
    return rated.select("doc_id", "n_words", F.map_from_arrays(names, "shares").alias("shares"), "rate", _copies(F.col("doc_id")).alias("copies"))


def mixed(
    docs: DataFrame, labels: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None, least_rate: float = 1.0
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix wants it, columns unchanged.

    Null and empty texts count as the average labelled document. Repeated rows are treated
    alike. Without labelled documents, or without any, the table comes back as it is.
    """
    mix = train(docs, labels, domain, least_rate)
    if not mix.domains:
        return docs
    profiles = stored(with_shares(docs.select("text"), F.col("text"), mix).drop("text"), "domain-shares")
    fit(profiles, mix, targets)
    # The shares are computed again from each text, which is cheaper than joining them to it.
    rated = with_shares(whole_rows(docs), F.col("row.text"), mix).select("row", rate(mix).alias("rate"))
    return repeated_rows(rated, _copies(F.col("row.doc_id")))
