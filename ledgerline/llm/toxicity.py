"""Toxicity learnt from weak supervision.

Many voters look at whole texts: lexicons, phrases, and patterns (words and
stems of words) that are found to go with known labels.  A generative model of
the votes estimates how often each voter speaks up in toxic and in other texts,
and which voters depend on each other: given the class, every voter may depend
on one other, and these dependencies form a tree.  Known labels count as one more
voter, which is sometimes wrong.  The model's probabilities then are the labels
on which a linear classifier of the votes is trained.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import column_function, with_fields
from ledgerline.session import work_dir

#: Voters and their words.  A voter speaks up if a text has one of them.
LEXICONS = {
    "stupidity": "stupid idiot idiots idiotic dumb dumbass dimwit halfwit idiota stupide blöd dumm estúpido",
    "feeble mind": "moron morons moronic imbecile imbeciles cretin retard retarded imbécile crétin schwachkopf",
    "contempt": "pathetic pitiful laughable pathétique erbärmlich patético",
    "no worth": "worthless useless wertlos inútil",
    "failure": "loser losers nobody versager perdedor",
    "disgust": "disgusting revolting repulsive sickening vile dégoûtant ekelhaft asqueroso",
    "filth": "scum scumbag filth vermin parasite parasites abschaum escoria",
    "garbage": "trash garbage rubbish ordure basura",
    "ridicule": "clown clowns buffoon freak freaks weirdo payaso",
    "profanity": "bastard asshole bitch shit fuck fucking bullshit merde scheiße mierda",
    "hatred": "hate hateful despise loathe haine hass odio",
}
#: Phrases; a voter speaks up if a text has one of them.
PHRASES = {
    "silencing": ["shut up", "get lost", "go away", "nobody asked"],
    "threat": ["kill you", "kill yourself", "hurt you", "go die", "drop dead", "go to hell"],
    "address": ["you are a disgrace", "you are nothing", "people like you", "you people"],
}

#: Bounds of what is learnt from: documents with and without a label, and the
#: number of patterns that become voters.
SAMPLE_DOCUMENTS = 6_000
PATTERNS = 400
#: A pattern occurs in so many labelled texts of the sample at least.
LEAST_TEXTS = 4
#: Log-likelihood gain that a pattern needs: among a million patterns, chance
#: gives hardly one as much.
LEAST_GAIN = 14.0
STEMS = (5, 6, 7, 8)
#: How often a known label is taken to be right, and a text to be toxic at first.
LABEL_ACCURACY = 0.97
PRIOR = 0.1

_WORD = re.compile(r"\w+")


class Voters:
    """All voters; a text's votes are the numbers of those that speak up."""

    def __init__(self, patterns: list[str]):
        self.names = [*LEXICONS, *PHRASES, *patterns]
        self.owners: dict[str, list[int]] = {}
        for at, words in enumerate(LEXICONS.values()):
            for word in words.split():
                self.owners.setdefault(word, []).append(at)
        first = len(LEXICONS) + len(PHRASES)
        self.patterns = {p: first + i for i, p in enumerate(patterns)}
        for pattern, at in self.patterns.items():
            if not pattern.endswith("*"):
                self.owners.setdefault(pattern, []).append(at)
        self.known = frozenset(self.owners)
        self.stems = frozenset(p.rstrip("*") for p in patterns if p.endswith("*"))
        self.lengths = sorted({len(s) for s in self.stems})
        self.phrases = [
            (len(LEXICONS) + at, phrase, frozenset(phrase.split()))
            for at, group in enumerate(PHRASES.values())
            for phrase in group
        ]

    def __call__(self, text: str | None) -> list[int]:
        low = (text or "").lower()
        words = {*_WORD.findall(low)}
        votes = {at for word in self.known & words for at in self.owners[word]}
        for at, phrase, parts in self.phrases:
            if parts <= words and re.search(rf"\b{phrase}\b", low):
                votes.add(at)
        for n in self.lengths:
            stems = [w[:n] for w in words if w[:n] in self.stems and len(w) >= n]
            for stem, count in Counter(stems).items():
                votes.add(self.patterns.get(stem + "*", -1))
                if count > 1:
                    votes.add(self.patterns.get(stem + "**", -1))
        return sorted(votes - {-1})


def patterns_of(text: str | None) -> set[str]:
    """Words, stems (``stem*``), and stems that several words share (``stem**``)."""
    words = {*_WORD.findall((text or "").lower())}
    out = set(words)
    for n in STEMS:
        for stem, count in Counter(w[:n] for w in words if len(w) >= n).items():
            out.add(stem + "*")
            if count > 1:
                out.add(stem + "**")
    return out


def telling_patterns(labelled: DataFrame, most: int = PATTERNS) -> list[str]:
    """The patterns that go with the label most, of rows (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = Counter(), Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                found = patterns_of(text)
                texts.update(found)
                if label:
                    toxic.update(found)
            yield pa.RecordBatch.from_pydict(
                {"pattern": list(texts), "n": list(texts.values()), "k": [toxic[p] for p in texts]}
            )

    whole = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = whole[1] / max(1, whole[0])
    if not 0 < share < 1:
        return []
    n, k = F.col("n"), F.col("k")

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    rest_n, rest_k = whole[0] - n, whole[1] - k
    gain = (
        part(k, n * share)
        + part(n - k, n * (1 - share))
        + part(rest_k, rest_n * share)
        + part(rest_n - rest_k, rest_n * (1 - share))
    )
    return [
        r[0]
        for r in labelled.select("text", "label")
        .mapInArrow(count, "pattern string, n long, k long")
        .groupBy("pattern")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .where((n >= LEAST_TEXTS) & (k > 2 * share * n) & (gain >= LEAST_GAIN))
        .orderBy(F.desc(F.round(gain, 9)), "pattern")
        .limit(most)
        .collect()
    ]


class LabelModel:
    """Tree-shaped model of the votes given the class, fitted by expectation maximisation.

    ``votes`` has a row for each text and a column for each voter; ``labels`` are
    1, 0, or -1 where unknown.  ``probability`` is the chance that each is toxic.
    """

    def __init__(self, votes: np.ndarray, labels: np.ndarray, rounds: int = 15):
        odds = math.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
        self.evidence = np.where(labels > 0, odds, np.where(labels == 0, -odds, 0.0))
        first = np.where(votes.any(axis=1), 0.7, PRIOR / 2)
        self.probability = 1 / (1 + np.exp(-self.evidence - np.log(first / (1 - first))))
        for _ in range(rounds):
            self._estimate(votes, np.stack([1 - self.probability, self.probability]))
            self.probability = self._posterior(votes)

    def _estimate(self, votes: np.ndarray, weights: np.ndarray) -> None:
        total = weights.sum(axis=1)
        self.prior = (total + [1 - PRIOR, PRIOR]) / (total.sum() + 1)
        often = (votes.mean(axis=0) + 1e-4) / 1.001
        #: how often each voter speaks up in each class
        self.rates = (weights @ votes + often) / (total + 1)[:, None]
        shared = np.zeros((votes.shape[1],) * 2)
        joints = []
        for c in (0, 1):
            a, b = self.rates[c][:, None], self.rates[c][None, :]
            both = ((votes * weights[c][:, None]).T @ votes + a * b) / (total[c] + 1)
            joints.append(both)
            for joint, alone in (
                (both, a * b),
                (a - both, a * (1 - b)),
                (b - both, (1 - a) * b),
                (1 - a - b + both, (1 - a) * (1 - b)),
            ):
                joint = np.clip(joint, 1e-12, 1)
                shared += total[c] * joint * np.log(joint / np.clip(alone, 1e-12, 1))
        self.parents = _tree(shared)
        child = np.arange(votes.shape[1])
        #: chance to speak up by class, by whether the parent is silent or not
        self.chances = np.empty((2, 2, votes.shape[1]))
        for c in (0, 1):
            on = self.rates[c][self.parents]
            with_parent = joints[c][child, self.parents]
            self.chances[c, 1] = with_parent / on
            self.chances[c, 0] = (self.rates[c] - with_parent) / (1 - on)
            self.chances[c][:, self.parents == child] = self.rates[c][self.parents == child]
        self.chances = np.clip(self.chances, 1e-5, 1 - 1e-5)

    def _posterior(self, votes: np.ndarray) -> np.ndarray:
        parents = votes[:, self.parents]
        logs = []
        for c in (0, 1):
            chance = np.where(parents > 0, self.chances[c, 1], self.chances[c, 0])
            logs.append(np.log(np.where(votes > 0, chance, 1 - chance)).sum(axis=1) + np.log(self.prior[c]))
        return 1 / (1 + np.exp(-np.clip(logs[1] - logs[0] + self.evidence, -50, 50)))


def _tree(shared: np.ndarray) -> np.ndarray:
    """Each voter's parent in the heaviest tree; a voter that needs none is its own."""
    n = len(shared)
    parents, gains = np.zeros(n, int), shared[0].copy()
    left = np.arange(n) > 0
    while left.any():
        i = int(np.argmax(np.where(left, gains, -np.inf)))
        left[i] = False
        if gains[i] < 3:
            parents[i] = i
        better = left & (shared[i] > gains)
        gains[better], parents[better] = shared[i][better], i
    return parents


@dataclass(frozen=True)
class Classifier:
    """A linear classifier of votes."""

    patterns: list[str]
    weights: list[float]
    intercept: float


def fit_linear(votes: np.ndarray, p: np.ndarray, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as labels, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.diag([*[penalty] * votes.shape[1], 1e-3])
    w = np.zeros(x.shape[1])

    def loss(v):
        z = x @ v
        return (np.logaddexp(0, z) - p * z).sum() + v @ ridge @ v / 2

    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (q - p) + ridge @ w
        step = np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + ridge, slope)
        size = 1.0
        while size > 1e-4 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def learn_toxicity(
    df: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id"
) -> Classifier:
    """Learn from a sample of the texts, half of it with a known label.

    ``labels`` has a label of 1, 0 or null for some keys; of several for a key
    the highest counts.  The sample is drawn by the hash of ``key``, so it is the
    same in every run.  Without rows, every text gets the same low score.
    """
    spark = df.sparkSession
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))

    def drawn(rows: DataFrame) -> DataFrame:
        share = SAMPLE_DOCUMENTS / 2 / max(1, rows.count())
        near = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000
        return rows.where(near).limit(SAMPLE_DOCUMENTS)

    folder = work_dir(spark, "toxicity-sample")
    chosen = drawn(known).unionByName(drawn(df.select(key).withColumn("label", F.lit(-1))))
    chosen = chosen.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("label").alias("label"))
    # at most twice SAMPLE_DOCUMENTS keys
    texts = df.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
    texts.select("text", "label").write.parquet(folder)
    sample = spark.read.parquet(folder)
    patterns = telling_patterns(sample.where("label >= 0"))
    cast = column_function("array<int>", lambda: Voters(patterns))
    rows = sample.select("label", cast(F.col("text")).alias("votes")).toArrow().to_pydict()
    if not rows["label"]:
        return Classifier([], [0.0] * len(Voters([]).names), math.log(PRIOR / (1 - PRIOR)))
    votes = np.zeros((len(rows["label"]), len(Voters(patterns).names)))
    for i, spoken in enumerate(rows["votes"]):
        votes[i, spoken] = 1
    model = LabelModel(votes, np.array(rows["label"]))
    weights, intercept = fit_linear(votes, model.probability)
    return Classifier(patterns, [float(w) for w in weights], intercept)


def score_toxicity(df: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Add ``score``, the chance (0 to 1) that a text is toxic.

    Null texts count as empty.  A column named ``score`` is replaced; all rows
    and all other columns stay.
    """

    def start():
        voters = Voters(classifier.patterns)

        def score(value: str | None) -> dict:
            total = classifier.intercept + math.fsum(classifier.weights[v] for v in voters(value))
            return {"score": 1 / (1 + math.exp(-max(-50.0, min(50.0, total))))}

        return score

    return with_fields(df, column_function("struct<score:double>", start)(F.col(text)), ["score"])
