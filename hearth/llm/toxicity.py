"""Toxicity of texts from a small convolutional network over hashed words, trained side by side in tasks."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut_lineage, stored
from hearth.session import ship_package

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 16
#: Words of a text that are looked at together while scoring.
BLOCK_WORDS = 65_536
#: Words whose rows a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Most words that a network knows.
KNOWN_WORDS = 20_000
#: Texts that one task learns from in a pass.
TASK_TEXTS = 5_000
#: What weights are multiplied by before they are rounded and added up.
FIXED_POINT = 2.0**32
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_in(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters and digits of a UTF-8 text."""
    return _WORD.findall((text or b"").lower())


class _Rows(dict):
    """Embedding row of each word by its hash; 0 for words that training never kept."""

    def __init__(self, hashes: np.ndarray):
        super().__init__()
        self.known = {h: i for i, h in enumerate(hashes.tolist(), 1)}

    def __missing__(self, word: bytes) -> int:
        row = self.known.get(xxhash.xxh64_intdigest(word), 0)
        if len(word) < 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = row
        return row

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _padded(rows: np.ndarray) -> np.ndarray:
    """The rows with empty places behind, so that the widest filter can start at each."""
    return np.append(rows, np.zeros(max(WIDTHS) - 1 + (not len(rows)), np.int64))


@dataclass(frozen=True)
class ToxicityModel:
    """Known word hashes, the filters' answer to each word at each place, and the output layer."""

    hashes: np.ndarray
    answers: list[np.ndarray]  # per width: (place in the filter, word row, filter)
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)

    @cached_property
    def rows(self) -> _Rows:
        return _Rows(self.hashes)

    def score(self, text: bytes | None) -> float:
        """Chance of label 1, from the strongest answer of each filter anywhere in the whole text."""
        return self.score_rows(self.rows.of(words_in(text)))

    def score_rows(self, rows: np.ndarray) -> float:
        """The same for a text whose words are given by their rows."""
        rows = _padded(rows)
        best = np.full((len(WIDTHS), FILTERS), -np.inf)
        for start in range(0, len(rows) - max(WIDTHS) + 1, BLOCK_WORDS):
            block = rows[start:start + BLOCK_WORDS + max(WIDTHS) - 1]
            for w, (width, answer) in enumerate(zip(WIDTHS, self.answers)):
                n = len(block) - max(WIDTHS) + 1
                sums = sum(answer[k][block[k:k + n]] for k in range(width))
                best[w] = np.maximum(best[w], sums.max(axis=0))
        z = self.intercept + float(np.maximum(best + self.bias, 0).ravel() @ self.output)
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


class _Weights:
    """All weights of a network in one array `flat`, and views of its parts."""

    #: Filter width (as its number) and place of every word that a filter looks at.
    PLACES = [(w, k) for w, width in enumerate(WIDTHS) for k in range(width)]

    def __init__(self, flat: np.ndarray):
        self.flat = flat
        shapes = [(len(self.PLACES), DIMENSIONS, FILTERS), (len(WIDTHS), FILTERS), (len(WIDTHS), FILTERS), (1,)]
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        rows = -(-int(ends[-1]) // DIMENSIONS)  # as many as the parts after the table fill
        self.table, rest = flat[:-rows * DIMENSIONS].reshape(-1, DIMENSIONS), flat[-rows * DIMENSIONS:]
        parts = np.split(rest, ends)
        self.filters, self.bias, self.output, self.intercept = (p.reshape(s) for p, s in zip(parts, shapes))

    @classmethod
    def start(cls, texts: np.ndarray, with_word: np.ndarray, rng: np.random.Generator) -> _Weights:
        """Weights before training, from the number of texts of each label, in all and with each word.

        A word's first dimension starts from how much commoner it is under label 1, as far as that
        exceeds its likely error, which lets a few dozen positive texts suffice.
        """
        size = with_word.shape[1] + 1
        tail = DIMENSIONS * FILTERS * len(cls.PLACES) + 2 * FILTERS * len(WIDTHS) + 1
        new = cls(np.zeros((size + -(-tail // DIMENSIONS)) * DIMENSIONS))
        odds, likely_error = log_odds(texts, with_word)
        new.table[1:] = rng.normal(0, 0.05, (size - 1, DIMENSIONS))
        new.table[1:, 0] = np.sign(odds) * np.maximum(np.abs(odds) - likely_error, 0)
        for p, (w, _) in enumerate(cls.PLACES):
            new.filters[p] = rng.normal(0, 0.3 / np.sqrt(WIDTHS[w]), (DIMENSIONS, FILTERS))
        new.output[:] = rng.normal(0, 0.3, new.output.shape)
        new.intercept[:] = np.log(texts[1] / texts[0])
        return new

    def strongest(self, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest sum over a padded text, and the place where it stands."""
        filters = self.filters.transpose(1, 0, 2).reshape(DIMENSIONS, -1)
        best, where = np.full((len(WIDTHS), FILTERS), -np.inf), np.zeros((len(WIDTHS), FILTERS), np.int64)
        for start in range(0, len(doc) - max(WIDTHS) + 1, BLOCK_WORDS):
            block = doc[start:start + BLOCK_WORDS + max(WIDTHS) - 1]
            answers, places = self.table[block] @ filters, len(block) - max(WIDTHS) + 1
            at = 0
            for w, width in enumerate(WIDTHS):
                sums = answers[:places, at:at + FILTERS]
                for k in range(1, width):
                    sums = sums + answers[k:k + places, at + k * FILTERS:at + (k + 1) * FILTERS]
                at += width * FILTERS
                place = sums.argmax(axis=0)
                highest = sums[place, np.arange(FILTERS)]
                where[w] = np.where(highest > best[w], place + start, where[w])
                best[w] = np.maximum(highest, best[w])
        return best, where

    def learn(self, texts: Iterable[tuple[np.ndarray, int]], rng: np.random.Generator, dropout: float = 0.5) -> None:
        """Adapt all weights text by text, by adaptive gradient steps.

        Half of all words are hidden at each step, so that no text is learned by heart.
        """
        squares = _Weights(np.full_like(self.flat, 0.01))

        def step(part: str, gradient: np.ndarray, at=...) -> None:
            weight, past = getattr(self, part), getattr(squares, part)
            if at is ...:
                past += gradient**2
                weight -= 0.05 * gradient / np.sqrt(past)
            else:
                np.add.at(past, at, gradient**2)
                np.subtract.at(weight, at, 0.05 * gradient / np.sqrt(past[at]))

        widths, offsets = (np.array(x) for x in zip(*self.PLACES))
        for rows, label in texts:
            doc = _padded(np.where(rng.random(len(rows)) < dropout, 0, rows))
            best, where = self.strongest(doc)
            active = np.maximum(best + self.bias, 0)
            error = 1 / (1 + np.exp(-(self.intercept[0] + (active * self.output).sum()))) - label
            back = error * self.output * (active > 0)
            words = doc[where[widths] + offsets[:, None]]  # (place in a filter, filter)
            to_table = back[widths][:, :, None] * self.filters.transpose(0, 2, 1)
            to_filters = self.table[words].transpose(0, 2, 1) * back[widths][:, None, :]
            step("output", error * active + 1e-4 * self.output)
            step("intercept", error)
            step("bias", back)
            step("table", to_table.reshape(-1, DIMENSIONS), words.ravel())
            step("filters", to_filters)
            self.table[0] = 0

    def model(self, hashes: np.ndarray, thresholds: dict[str, float] | None = None) -> ToxicityModel:
        answers = [
            np.stack([self.table @ self.filters[p] for p, (at, _) in enumerate(self.PLACES) if at == w]).astype(np.float32)
            for w in range(len(WIDTHS))
        ]
        return ToxicityModel(hashes, answers, self.bias.copy(), self.output.ravel().copy(), float(self.intercept[0]), thresholds or {})


def log_odds(texts: np.ndarray, with_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much commoner words are in texts of label 1 than of label 0, as a logarithm, and its likely error."""
    good, bad = with_word + 0.5
    odds = np.log(bad / (texts[1] + 1)) - np.log(good / (texts[0] + 1))
    return odds, 2.5 * np.sqrt(1 / bad + 1 / good)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 3, least_texts: int = 3, dropout: float = 0.5, seed: int = 11) -> ToxicityModel:
    """Train a network on texts in memory; only words of `least_texts` texts or more are known to it."""
    rng = np.random.default_rng(seed)
    hashed = [np.array([xxhash.xxh64_intdigest(w) for w in words_in(t)], np.uint64) for t in texts]
    words, at = np.unique(np.concatenate([np.empty(0, np.uint64), *map(np.unique, hashed)]), return_inverse=True)
    label = np.repeat(labels, [len(np.unique(h)) for h in hashed])
    with_word = np.stack([np.bincount(at[label == y], minlength=len(words)) for y in (0, 1)])
    kept = with_word.sum(axis=0) >= least_texts
    known = _Rows(words[kept]).known
    docs = [np.array([known.get(h, 0) for h in h.tolist()], np.int64) for h in hashed]
    weights = _Weights.start(np.bincount(labels, minlength=2), with_word[:, kept], rng)
    for _ in range(epochs):
        weights.learn(((docs[i], labels[i]) for i in rng.permutation(len(docs))), rng, dropout)
    return weights.model(words[kept])


def best_threshold(scores: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> float:
    """The score from which on calling texts toxic gives the highest F1."""
    order = np.argsort(-scores, kind="stable")
    hits, called = np.cumsum((weight * labels)[order]), np.cumsum(weight[order])
    f1 = 2 * hits / (called + hits[-1])
    last = np.append(scores[order][1:] != scores[order][:-1], True)
    return float(scores[order][np.argmax(np.where(last, f1, -1))])


def _telling_words(rows: DataFrame, texts: np.ndarray, least_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that a network gets to know, ascending, and how many texts of each label have
    them, among those that aren't kept for later."""

    def count(batches):
        seen = defaultdict(Counter)

        def counted():
            found = [(xxhash.xxh64_intdigest(word), *of, n) for of, words in seen.items() for word, n in words.items()]
            hashes, labels, later, n = zip(*found) if found else ((), (), (), ())
            return pa.RecordBatch.from_pydict({
                "hash": np.array(hashes, np.uint64).view(np.int64), "label": pa.array(labels, pa.int32()),
                "later": pa.array(later, pa.bool_()), "n": pa.array(n, pa.int64()),
            })

        for batch in batches:
            for text, *of in zip(batch["text"], batch["label"].to_pylist(), batch["later"].to_pylist()):
                seen[tuple(of)].update(set(words_in(text.as_py())))
                if sum(map(len, seen.values())) > REMEMBERED:
                    yield counted()
                    seen.clear()
        yield counted()

    total = lambda rule: F.sum(F.when(F.expr(rule), F.col("n")).otherwise(0))
    words = rows.select("text", "label", "later").mapInArrow(count, "hash long, label int, later boolean, n long").groupBy("hash").agg(
        total("label = 0").alias("good"), total("label = 1").alias("bad"),
        total("label = 0 and not later").alias("first_good"), total("label = 1 and not later").alias("first_bad"),
    )
    good, bad = F.col("good") + 0.5, F.col("bad") + 0.5
    odds = F.log(bad / float(texts[1] + 1)) - F.log(good / float(texts[0] + 1))
    telling = words.where(F.col("good") + F.col("bad") >= least_texts).orderBy(F.desc(F.abs(odds) / F.sqrt(1 / bad + 1 / good)), "hash")
    found = cut_lineage(telling.limit(KNOWN_WORDS)).toPandas()
    hashes = found["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found[["first_good", "first_bad"]].to_numpy(np.int64).T[:, order]


def _numbered(rows: DataFrame, hashes: np.ndarray, tasks: int) -> DataFrame:
    """The texts as rows of known words, dealt evenly over tasks in an order that depends on the texts alone."""
    shared = rows.sparkSession.sparkContext.broadcast(hashes)

    def number(batches):
        known = _Rows(shared.value)
        for batch in batches:
            words = [known.of(words_in(text.as_py())).astype(np.int32).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("lang", "label", "later", "deal")), pa.array(words, pa.binary())], ["lang", "label", "later", "deal", "words"]
            )

    dealt = rows.withColumn("deal", F.xxhash64("id", "text")).select("lang", "label", "later", "deal", "text")
    numbered = dealt.mapInArrow(number, "lang string, label int, later boolean, deal long, words binary")
    return cut_lineage(numbered.repartition(tasks, "deal").sortWithinPartitions("deal", "label", "lang"))


def _learned(rows: DataFrame, weights: _Weights, seed: int) -> _Weights:
    """The weights after every text was learned once: each task adapts its own copy, and copies are averaged.

    A word's weights are averaged over the tasks that changed them. They travel as whole
    numbers, whose sum doesn't depend on the order of the tasks.
    """
    shared = rows.sparkSession.sparkContext.broadcast(weights.flat)
    columns = [f"v{i}" for i in range(DIMENSIONS)]

    def learn(batches):
        own = _Weights(shared.value.copy())
        texts = (
            (np.frombuffer(words.as_py(), np.int32), label)
            for batch in batches for words, label in zip(batch["words"], batch["label"].to_pylist())
        )
        own.learn(texts, np.random.default_rng([seed, TaskContext.get().partitionId()]))
        new, old = (w.reshape(-1, DIMENSIONS) for w in (own.flat, shared.value))
        changed = np.flatnonzero((new != old).any(axis=1))
        values = np.rint(new[changed] * FIXED_POINT).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"row": changed, **{c: values[:, i].copy() for i, c in enumerate(columns)}})

    copies = rows.select("words", "label").mapInArrow(learn, f"row long, {', '.join(f'{c} long' for c in columns)}")
    mean = copies.groupBy("row").agg(*[(F.sum(c) / F.count(c) / FIXED_POINT).alias(c) for c in columns]).toPandas()
    flat = weights.flat.copy()
    flat.reshape(-1, DIMENSIONS)[mean["row"].to_numpy(np.int64)] = mean[columns].to_numpy(np.float64)
    return _Weights(flat)


def _thresholds(rows: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Best threshold of each language with ten texts of label 1 or more, to a ten-thousandth."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            scores = [int(shared.value.score_rows(np.frombuffer(w.as_py(), np.int32)) * 10_000) for w in batch["words"]]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["label"], pa.array(scores, pa.int32())], ["lang", "label", "score"])

    scored = rows.select("lang", "label", "words").mapInArrow(score, "lang string, label int, score int")
    counts = cut_lineage(scored.where("lang is not null").groupBy("lang", "label", "score").agg(F.count(F.lit(1)).alias("n")))
    wanted = counts.where("label = 1").groupBy("lang").agg(F.sum("n").alias("toxic")).where("toxic >= 10")
    found = counts.join(wanted, "lang", "left_semi").toPandas()
    return {
        lang: best_threshold(own["score"].to_numpy() / 10_000, own["label"].to_numpy(), own["n"].to_numpy())
        for lang, own in found.groupby("lang")
    }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    label_col: str = "toxic", least_texts: int = 3, passes: int = 3,
) -> ToxicityModel:
    """Fit a model on all labelled texts, each read whole, in `passes` passes.

    The network knows the words of `least_texts` texts or more; of over 20,000 such words, those
    that tell the labels apart best. A fifth of the texts joins in the last pass only. Until then it
    is unseen, and gives each language with ten toxic texts or more among it a threshold of its own.
    Labels other than 0 and 1 and texts without a character are left out. With one class, every
    score is the share of label 1, smoothed.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)")
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    texts = texts.withColumn("later", F.pmod(F.xxhash64("id", F.lit(7)), F.lit(5)) == 4)
    # labels grow with the texts, so they are never broadcast
    rows = stored(texts.where(F.octet_length("text") > 0).join(known.hint("merge"), "id"), "labelled_texts")
    counts = {(r["later"], r["label"]): r["count"] for r in rows.groupBy("later", "label").count().collect()}
    first = np.array([counts.get((False, y), 0) for y in (0, 1)])
    n = first + [counts.get((True, y), 0) for y in (0, 1)]
    if n.min() < 2:
        empty = [np.zeros((w, 1, FILTERS), np.float32) for w in WIDTHS]
        odds = float(np.log((n[1] + 1) / (n[0] + 1)))
        return ToxicityModel(np.empty(0, np.uint64), empty, np.zeros((len(WIDTHS), FILTERS)), np.zeros(len(WIDTHS) * FILTERS), odds)
    if first.min() < 2:  # too few to learn anything from without the others
        rows, first = rows.withColumn("later", F.lit(False)), n
    hashes, with_word = _telling_words(rows, n, least_texts)
    numbered = _numbered(rows, hashes, 1 + int(n.sum()) // TASK_TEXTS)
    weights = _Weights.start(first, with_word, np.random.default_rng(11))
    for seed in range(passes - 1):
        weights = _learned(numbered.where("not later"), weights, seed)
    thresholds = _thresholds(numbered.where("later"), weights.model(hashes))
    return _learned(numbered, weights, passes).model(hashes, thresholds)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang", score_col: str = "score",
    flag_col: str = "flagged", threshold: float = 0.3,
) -> DataFrame:
    """Add the chance that a text has label 1, from its whole text alone, and whether it is flagged.

    A text is flagged from its language's threshold on; `threshold` serves languages without
    one, null included. Null and empty texts are scored like a text without known words.
    Repeated rows stay repeated. Input columns named like the two new ones are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    limit = F.lit(threshold)
    for lang, own in sorted(model.thresholds.items()):
        limit = F.when(F.col(lang_col) == lang, own).otherwise(limit)
    # the score comes last, since a column of its name may hold the language
    scored = score(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    return docs.withColumns({score_col: scored, flag_col: limit}).withColumn(flag_col, F.col(score_col) >= F.col(flag_col))
