"""Toxicity scores from a weighted lexicon that an Aho-Corasick automaton matches.

Texts are folded first: lower case, look-alike letters of other scripts to Latin ones, digits and
signs inside words to the letters they stand for.  Accents stay, as they tell words apart.  The lexicon holds a short built-in list of insults
with their inflections, and the word beginnings and short words that set labelled toxic texts apart from clean ones, each weighted by its
log odds.  Longer phrases with a harmless meaning cancel the entry they begin with.  What a text
collects, also in relation to its length, becomes a probability by a logistic fit.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: English insults, known before any label is seen, and what may follow them within a word.
INSULTS = """asshole bastard bitch bullshit clown coward creep cretin cunt dickhead disgusting dumbass faggot filthy
fuck garbage idiot imbecile jackass loser moron motherfuck pathetic pervert pig prick psycho retard scum shit slut
stupid subhuman trash twat vermin wanker whore worthless""".split()
ENDINGS = " s es ed er ers ing y ty my ic ish ly ally".split(" ")
#: Phrases in which such a word is harmless.
EXCEPTIONS = """clown fish|clownfish|garbage collect|garbage truck|idiot proof|pig iron|pigeon|pigment|pigtail|prickle|
prickly|psycholog|retardant|scumble|shiitake|shitake|trash can|trash bin""".replace("\n", "").split("|")
#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеіјорсухѕԁһκνοραετιυβ", "aeijopcyxsdhkvopaetiub"))
#: Digits and signs that stand for letters inside words.
STAND_INS = dict(zip("0134578@$!", "oieastbasi"))
#: Labelled texts that the weights are fitted on at most.
SAMPLE = 20_000
PREFIXES = range(4, 9)
#: Toxic texts that a learned entry must explain beyond those of stronger entries.
SUPPORT = 3
#: Toxic texts that must hold a short word, as these meet by chance more often.
SHORT_SUPPORT = 10
#: How many times rarer in clean texts than in toxic ones a learned entry is.
RARER = 10
INSIDE = re.compile(r"(?<=[^\W\d_])[0134578@$!]+(?=[^\W\d_])|(?<![^\W_])[0134578@$!](?=[^\W\d_])")
SIGNS = re.compile(r"[\W_]+")


#: Full-width forms start at U+FF01 for "!"; characters without width are dropped.
PLAIN = ({c: chr(c - 0xFF01 + 0x21).lower() for c in range(0xFF01, 0xFF5F)} | {ord(k): v for k, v in LOOKALIKES.items()}
         | dict.fromkeys((0xAD, 0x2060, 0xFEFF, *range(0x200B, 0x2010)), ""))


def folded(text: str) -> str:
    """Plain lower-case words with one space around each."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(PLAIN)
    text = INSIDE.sub(lambda m: "".join(STAND_INS[c] for c in m[0]), text)
    return f" {SIGNS.sub(' ', text).strip()} "


@dataclass
class Lexicon:
    """Weights of word beginnings, and of whole words where a space ends the entry, and the fit that turns what they add up to into a probability."""

    weights: dict[str, float]
    fit: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.5, 0.0]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in EXCEPTIONS:
            found.add_word(f" {phrase}", (len(phrase) + 1, 0.0))
        found.make_automaton()
        return found

    def features(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, ...]:
        """1, the strongest entry, the sum of all, and that sum for each hundred words.

        Each word counts once, with the longest entry that begins there.
        """
        text = folded(text)
        words: dict[int, float] = {}
        for end, (size, weight) in automaton.iter(text):
            words[end - size] = weight  # longer entries end later
        total = sum(words.values())
        return 1.0, max(words.values(), default=0.0), math.log1p(total), min(100 * total / text.count(" "), 20.0)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.fit, -30, 30)))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic texts: every word beginning with the text's id.  Clean texts: beginnings with their counts."""
    for batch in batches:
        clean: Counter[str] = Counter()
        for doc_id, text, toxic in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic"))):
            words = set(folded(text or "").split())
            found = {w[:n] for w in words for n in PREFIXES if len(w) >= n} | {f"{w} " for w in words if len(w) < PREFIXES[0]}
            if toxic:
                yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string()), pa.array([doc_id] * len(found), pa.int64()),
                                                  pa.array([0] * len(found), pa.int64())], ["entry", "toxic_id", "clean"])
            else:
                clean.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(clean, pa.string()), pa.array([None] * len(clean), pa.int64()),
                                          pa.array(clean.values(), pa.int64())], ["entry", "toxic_id", "clean"])


def learned_weights(found: list[tuple[str, list[int], int]], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Word beginnings that explain toxic texts, strongest first.

    An entry counts only the toxic texts that no stronger entry explains, so the other words of a
    text that was copied many times do not enter the lexicon.
    """
    left = {e: set(ids) for e, ids, _ in found}
    odds = {e: math.log((len(ids) + 0.5) / (n_toxic + 1) * (n_clean + 1) / (n + 0.5)) for e, ids, n in found}
    holders = defaultdict(set)
    for entry, ids in left.items():
        for i in ids:
            holders[i].add(entry)
    weights = {}
    while left:
        entry = max(left, key=lambda e: (len(left[e]) * odds[e], len(e), e))
        explained = left.pop(entry)
        if len(explained) < SUPPORT:
            break
        weights[entry] = odds[entry]
        for i in explained:
            for other in holders.pop(i):
                if other in left:
                    left[other].discard(i)
    return weights


def logistic_fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    fit, ridge = np.zeros(features.shape[1]), np.diag([1e-3, *[0.1] * (features.shape[1] - 1)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        slope = features.T @ (labels - p) - ridge @ fit
        fit = fit + np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + ridge, slope)
    return fit


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """Fit weights on at most ``sample`` labelled texts, drawn by a hash of their ids.

    Every label counts, so leave out those of documents that measure the result.

    Without toxic or without clean texts the built-in entries and weights are used.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    sizes = {bool(r[0]): r[1] for r in chosen.groupBy("toxic").count().collect()}
    base = Lexicon({f"{word}{ending} ": 3.0 for word in INSULTS for ending in ENDINGS})
    if not sizes.get(True) or not sizes.get(False):
        return base
    found = (rows.mapInArrow(_beginnings, "entry string, toxic_id long, clean long").groupBy("entry")
             .agg(F.collect_set("toxic_id").alias("ids"), F.coalesce(F.sum("clean"), F.lit(0)).alias("clean"))
             .where((F.size("ids") >= F.when(F.endswith("entry", F.lit(" ")), SHORT_SUPPORT).otherwise(SUPPORT)) & (F.col("clean") * RARER * sizes[True] <= F.size("ids") * sizes[False])).collect())
    learned = learned_weights([tuple(r) for r in found], sizes[True], sizes[False])
    lexicon = Lexicon({word: weight for word, weight in base.weights.items() if not word.startswith(tuple(learned))} | learned)
    measured = rows.select("doc_id", "text", "toxic").mapInArrow(_features(lexicon, "toxic"), f"{FEATURES}, toxic int").toPandas()
    lexicon.fit = logistic_fit(measured[["one", "peak", "total", "density"]].to_numpy(float), measured["toxic"].to_numpy(float))
    return lexicon


FEATURES = "doc_id long, one double, peak double, total double, density double"


def _features(lexicon: Lexicon, *more: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = [lexicon.features(t.as_py() or "", automaton) for t in batch.column("text")]
            values = np.array(rows, float).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(values[:, k]) for k in range(4)), *(batch.column(c) for c in more)],
                                             ["doc_id", "one", "peak", "total", "density", *more])
    return run


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per document: doc_id, score (0 to 1), predicted (1 if the score is 0.5 or more).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  NULL and empty texts get the
    score of a text without entries.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _features(lexicon)(batches):
            score = lexicon.scores(np.stack([batch.column(k).to_numpy() for k in range(1, 5)], axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that models do not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; all columns stay."""
    lexicon = learn_lexicon(docs.where(~held_out()), labels.where(~held_out()))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            values = np.array([lexicon.features(t.as_py() or "", automaton) for t in batch.column("text")], float).reshape(-1, 4)
            yield batch.filter(pa.array(lexicon.scores(values) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
