"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on a bounded sample of labelled
passages.  It labels every byte of a text with language probabilities, from what stands before
and after it, and the mean over all bytes is the text's prediction.  Long texts are read in
segments side by side, so every byte counts and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.arrays import byte_rows
from flowlens.llm.tables import drawn

HIDDEN = 8
SEGMENT = 256
ROWS = 2048
#: Labelled passages that the network is trained on at most, and characters of each.
SAMPLE = 6_000
PASSAGE = 240
STEPS, BATCH, SPAN = 300, 128, 64
UNKNOWN = "und"


def squash(x: np.ndarray) -> None:
    """Bring every value between -1 and 1 in place, as x / (1 + |x|), which is much cheaper than tanh."""
    size = np.abs(x)
    size += 1
    x /= size


@dataclass
class Direction:
    """One reading direction: update and reset gates and the candidate state, side by side."""

    table: np.ndarray  # (3 * hidden, 256): what each byte adds
    state: np.ndarray  # (3 * hidden, hidden): what the state adds

    def read(self, data: np.ndarray, valid: np.ndarray | None = None, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``data`` (steps, rows), as (steps, hidden, rows).

        The state stays zero where ``valid`` is 0; ``keep`` collects what training needs.
        """
        steps, rows = data.shape
        hidden = self.state.shape[1]
        half = np.float32(0.5)
        h, out = np.zeros((hidden, rows), np.float32), np.empty((steps, hidden, rows), np.float32)
        for t in range(steps):
            x, s = np.take(self.table, data[t], axis=1), self.state @ h
            inner = s[2 * hidden:]
            gates = x[:2 * hidden]
            gates += s[:2 * hidden]
            squash(gates)
            gates *= half
            gates += half
            update, reset = gates[:hidden], gates[hidden:]
            candidate = reset * inner
            candidate += x[2 * hidden:]
            squash(candidate)
            if keep is not None:
                keep.append((h, update, reset, candidate, inner))
            h = h - candidate
            h *= update
            h += candidate
            if valid is not None:
                h *= valid[t]
            out[t] = h
        return out

    def slopes(self, data: np.ndarray, kept: list, loss: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the loss by table and state weights, given those by each state."""
        table, state, back = np.zeros_like(self.table), np.zeros_like(self.state), np.zeros_like(loss[0])
        for t in range(len(data) - 1, -1, -1):
            h, update, reset, candidate, inner = kept[t]
            back = back + loss[t]
            candidate_in = back * (1 - update) * (1 - np.abs(candidate)) ** 2
            update_in = back * (h - candidate) * (1 - np.abs(2 * update - 1)) ** 2 / 2
            reset_in = candidate_in * inner * (1 - np.abs(2 * reset - 1)) ** 2 / 2
            order = np.argsort(data[t], kind="stable")
            first = np.flatnonzero(np.diff(data[t][order], prepend=-1))
            table[:, data[t][order][first]] += np.add.reduceat(np.concatenate((update_in, reset_in, candidate_in))[:, order], first, axis=1)
            through = np.concatenate((update_in, reset_in, candidate_in * reset))
            state += through @ h.T
            back = back * update + self.state.T @ through
        return table, state


@dataclass
class Network:
    languages: list[str]
    ahead: Direction
    behind: Direction
    out: np.ndarray  # (languages, 2 * hidden + 1)

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.table, self.ahead.state, self.behind.table, self.behind.state, self.out]

    def labels(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at every position, as (steps, languages, rows)."""
        score = self.out[:, :-1] @ states
        score += self.out[:, -1:]
        score -= score.max(axis=1, keepdims=True)
        np.exp(score, out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score

    def pooled(self, texts: list[np.ndarray]) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros for an empty one."""
        total = np.zeros((len(texts), len(self.languages)))
        pieces = [(k, a) for k, text in enumerate(texts) for a in range(0, len(text), SEGMENT)]
        for start in range(0, len(pieces), ROWS):
            part = pieces[start:start + ROWS]
            data, valid = np.zeros((len(part), SEGMENT), np.uint8), np.zeros((len(part), SEGMENT), np.float32)
            for row, (k, a) in enumerate(part):
                piece = texts[k][a:a + SEGMENT]
                data[row, :len(piece)] = piece
                valid[row, :len(piece)] = 1
            data, valid = np.ascontiguousarray(data.T), np.ascontiguousarray(valid.T)
            states = np.concatenate((self.ahead.read(data), self.behind.read(data[::-1], valid[::-1])[::-1]), axis=1)
            summed = (self.labels(states) * valid[:, None]).sum(axis=0).T
            np.add.at(total, [k for k, _ in part], summed)
        return total / np.maximum([len(t) for t in texts], 1)[:, None]


def train(passages: list[bytes], labels: list[str], seed: int = 0) -> Network:
    """Fit a network by backpropagation through time with Adam steps."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))

    def drawn(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    net = Network(languages, Direction(drawn(3 * HIDDEN, 256), drawn(3 * HIDDEN, HIDDEN)),
                  Direction(drawn(3 * HIDDEN, 256), drawn(3 * HIDDEN, HIDDEN)), drawn(len(languages), 2 * HIDDEN + 1))
    wanted = np.array([languages.index(x) for x in labels])
    groups = [np.flatnonzero(wanted == k) for k in range(len(languages))]
    first, second = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, STEPS + 1):
        # languages are drawn evenly, so that rare ones are learned as well
        kind = rng.integers(len(languages), size=BATCH)
        rows = [groups[k][rng.integers(len(groups[k]))] for k in kind]
        data = np.zeros((BATCH, SPAN), np.uint8)
        for n, row in enumerate(rows):
            text = np.frombuffer(passages[row], np.uint8)
            start = rng.integers(max(len(text) - SPAN, 0) + 1)
            data[n] = np.resize(text[start:start + SPAN], SPAN)  # short texts are repeated
        data = np.ascontiguousarray(data.T)
        kept, kept_back = [], []
        states = np.concatenate((net.ahead.read(data, keep=kept), net.behind.read(data[::-1], keep=kept_back)[::-1]), axis=1)
        slope = net.labels(states)
        slope[:, kind, np.arange(BATCH)] -= 1
        slope /= BATCH * SPAN
        back = net.out[:, :-1].T @ slope
        out = np.concatenate((np.tensordot(slope, states, ((0, 2), (0, 2))), slope.sum(axis=(0, 2))[:, None]), axis=1)
        slopes = [*net.ahead.slopes(data, kept, back[:, :HIDDEN]),
                  *net.behind.slopes(data[::-1], kept_back, back[::-1, HIDDEN:]), out]
        for w, g, m, v in zip(net.weights(), slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.02 * min(1, 2 - 2 * step / STEPS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> Network | None:
    """Train on passages of at most ``sample`` labelled texts, drawn by a hash of their ids; None without any."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    labelled = docs.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    passages = labelled.select("doc_id", F.substring(F.col("text"), start, F.lit(PASSAGE)).alias("passage"), "lang")
    rows = drawn(passages, "doc_id", sample).collect()
    return train([r.passage.encode() for r in rows], [r.lang for r in rows]) if rows else None


def languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """Per document: doc_id, lang_pred, score (mean probability of that language, 0 to 1).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  NULL texts, texts without a
    letter, and all texts if there is no ``network``, are ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                chance = network.pooled(list(byte_rows(part.column("text"))))
                best = chance.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([network.languages[k] for k in best]), pa.array(np.minimum(chance.max(axis=1), 1))],
                    ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    silent = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if network else F.lit(True)
    unknown = texts.where(silent).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.where(~silent).mapInArrow(run, "doc_id long, lang_pred string, score double").union(unknown) if network else unknown
