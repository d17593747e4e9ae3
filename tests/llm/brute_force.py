"""Plain single-machine statements of what the text operators return, for small inputs."""

from __future__ import annotations

import hashlib
import re

import numpy as np

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def smallest_reachable(ids, links) -> dict:
    """For every id the smallest one that ``links`` (pairs) lead to."""
    least = {i: i for i in ids}

    def root(i):
        while least[i] != i:
            least[i] = least[least[i]]
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {i: root(i) for i in ids}


def shingle_set(text: str | None, n: int) -> set:
    words = WORD.findall(re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    n = min(n, len(words))
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()


def jaccard_components(docs: dict[int, str | None], n: int, percent: int) -> dict[int, tuple[int, int]]:
    """n_shingles and component_id by doc_id."""
    sets = {i: shingle_set(t, n) for i, t in docs.items()}
    links = [(i, j) for i in docs for j in docs if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    named = smallest_reachable(docs, links)
    return {i: (len(sets[i]), named[i]) for i in docs}


def kept_after_repeats(docs: dict[int, str | None], length: int = 100) -> dict[int, tuple]:
    """n_bytes, n_removed, n_spans and kept_sha256 by doc_id, string by string."""
    seen, out = set(), {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            string = data[k:k + length]
            if string in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    return out


def kept_after_passages(docs: dict[int, str | None], length: int = 50) -> dict[int, tuple]:
    """n_words, n_removed and kept_sha256 by doc_id, window by window."""
    seen, out = {}, {}
    for i in sorted(docs):
        words = WORD.findall((docs[i] or "").encode())
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if seen.setdefault(hashlib.md5(b" ".join(words[k:k + length])).digest(), i) < i:
                gone[k:k + length] = [True] * length
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        out[i] = len(words), sum(gone), hashlib.sha256(kept).hexdigest()
    return out


def vector_components(rows: list[tuple[int, list | None, int | None]], least_cosine: float) -> dict[int, tuple[int, int]]:
    """n_links and component_id by vec_id."""
    sound = [(i, np.array(v, float), label) for i, v, label in rows
             if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = []
    for label in {x[2] for x in sound}:
        own = [x for x in sound if x[2] == label]
        vectors = np.array([v / np.linalg.norm(v) for _, v, _ in own])
        links += [(own[a][0], own[b][0]) for a, b in zip(*np.nonzero(np.triu(vectors @ vectors.T >= least_cosine, 1)))]
    named = smallest_reachable([i for i, _, _ in rows], links)
    return {i: (sum(i in pair for pair in links), named[i]) for i, _, _ in rows}
