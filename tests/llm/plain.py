"""Plain Python versions of the corpus jobs' exact columns, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash

LOWER = {c: c + 32 for c in range(65, 91)}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def sha(s: str) -> str:
    return hashlib.sha256(s.encode()).hexdigest()


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def licenses(text):
    w = terms(text)
    hits = [(k, label) for words, label in PHRASES.items() for k in range(len(w))
            if w[k: k + len(words.split())] == words.split()]
    at = [k for k, _ in hits]
    return len(w), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def contamination(docs, bench, window=13):
    windows = {}
    for item, text in bench:
        w = terms(text)
        for k in range(max(len(w) - window, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k: k + window]), set()).add(str(item))
    lengths = {len(x) for x in windows}
    out = {}
    for i, text in docs:
        w, hit, items = terms(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                found = windows.get(tuple(w[k: k + n]))
                if found:
                    hit.update(range(k, k + n))
                    items |= found
        out[i] = (len(w), len(hit), len(items), sha(",".join(sorted(items))), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def line_dedup(docs):
    def key(x):
        return x.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    held = {}
    for i, text in docs:
        for x in (text or "").split("\n"):
            if len(key(x)) >= 20:
                held.setdefault(key(x), set()).add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < 3 or max(held[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def personal_data(text):
    text = text or ""

    def luhn(d):
        return sum(sum(divmod(2 * int(c), 10)) if k % 2 else int(c) for k, c in enumerate(reversed(d))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    spans = [[f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if ok(m[0])] for k, p, ok in kinds]
    return *map(len, spans), sha(",".join(sum(spans, [])))


def fingerprint(text):
    w = WORD.findall((text or "").translate(LOWER))
    parts = [" ".join(w[k: k + 3]) for k in range(max(len(w) - 2, 1))] if w else []
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(prints, bits=2):
    """Smallest id reachable through fingerprints at most ``bits`` apart; ``prints`` maps id to fingerprint."""
    ids = sorted(prints)
    f = np.array([prints[i] for i in ids], dtype=np.uint64)
    label = np.full(len(ids), -1)
    for k in range(len(ids)):
        front = [k] if label[k] < 0 else []
        while front:
            q = front.pop()
            label[q] = k
            near = np.flatnonzero((np.bitwise_count(f ^ f[q]) <= bits) & (label < 0))
            label[near] = k
            front.extend(near.tolist())
    return {i: ids[label[k]] for k, i in enumerate(ids)}


def quality(text):
    text = text or ""
    w = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    at = {}
    for k in range(len(w) - 2):
        at.setdefault(tuple(w[k: k + 3]), []).append(k)
    repeated = {p for ks in at.values() if len(ks) > 1 for k in ks for p in (k, k + 1, k + 2)}
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed)


def size(text):
    return len(WORD.findall(text or ""))
