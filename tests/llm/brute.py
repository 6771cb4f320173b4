"""Plain versions of the operators' results, one row or pair at a time."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import xxhash

BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(nodes, links) -> dict:
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def fingerprint(text, size=4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash(rows, bits=4) -> set:
    """``rows``: pairs of id and text."""
    prints = {i: fingerprint(t) for i, t in rows}
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    links = []
    for n, value in enumerate(values):
        near = np.flatnonzero(np.bitwise_count(values[n + 1:] ^ value) <= bits) + n + 1
        links += [(ids[n], ids[m]) for m in near]
    found = components(ids, links)
    return {(i, f"{prints[i]:016x}", found[i]) for i in ids}


def shared_lines(rows, documents=3, chars=20) -> set:
    holders = defaultdict(set)
    split = {i: (t or "").split("\n") for i, t in rows}
    for i, lines in split.items():
        for line in lines:
            holders[ascii_lower(line.strip(BLANKS))].add(i)
    out = set()
    for i, lines in split.items():
        kept = [x for x in lines if len(k := ascii_lower(x.strip(BLANKS))) < chars or len(holders[k]) < documents or max(holders[k]) == i]
        out.add((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def vector_links(rows, threshold=0.93) -> set:
    """``rows``: id, vector and label."""
    def usable(v):
        return v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    good = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), c) for i, v, c in rows if usable(v) and c is not None]
    links = [(i, j) for n, (i, v, c) in enumerate(good) for j, w, d in good[n + 1:] if c == d and len(v) == len(w) and v @ w >= threshold]
    found = components([i for i, *_ in rows], links)
    count = defaultdict(int)
    for i, j in links:
        count[i] += 1
        count[j] += 1
    return {(i, count[i], found[i], found[i] == i) for i, *_ in rows}


def best_products(rows, every=20, k=20, scale=64) -> set:
    good = [(i, np.floor(np.array(v, float) * scale)) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for q, v in good:
        if q % every == 0:
            scores = sorted((-int(v @ w), i) for i, w in good if i != q)[:k]
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    return out


def known_secrets(text) -> list:
    text = text or ""
    names = "(" + "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key")) + ")"
    assign = names + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def piece_checksums(tokenizer, rows, length=1024, end_id=2) -> set:
    out = set()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        first = len(ids) % length or length
        cuts = [0, *range(first, len(ids) + 1, length)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
            out.add((i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    return out
