"""Plain-Python renderings of the text operators, one document or pair at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of assignments, access keys and hexadecimal keys, by start and kind."""
    rules = [
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    found = []
    for rank, (kind, pattern, group, least) in enumerate(rules):
        flags = re.IGNORECASE | re.ASCII if kind == "assign" else 0
        for m in re.finditer(pattern, text or "", flags):
            if len(m[group]) >= least:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def simhash(text: str | None, width: int = 3) -> int:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable from each id over pairs of values within ``radius`` bits."""
    parent = {i: i for i in values}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(values)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if (values[a] ^ values[b]).bit_count() <= radius:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def url_judgement(url: str | None, rules: list[tuple[str, str]]) -> tuple[str, str, str | None, str | None]:
    """Host, path, longest fitting site rule and its verdict."""
    host = path = ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
        host, slash, tail = rest.partition("/")
        host, path = re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + tail
    best = None
    for verdict, rule in rules:
        site, slash, tail = rule.partition("/")
        if (host == site or host.endswith(f".{site}")) and path.startswith(slash + tail):
            if best is None or len(rule) > len(best[1]):
                best = (verdict, rule)
    return host, path, best and best[1], best and best[0]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(n - 1 for n in Counter(lines).values()),
        len(covered),
    )


def token_pieces(ids: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, checksum) of a document's ids, the end id 1 included."""
    ids = [*ids, 1]
    return [
        (k, s, len(ids[s : s + capacity]), zlib.crc32(np.array(ids[s : s + capacity], "<u4").tobytes()))
        for k, s in enumerate(range(0, len(ids), capacity))
    ]


def nearest(vectors: dict[int, list[float]], query: int, k: int) -> list[tuple[int, float]]:
    """The k largest cosines to a query, ties to smaller ids."""
    q = np.array(vectors[query], float)
    scored = []
    for i, v in vectors.items():
        v = np.array(v, float)
        if i != query:
            scored.append((-float((v * q).sum() / (np.sqrt((v * v).sum()) * np.sqrt((q * q).sum()))), i))
    return [(i, -s) for s, i in sorted(scored)[:k]]


def passages(docs: list[tuple], benchmark: list[tuple], window: int) -> dict:
    """(words, hit words, item names, longest match) of each document by its id."""

    def words(text: str | None) -> list[str]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)

    found = {}
    items = [(name, words(text)) for name, text in benchmark]
    for key, text in docs:
        said, hit, names, longest = words(text), set(), set(), 0
        for name, item in items:
            least = min(window, len(item))
            for a in range(len(said)):
                for b in range(len(item) - least + 1 if item else 0):
                    size = 0
                    while said[a + size : a + size + 1] == item[b + size : b + size + 1] != []:
                        size += 1
                    if size >= least:
                        hit |= set(range(a, a + size))
                        names.add(str(name))
                        longest = max(longest, size)
        found[key] = (len(said), sorted(hit), sorted(names), longest)
    return found


def prefix_trie(turns: list[tuple], base: Callable[[int], int], head: Callable[[int], int]) -> list[tuple]:
    """Every node of the trie over (conversation, turn, role, text) rows, rebuilt in full."""
    own = defaultdict(list)
    for c, turn, role, text in turns:
        own[c].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [(role, text) for _, _, role, text in sorted(rows)] for c, rows in own.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, rows in said.items():
        whole = tuple(said.get(base(c), [])[: head(c)] + rows[head(c) :])
        ends[whole].append(c)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(c)
            if depth:
                children[whole[: depth - 1]].add(whole[:depth])
    nodes = []
    for top, held in members.items():
        below = [s for s in members if s[: len(top)] == top]
        saved = sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)
        parent = min(members[top[:-1]]) if top else None
        ids = hashlib.sha256(",".join(map(str, sorted(ends[top]))).encode()).hexdigest()
        leaves = sum(not children[s] for s in below)
        nodes.append((min(held), len(top), parent, len(held), len(children[top]), leaves, saved, ids))
    return nodes


def hard_negatives(rows: list[tuple], anchors: set[int], positives: int, negatives: int) -> list[tuple]:
    """(anchor, positive, rank, negative, both scores) over (id, label, vector) rows, by comparing all."""
    sound = []
    for key, label, vector in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            sound.append((key, label, [math.floor(256 * x) for x in vector]))
    found = []
    for anchor, own, vector in sound:
        if anchor not in anchors:
            continue
        scored = [(sum(map(int.__mul__, vector, v)), k, label) for k, label, v in sound if k != anchor]
        scored.sort(key=lambda x: (-x[0], x[1]))
        for high, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [s for s in scored if s[2] != own and 50 * high <= 100 * s[0] <= 95 * high]
            found += [(anchor, positive, i, k, high, low) for i, (low, k, _) in enumerate(fits[:negatives], 1)]
    return found
