"""Plain Python versions of the text operators, small and slow, to compare results with."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache

SPACE = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def shingles(text, size=5):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def classes(docs):
    """doc_id -> (shingles, smallest linked doc_id, links to different sets) by comparing every pair."""
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    having = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            having[x].append(i)
    linked = defaultdict(set)
    shared = Counter((a, b) for ids in having.values() for k, a in enumerate(ids) for b in ids[:k])
    for (a, b), n in shared.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            x, y = sorted((find(a), find(b)))
            root[y] = x
            if sets[a] != sets[b]:
                linked[a].add(frozenset(sets[b]))
                linked[b].add(frozenset(sets[a]))
    return {i: (len(s), find(i), len(linked[i])) for i, s in sets.items()}


def quality(text):
    w = words(text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def luhn(digits):
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if k % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text) if good(m[0])] for k, (p, good) in rules.items()}


def contamination(text, items, size=13):
    cut = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) if w]
    w, hit, found = cut(text), set(), set()
    where = defaultdict(list)
    for i, x in enumerate(w):
        where[x].append(i)
    for item, body in items:
        own = cut(body)
        n = min(size, len(own))
        for k in range(len(own) - n + 1 if own else 0):
            window = own[k:k + n]
            for i in where.get(window[0], ()):
                if w[i:i + n] == window:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    ids = sorted(found)
    return (len(w), len(hit), len(ids), sha(",".join(ids)), len(hit) > 0 and 20 * len(hit) >= len(w))


def without_repeats(docs, size=35):
    """doc_id -> (words, removed, kept text)."""
    texts = {i: words(t) for i, t in docs}
    seen = Counter(tuple(w[k:k + size]) for w in texts.values() for k in range(len(w) - size + 1))
    out = {}
    for i, w in texts.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if seen[tuple(w[k:k + size])] > 1:
                gone.update(range(k, k + size))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def unigram_scores(docs, held_out):
    """doc_id -> (tokens, known tokens, training tokens, score) of a word model with add-one."""
    tokens = {i: words((t or "").translate(LOWER)) + [None] for i, t in docs}
    counts = Counter(x for i, w in tokens.items() if not held_out(i) for x in w)
    total, distinct = sum(counts.values()), len(counts)
    return {i: (len(w), sum(counts[x] > 0 for x in w), total,
                sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w)) for i, w in tokens.items()}


def context_scores(docs, held_out, depth):
    """doc_id -> log10 probability under prediction by partial matching over bytes."""
    texts = {i: b"\0" * depth + (t or "").translate(LOWER).encode() + b"\0" for i, t in docs}
    followers = {}
    for i, t in texts.items():
        for at in range(depth, len(t)) if not held_out(i) else ():
            for size in range(depth + 1):
                followers.setdefault(t[at - size:at], Counter())[t[at]] += 1

    @cache
    def share(context, byte):
        seen = followers.get(context, {})
        lower = (lambda b: share(context[1:], b)) if context else (lambda b: 1 / 256)
        if not seen:
            return lower(byte)
        everything = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / everything
        return len(seen) / everything * lower(byte) / (1 - sum(lower(b) for b in seen))

    return {i: sum(math.log10(share(t[at - depth:at], t[at])) for at in range(depth, len(t))) for i, t in texts.items()}
