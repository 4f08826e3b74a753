"""Plain Python versions of the operators, to compare with on small tables."""

import collections
import hashlib
import itertools
import math
import re
import zlib

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contaminated(docs, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = word.findall(low(text))
        m = min(10, len(w))
        for i in range(len(w) - m + 1 if w else 0):
            windows[tuple(w[i : i + m])].add("" if item is None else str(item))
    out = []
    for doc, text in docs:
        w, hit, found = word.findall(low(text)), set(), set()
        for m in {len(k) for k in windows}:
            for i in range(len(w) - m + 1):
                if own := windows.get(tuple(w[i : i + m])):
                    hit.update(range(i, i + m))
                    found |= own
        out.append((doc, len(w), len(hit), sorted(found)))
    return out


def kept_lines(docs):
    holders = collections.defaultdict(set)
    key = lambda line: low(line.strip(SPACE))
    order = lambda doc: (doc is not None, doc)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    drop = lambda doc, k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k], key=order) != doc
    return [(doc, "\n".join(x for x in (text or "").split("\n") if not drop(doc, key(x)))) for doc, text in docs]


def fingerprint(text):
    w = WORD.findall(low(text))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(docs):
    prints = [fingerprint(t) for _, t in docs]
    root = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    ids = collections.defaultdict(list)
    for i, (doc, _) in enumerate(docs):
        ids[root[i]].append(doc)
    return [(d, min((x for x in ids[root[i]] if x is not None), default=None)) for i, (d, _) in enumerate(docs)]


def statistics(text):
    text = text or ""
    w, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    inside = {i + j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def base_scores(docs, taught):
    tokens = [(d, [*WORD.findall(low(t)), None]) for d, t in docs]
    c = collections.Counter(w for d, ws in tokens if taught(d) for w in ws)
    n = sum(c.values()) + len(c) + 1
    return [(d, len(ws), sum(c[w] > 0 for w in ws), sum(math.log10((c[w] + 1) / n) for w in ws)) for d, ws in tokens]


def archived(pages):
    data = [(p, (h or "").encode()) for p, h in pages]
    keeper = {}
    for p, h in data:
        keeper[h] = max(p, keeper.get(h, p)) if len(h) >= 1000 else None
    revisits = lambda p, h: keeper[h] not in (None, p)
    return [
        (p, len(h), hashlib.sha1(h).hexdigest(), "revisit" if revisits(p, h) else "response", keeper[h] if revisits(p, h) else None)
        for p, h in data
    ]


def crc(number):
    return zlib.crc32(str(number).encode())


def infilled(doc, text, seed=7):
    """The example of one document: its parts by plain slicing, and the form."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(k in text for k in ("<P>", "<S>", "<M>")):
        return text, "plain", len(units), None, None
    if h[3] % 100 < 50:
        return f"<S>{s}<P>{p}<M>{m}", "spm", len(units), len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", "psm", len(units), len(p), len(m)


def repeats(docs):
    """Per row: the id that keeps its text, how many share it, and the text's digest."""
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).digest()
    held = collections.defaultdict(list)
    for doc, text in docs:
        held[digest(text)].append(doc)
    keeper = {k: min((d for d in v if d is not None), default=None) for k, v in held.items()}
    return [(doc, keeper[d], len(held[d]), d) for doc, text in docs for d in [digest(text)]]


def alignments(texts, a, b, a_bytes, b_bytes):
    """Tokens, groups, best links and link counts of each text, token by token."""
    found = []
    for text in texts:
        x, y = (a(" " + text), b(text)) if text else ([], [])
        raw = (" " + text).encode() if text else b""
        if b"".join(map(a_bytes.__getitem__, x)) != raw or b"".join(map(b_bytes.__getitem__, y)) != raw:
            x, y = [], []
        ends = [list(itertools.accumulate(len(size[i]) for i in ids)) for ids, size in ((x, a_bytes), (y, b_bytes))]
        groups, links, start = [], [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            own = [[i for i, e in zip(ids, es) if start < e <= end] for ids, es in zip((x, y), ends)]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
            start = end
        found.append((len(x), len(y), links, ";".join(groups)))
    count = collections.Counter(link for f in found for link in f[2])
    best = collections.defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    return [(n, m, len(ls), sum(count[l] == best[l[1]] for l in ls), sum(count[l] for l in ls), g) for n, m, ls, g in found]
