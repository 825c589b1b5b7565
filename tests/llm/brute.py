"""Plain Python versions of the corpus operators' exact rules, to compare results with."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def equal_texts(rows):
    """{doc_id: (keep_id, group_size, kept, sha256)} for (doc_id, text) rows."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[lower(text)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}


PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]


def license_phrases(text):
    """(n_words, n_base, first_word, last_word, base_labels)."""
    words = WORD.findall(lower(text))
    found = [(i, label) for phrase, label in PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in found]
    return (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))


def size_and_crc(text):
    data = (text or "").encode()
    return len(data) + 8, zlib.crc32(data)


def mix_targets(sizes, weights=(1, 2, 3)):
    """{source: target words} by handing out and resharing until no target exceeds its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 3 * sizes[s]:
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


def frequent_lines_dropped(rows, least=10):
    """{doc_id: (n_lines, n_dropped, sha256 of the rest)} for (doc_id, text) rows."""
    key = lambda line: lower(line.strip(SPACE))
    held = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")})
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or held[key(x)] < least]
        out[i] = len(lines), len(lines) - len(kept), sha256("\n".join(kept))
    return out


def contamination(rows, items, window=13):
    """{doc_id: (n_words, n_hit, n_items, sha256 of item ids, contaminated)}."""
    grams = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            grams[tuple(words[i:i + n])].add(str(item))
    lengths = sorted({len(g) for g in grams})
    out = {}
    for i, text in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if (got := grams.get(tuple(words[k:k + n]))):
                    hit.update(range(k, k + n))
                    found |= got
        out[i] = len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(words)
    return out


SECRETS = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]+", 32),
]


def secret_spans(text):
    """[(start, kind number, end)] of the fixed patterns."""
    found = []
    for k, (kind, pattern, least) in enumerate(SECRETS):
        for m in re.finditer(pattern, text or "", re.ASCII | (re.IGNORECASE if kind == "assign" else 0)):
            if len(m.group(2 if kind == "assign" else 0)) >= least:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def shingles(text, n=5):
    words = WORD.findall(lower(text))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def similar_pairs(rows, least=0.8):
    """Pairs of ids whose texts share at least ``least`` of their shingles."""
    sets = [(i, shingles(t)) for i, t in rows]
    out = set()
    for a in range(len(sets)):
        for b in range(a):
            (i, x), (j, y) = sets[a], sets[b]
            if x and y and min(len(x), len(y)) >= least * max(len(x), len(y)):
                if len(x & y) >= least * len(x | y):
                    out.add((min(i, j), max(i, j)))
    return out


def manifest(rows, fanout=3):
    """(root, {doc_id: (leaf, subroot, proof_sha256)}) for (doc_id, source, lang, n_chars, text) rows with distinct ids."""
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"

    def tree(leaves):
        """The root of the leaves, and the digests beside the path of each."""
        paths, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
        while len(level) > 1:
            runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
            for path, at in zip(paths, places):
                path += [x for k, x in enumerate(runs[at // fanout]) if k != at % fanout]
            level, places = [sha256("".join(run)) for run in runs], [at // fanout for at in places]
        return level[0], paths

    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[1]].append((row[0], sha256("".join(map(framed, row)))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in groups[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return root, {i: (leaf, trees[s][0], sha256("".join(path + over)))
                  for s, over in zip(order, above) for (i, leaf), path in zip(groups[s], trees[s][1])}


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def personal_spans(text):
    """[(start, kind number, end)] of the fixed patterns."""
    def holds(kind, found):
        digits = [int(d) for d in found if d.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    return sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PERSONAL)
                  for m in re.finditer(pattern, text or "") if holds(kind, m[0]))
