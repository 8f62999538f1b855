"""Plain-Python versions of corpus operators, for small inputs."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def similar_groups(docs, words, percent):
    """{doc_id: smallest id reachable} over every pair of documents."""
    sets = {}
    for key, text in docs:
        found = WORD.findall(ascii_lower(text))
        sets[key] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def without_repeats(docs, window):
    """{doc_id: (words, removed, kept text)} for documents with distinct ids."""
    seen, out = set(), {}
    for key, text in sorted(docs):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            held = tuple(words[i:i + window])
            if held in seen:
                gone[i:i + window] = [True] * window
            seen.add(held)
        out[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def phrases(docs, min_count, top, covered_percent):
    """Per language the ranked phrases of two to four words: (lang, rank, phrase, count, left, right, words, score)."""
    counts = {}
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        total, scored = sum(c for p, c in found.items() if len(p) == 1), []
        frequent = {p: c for p, c in found.items() if len(p) > 1 and c >= min_count}
        for p, a in frequent.items():
            if any(100 * c >= covered_percent * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, c in frequent.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out
