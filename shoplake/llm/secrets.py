"""Find credentials in whole texts by known shapes and by entropy.

Known shapes are assignments to a credential's name, access key ids and long hexadecimal
strings. Other long strings are judged by the Shannon entropy of a window sliding over
them, with a threshold per character class; the window's counts are updated as it moves.
Strings on the allow-list are left alone.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shoplake.llm.batches import with_results

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX_BYTES = bytes(49 if chr(c) in "0123456789abcdef" else 32 for c in range(256))
_WORD = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-")
_WORD_BYTES = bytes(49 if chr(c) in _WORD else 32 for c in range(256))


@dataclass(frozen=True)
class EntropyRule:
    """Window length, and per character class (narrowest first) the bits per character that make a secret."""

    window: int = 24
    classes: tuple[tuple[str, float], ...] = (("0123456789", math.inf), ("0123456789abcdefABCDEF", 3.0), ("".join(sorted(_WORD)), 4.0))
    # Words joined by marks, paths, and UUIDs are no secrets.
    allowed: tuple[str, ...] = (r"[A-Za-z]*(?:[-_/=+][A-Za-z]*)+", r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def highest_entropy(text: str, window: int) -> float:
    """The largest Shannon entropy, in bits per character, of any window of ``text``."""
    window = min(window, len(text))
    if not window:
        return 0.0
    weight = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    counts: dict[str, int] = {}
    total = least = 0.0
    for i, c in enumerate(text):
        if i >= window:
            gone = text[i - window]
            n = counts[gone]
            counts[gone] = n - 1
            total += weight[n - 1] - weight[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += weight[n + 1] - weight[n]
        if i == window - 1 or i >= window and total < least:
            least = total
    return math.log2(window) - least / window


def _outside(start: int, end: int, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of a span that no known span (sorted by start) covers."""
    parts = []
    for s, e in known:
        if s < end and start < e:
            if start < s:
                parts.append((start, s))
            start = e
    return [*parts, (start, end)] if start < end else parts


def find_secrets(raw: bytes, rule: EntropyRule = EntropyRule()) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start, then by the order of ``KINDS``."""
    low = raw.lower()
    named = any(name in low for name in _NAMES)
    access = b"AKIA" in raw
    hexed = b"1" * 16 in raw.translate(_HEX_BYTES)
    long = b"1" * rule.window in raw.translate(_WORD_BYTES)
    if not (named or access or hexed or long):
        return []
    text = raw.decode()
    spans = [("assign", *m.span()) for m in (_ASSIGN.finditer(text) if named else ()) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in (_ACCESS.finditer(text) if access else ()) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in (_HEX.finditer(text) if hexed else ())]
    if long:
        known = sorted((s, e) for _, s, e in spans)
        allowed = lambda found: any(re.fullmatch(a, found) for a in rule.allowed)

        def random(found: str) -> bool:
            needed = next(bits for letters, bits in rule.classes if set(letters).issuperset(found))
            return needed < math.inf and not allowed(found) and highest_entropy(found, rule.window) >= needed

        for m in re.finditer(r"[A-Za-z0-9+/=_-]{%d,}" % rule.window, text):
            if allowed(m[0]):
                continue
            # A known shape may cover only a part of a secret: what is left is judged together, then apart.
            parts = _outside(*m.span(), known)
            rest = "".join(text[start:end] for start, end in parts)
            whole = len(rest) >= rule.window and random(rest)
            spans += [("entropy", start, end) for start, end in parts if whole or random(text[start:end])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, column: str = "text", rule: EntropyRule = EntropyRule()) -> DataFrame:
    """``docs`` with ``secrets``: an array of (``kind``, ``start``, ``end``), empty for clean, empty and NULL texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    make = lambda: lambda texts: [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, rule)] for t in texts], kind)]
    fields = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    return with_results(docs, column, [StructField("secrets", ArrayType(fields))], make)


def mask_secrets(docs: DataFrame, column: str = "text", mask: str = "[SECRET]", rule: EntropyRule = EntropyRule()) -> DataFrame:
    """``docs`` with every secret in ``column`` replaced by ``mask``; texts without one stay as they are, NULL becomes empty."""
    def masked(raw: bytes) -> str:
        spans = find_secrets(raw, rule)
        text, out, at = raw.decode(), [], 0
        for _, start, end in spans:
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]])
    order = docs.columns
    done = with_results(docs, column, [StructField(column, StringType())], lambda: lambda texts: [pa.array(map(masked, texts), pa.string())])
    return done.select(*order)
