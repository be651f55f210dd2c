"""Small corpora for the text operators, and plain single-machine versions of their results."""

import hashlib
import random
import re

import xxhash

WORDS = "river stone cloud amber quiet signal copper meadow winter harbor lantern violet engine saddle orchard timber".split()
SCHEMA = "text string, doc_id bigint, spans string, gram int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def made_up_documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """(text, doc_id, spans, gram): shared passages, copies, near copies and odd rows; the last two columns clash with inner names."""
    rng = random.Random(seed)
    passages = [sentence(rng, k) for k in (12, 25, 40, 90)]
    texts: list[str | None] = []
    for _ in range(n):
        parts = [sentence(rng, rng.randrange(1, 80))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice(passages), sentence(rng, rng.randrange(0, 20))]
        texts.append(rng.choice([" ", "  ", "\n", "\t"]).join(parts))
    texts += [None, "", " ", "one", texts[3], texts[3], texts[5] + " tail", "a" * 200, "a" * 200, "a " * 120, "ñandú é 😀 " * 30, "x" + "é" * 60, "y" + "é" * 60]
    texts.append(" ".join([passages[3], sentence(rng, 5), passages[3]]))
    rows = [(t, i * 3, "s", i % 3) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def by_id(rows: list[tuple]) -> list[tuple[int, str]]:
    return sorted((r[1], r[0] or "") for r in rows)


def runs(marked: list[bool]) -> int:
    return sum(m and not (i and marked[i - 1]) for i, m in enumerate(marked))


def without_repeated_bytes(docs: list[tuple[int, str]], window: int = 50) -> dict:
    first: dict[bytes, int] = {}
    for doc, text in docs:
        data = text.encode()
        for i in range(len(data) - window + 1):
            first.setdefault(data[i : i + window], doc)
    out = {}
    for doc, text in docs:
        data = text.encode()
        cut = [False] * len(data)
        for i in range(len(data) - window + 1):
            if first[data[i : i + window]] < doc:
                cut[i : i + window] = [True] * window
        kept = bytes(b for b, c in zip(data, cut, strict=True) if not c)
        out[doc] = (len(data), sum(cut), runs(cut), hashlib.sha256(kept).hexdigest())
    return out


def without_repeated_words(docs: list[tuple[int, str]], window: int = 20) -> dict:
    seen: set[tuple] = set()
    out = {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        cut = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                cut[i : i + window] = [True] * window
            seen.add(key)
        kept = " ".join(w for w, c in zip(words, cut, strict=True) if not c)
        out[doc] = (len(words), sum(cut), hashlib.sha256(kept.encode()).hexdigest())
    return out


def simhash(text: str, size: int = 4) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    """Smallest key reachable over fingerprints at most ``max_bits`` apart."""
    out: dict[int, int] = {}
    for start in sorted(prints):
        if start in out:
            continue
        out[start], todo = start, [start]
        while todo:
            a = todo.pop()
            for b in prints:
                if b not in out and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    out[b] = start
                    todo.append(b)
    return out


def edited(docs: list[tuple[int, str]]) -> dict:
    """(code points, digest of the text whose last half is the next document's beginning)."""
    out = {}
    for i, (doc, text) in enumerate(docs):
        half = len(text) // 2
        new = text[: len(text) - half] + docs[(i + 1) % len(docs)][1][:half]
        out[doc] = (len(text), hashlib.sha256(new.encode()).hexdigest())
    return out


def known_secrets(text: str) -> tuple:
    """(assigned, access, hex, digest of the spans) by the three known forms."""
    found = []
    for m in re.finditer(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        if len(m[1]) >= 6:
            found.append((m.start(), 0, m.end()))
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    names = ("assign", "access", "hex")
    listed = ",".join(f"{names[k]}:{s}:{e}" for s, k, e in sorted(found))
    return (*(sum(k == i for _, k, _ in found) for i in range(3)), hashlib.sha256(listed.encode()).hexdigest())
