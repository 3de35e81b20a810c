"""Find and mask personal data: e-mail and IP addresses, payment cards and phone numbers.

Plain patterns find the usual forms.  A character tagger (bidirectional LSTM
with a conditional random field) adds forms that the patterns miss, such as
phone numbers without a country code.  It learns from spans that are labelled by
construction: invented values of each kind, written in many ways into passages
of the corpus.  Personal data of these kinds holds a digit or an @, so only the
surroundings of those characters are tagged; overlapping windows cover them, and
each character takes the tag of the window in whose middle it lies.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custlake.llm.batches import id_and_text, map_parts
from custlake.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")

BLOCK, MARGIN = 48, 24
WINDOW = BLOCK + 2 * MARGIN
OWN_SYMBOLS = "@.+-() _%:/\"'=,\n$#"
Span = tuple[int, int, str]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(c) * (2 if k % 2 else 1) for k, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_address(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdigit() and len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) in code points, by start and then in the order of KINDS."""
    found = []
    at = done = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and BEFORE_AT.match(text, start - 1):
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            found.append((start, match.end(), "email"))
            done = match.end()
        at = max(at + 1, done)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if is_address(m[0])]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 14 <= len(n := digits(m[0])) <= 19 and passes_luhn(n)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def symbols(text: str) -> np.ndarray:
    """Number of each character's sort: 0 other, 1 digit, 2 small letter, 3 capital, then marks of their own."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    out = np.zeros(len(points), dtype=np.int64)
    out[(points >= 48) & (points < 58)] = 1
    out[(points >= 97) & (points < 123) | (points >= 0xDF)] = 2
    out[(points >= 65) & (points < 91)] = 3
    for k, c in enumerate(OWN_SYMBOLS):
        out[points == ord(c)] = 4 + k
    return out


def invented(random: np.random.Generator) -> tuple[str, int]:
    """A made-up value and its kind's number in KINDS, or -1 for what only looks like personal data."""
    number = lambda n: "".join(map(str, random.integers(0, 10, n)))
    word = lambda: "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), random.integers(2, 10)))
    one_of = lambda *options: options[random.integers(len(options))]
    kind = int(random.integers(-1, 4))
    if kind == 0:
        host = ".".join([word() for _ in range(random.integers(1, 3))] + [one_of("com", "org", "net", "example")])
        return one_of(word(), f"{word()}.{word()}", f"{word()}{number(2)}", f"{word()}.{number(2)}") + one_of("@", "@", " @ ") + host, kind
    if kind == 1:
        return ".".join(str(x) for x in random.integers(0, 256, 4)), kind
    if kind == 2:
        mark, own = one_of("", "", " ", "-"), number(15)
        own += next(c for c in "0123456789" if passes_luhn(own + c))
        return mark.join(own[k : k + 4] for k in range(0, 16, 4)), kind
    if kind == 3:
        a, b, c = number(3), number(3), number(4)
        return one_of(f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{number(2)} {a} {b} {c}", f"{a}.{b}.{c}"), kind
    code = "".join(random.choice(list("0123456789abcdef"), random.integers(12, 41)))
    year = f"{random.integers(1900, 2100)}"
    return one_of(f'token = "{code}"', code, year, f"{year}-{number(2)}-{number(2)}", f"{number(1)}.{number(1)}", f"${number(2)}.{number(2)}", number(3), f"{number(2)}:{number(2)}"), -1


def lessons(passages: list[str], steps: int, size: int, seed: int):
    """Batches of windows with their tags: 0 outside, then begin and inside of each kind."""
    random = np.random.default_rng(seed)
    passages = [p for p in passages if len(p) >= WINDOW and not TELLING.search(p)] or ["lorem ipsum dolor sit amet " * 8]
    for _ in range(steps):
        rows, tags = [], []
        for _ in range(size):
            passage = passages[random.integers(len(passages))]
            start = random.integers(0, len(passage) - WINDOW + 1)
            left, (value, kind) = int(random.integers(0, WINDOW - 8)), invented(random)
            before = passage[start : start + left]
            before = before[: before.rfind(" ") + 1] if " " in before else ""
            text = before + value + ["", ".", ",", " "][random.integers(4)] + " " + passage[start:]
            own = np.zeros(len(text), dtype=np.int64)
            if kind >= 0:
                own[len(before) : len(before) + len(value)] = 2 * kind + 2
                own[len(before)] = 2 * kind + 1
            rows.append(symbols(text)[:WINDOW])
            tags.append(own[:WINDOW])
        yield np.stack(rows, 1), np.stack(tags, 1)


def train(docs: DataFrame, passages: int = 300, steps: int = 250, batch: int = 48, seed: int = 7) -> Tagger:
    """Train the tagger on invented values written into at most ``passages`` passages of the corpus.

    The passages (400 characters each, from the documents with the lowest hash
    of their id) only lend their language; the labelled spans are the values.
    """
    # A hash leaves some 20 times as many passages as needed, so that tasks have little to send.
    range_ = 1 << 60
    share = min(range_, 20 * passages * range_ // max(1, docs.count()))
    place = F.xxhash64("doc_id")
    sample = id_and_text(docs).where(F.pmod(place, F.lit(range_)) < share).select(place.alias("place"), F.substring("text", 1, 400).alias("text"))
    texts = [r["text"] for r in sample.orderBy("place", "text").limit(passages).collect()]
    tagger = Tagger.new(4 + len(OWN_SYMBOLS), 2 * len(KINDS) + 1, seed=seed)
    tagger.fit(lessons(texts, steps, batch, seed))
    return tagger


def plausible(text: str, kind: str) -> bool:
    """Whether a tagged span can be what the tagger takes it for."""
    number = digits(text)
    if kind == "email":
        return re.fullmatch(r"[^\s@]+ ?@ ?[^\s@]+\.[^\s@]+", text) is not None
    if kind == "ip":
        return is_address(text)
    if kind == "card":
        return 14 <= len(number) <= 19 and passes_luhn(number)
    return 10 <= len(number) <= 15 and re.fullmatch(r"[+(]?[0-9][ ().0-9-]+[0-9]", text) is not None


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    where, windows = [], []
    for k, text in enumerate(texts):
        blocks = {m.start() // BLOCK + step for m in TELLING.finditer(text) for step in (-1, 0, 1)}
        for block in sorted(b for b in blocks if 0 <= b * BLOCK < len(text)):
            start = block * BLOCK - MARGIN
            window = symbols(text[max(0, start) : start + WINDOW])
            where.append((k, block))
            windows.append(np.pad(window, (max(0, -start), WINDOW - len(window) - max(0, -start)), constant_values=4 + OWN_SYMBOLS.index("\n")))
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    tags = np.concatenate([tagger.tag(np.stack(windows[i : i + 2048], 1)) for i in range(0, len(windows), 2048)], 1)[MARGIN : MARGIN + BLOCK].T
    place = np.array([k * (1 << 40) + b * BLOCK for k, b in where])[:, None] + np.arange(BLOCK)
    place, tags = place.ravel(), tags.ravel()
    place, tags = place[tags > 0], tags[tags > 0]
    kind = (tags - 1) // 2
    opens = np.r_[True, (np.diff(place) != 1) | (np.diff(kind) != 0) | (tags[1:] % 2 == 1)] if len(tags) else np.empty(0, bool)
    firsts = np.flatnonzero(opens)
    for first, last in zip(firsts, np.r_[firsts[1:], len(tags)] - 1):
        k, start = divmod(int(place[first]), 1 << 40)
        end = start + int(last - first) + 1
        name = KINDS[kind[first]]
        if plausible(texts[k][start:end], name):
            found[k].append((start, end, name))
    return found


def all_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, str, bool]]]:
    """Pattern spans, and tagged ones that touch none of them; the last field tells a pattern's."""
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger)):
        plain = pattern_spans(text) if TELLING.search(text) else []
        more = [s for s in tagged if all(s[1] <= p[0] or s[0] >= p[1] for p in plain)]
        both = [(*s, True) for s in plain] + [(*s, False) for s in more]
        out.append(sorted(both, key=lambda s: (s[0], KINDS.index(s[2]))))
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id and ``spans`` of every document: kind, start, end (code points, end exclusive), by_pattern.

    Spans are in order of their start.  A missing or empty text has none.  Every
    row gives one row, and columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = all_spans(part.column("text").to_pylist(), shared.value)
        rows = [[{"kind": k, "start": a, "end": b, "by_pattern": p} for a, b, k, p in each] for each in found]
        return pa.record_batch([part.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "spans"])

    return map_parts(id_and_text(docs), work, "doc_id long, spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>")


def mask(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of spans that overlap, the first counts for both."""
    out, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = StructType(docs.schema.fields)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column("text").to_pylist()
        found = all_spans([t or "" for t in texts], shared.value)
        masked = pa.array([mask(t, s) if s else t for t, s in zip(texts, found)], pa.string())
        return pa.record_batch([masked if n == "text" else part.column(n) for n in schema.names], names=schema.names)

    return map_parts(docs, work, schema)
