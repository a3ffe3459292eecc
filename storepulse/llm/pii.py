"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns give the certain spans.  The random field learns from them, on a
bounded sample, what whole spans of each kind look like, and then chooses
boundaries and kinds jointly by dynamic programming over segments of bounded
length.  What it finds outside the certain spans is added: numbers and
addresses written in ways the patterns miss.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import among_first, first_rows, read_documents, text_blocks

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
# The training sample: texts with a digit or an @, chosen by a hash, and characters of each.
SAMPLE_TEXTS = 3000
SAMPLE_CHARS = 1000
# Parts (runs of letters and digits) that one entity may have.
MAX_PARTS = 8
# The field learns from zones of up to so many parts, and from so many of the commonest kinds of zones.
TRAINED_PARTS = 4 * MAX_PARTS
TRAINED_ZONES = 400

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only start where no digit stands before it, which keeps long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Where entities can be: numbers with their separators, and what surrounds an @.
_NUMBER = re.compile(r"[+(]?[0-9](?:[0-9 ().+-]*[0-9])?")
_AROUND = re.compile(r"[\w.%+-]")
_PART = re.compile(r"\+?[^\W_]+")
_DATED = re.compile(r"(?:19|20)[0-9]{2}[-. ][0-9]{1,2}[-. ]|[0-9]{1,2}[-. ][0-9]{1,2}[-. ](?:19|20)[0-9]{2}")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start; a match that fails its test is dropped."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, domain.end()))
            done = domain.end()
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def address_start(text: str, at: int, least: int = 0) -> int:
    """Where the characters begin that can belong to an address and end at ``at``."""
    while at > least and _AROUND.match(text, at - 1):
        at -= 1
    return at


def zones(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that may hold entities: numbers of four digits or more, and addresses around an @."""
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            yield m.span()
    at, done = text.find("@"), 0
    while at >= 0:
        start, end = address_start(text, at, done), at + 1
        while end < len(text) and _AROUND.match(text, end):
            end += 1
        done = end
        yield start, end
        at = text.find("@", end)


def features(span: str) -> tuple[int, ...]:
    """Numbers of the binary features that hold for a whole candidate span.

    The last ones say which kinds it cannot be: an address without a dotted
    domain, four parts that are no bytes, a card that fails its check digit,
    and numbers too short, too long, decimal or dated to be called.
    """
    digits = _NOT_DIGIT.sub("", span)
    parts = _PART.findall(span)
    gaps = set(_PART.sub("", span))
    n = len(digits)
    size = next(i for i, most in enumerate((3, 6, 8, 11, 12, 15, 19, 10**9)) if n <= most)
    quads = len(parts) == 4 and gaps == {"."} and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    address = "@" in span and "." in span[span.index("@"):] and span[0] != "@" and span.count("@") == 1
    tests = (size == 0, quads, 13 <= n <= 19 and luhn(digits), address, "@" in gaps, "." in gaps, "(" in gaps, "-" in gaps,
             " " in gaps, not gaps, len(span) != sum(map(len, parts)) + len(parts) - 1, n < sum(map(len, parts)),
             7 <= n <= 11 and all(len(p) <= 4 for p in parts) and len(parts) >= 3)
    callable_ = (9 <= n <= 15 and len(parts) > 2 and max(map(len, parts)) <= 5 and min(map(len, parts)) <= 3 and n == sum(map(len, parts))
                 and not _DATED.match(span))
    possible = (address, quads, 13 <= n <= 19 and luhn(digits), callable_ or span.startswith("+"))
    return (size, 8 + min(len(parts), 6), *(15 + i for i, true in enumerate(tests) if true),
            *(IMPOSSIBLE + k for k in range(OTHER) if not possible[k]))


IMPOSSIBLE = 28
FEATURES = IMPOSSIBLE + OTHER


@dataclass
class SegmentField:
    """Weights of a semi-Markov random field: features by kind (the last is none), and kind to kind."""

    span: np.ndarray
    follow: np.ndarray

    def scores(self, shapes: list[list[tuple[int, ...]]]) -> np.ndarray:
        """(parts, longest, kinds) scores of the segment that starts at a part and takes so many."""
        n = len(shapes)
        out = np.full((n, MAX_PARTS, OTHER + 1), -np.inf)
        for i, row in enumerate(shapes):
            for k, shape in enumerate(row):
                out[i, k] = self.span[list(shape)].sum(0)
        out[:, 1:, OTHER] = -np.inf  # what is no entity stands alone
        return out

    def best(self, shapes: list[list[tuple[int, ...]]]) -> list[Span]:
        """The most likely segmentation, as (kind, first part, last part + 1), without the others."""
        scores, n = self.scores(shapes), len(shapes)
        value, back = np.full((n + 1, OTHER + 1), -np.inf), {}
        value[0, OTHER] = 0
        for end in range(1, n + 1):
            for start in range(max(0, end - MAX_PARTS), end):
                ways = value[start][:, None] + self.follow + scores[start, end - start - 1]
                before = ways.argmax(0)
                top = ways[before, np.arange(OTHER + 1)]
                for kind in np.flatnonzero(top > value[end]):
                    value[end, kind], back[end, kind] = top[kind], (start, before[kind])
        out, end, kind = [], n, int(value[n].argmax())
        while end:
            start, before = back[end, kind]
            if kind != OTHER:
                out.append((kind, start, end))
            end, kind = start, int(before)
        return out[::-1]

    def gradient(self, shapes: list[list[tuple[int, ...]]], truth: list[Span]) -> tuple[np.ndarray, np.ndarray]:
        """Observed less expected features of one zone, by forward and backward sums over all segmentations."""
        scores, n = self.scores(shapes), len(shapes)
        ahead, behind = np.full((n + 1, OTHER + 1), -np.inf), np.full((n + 1, OTHER + 1), -np.inf)
        ahead[0, OTHER], behind[n] = 0, 0
        for end in range(1, n + 1):
            for start in range(max(0, end - MAX_PARTS), end):
                way = np.logaddexp.reduce(ahead[start][:, None] + self.follow, 0) + scores[start, end - start - 1]
                ahead[end] = np.logaddexp(ahead[end], way)
        total = np.logaddexp.reduce(ahead[n])
        span, follow = np.zeros_like(self.span), np.zeros_like(self.follow)
        for start in reversed(range(n)):
            for end in range(start + 1, min(n, start + MAX_PARTS) + 1):
                way = self.follow + scores[start, end - start - 1] + behind[end]
                behind[start] = np.logaddexp(behind[start], np.logaddexp.reduce(way, 1))
                p = np.exp(ahead[start][:, None] + way - total)
                follow -= p
                span[list(shapes[start][end - start - 1])] -= p.sum(0)
        before = OTHER
        for kind, start, end in truth:
            follow[before, kind] += 1
            span[list(shapes[start][end - start - 1]), kind] += 1
            before = kind
        return span, follow


def zone_shapes(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[list[tuple[int, ...]]]]:
    """The parts of a zone and the features of every run of up to MAX_PARTS of them."""
    parts = [m.span() for m in _PART.finditer(text, start, end)]
    return parts, [[features(text[a:parts[j][1]]) for j in range(i, min(len(parts), i + MAX_PARTS))]
                   for i, (a, _) in enumerate(parts)]


def fit_field(texts: list[str], epochs: int = 30, rate: float = 0.3, trained_parts: int = TRAINED_PARTS,
              trained_zones: int = TRAINED_ZONES) -> SegmentField:
    """Learn from the certain spans of ``texts``; zones alike in all features count once, weighted.

    ``trained_parts`` and ``trained_zones`` bound what is learned from, not where spans are found.
    """
    seen: Counter = Counter()
    for text in texts:
        certain = certain_spans(text)
        for start, end in zones(text):
            parts, shapes = zone_shapes(text, start, end)
            if not 0 < len(parts) <= trained_parts:
                continue
            truth, at = [], 0
            while at < len(parts):
                held = next(((k, sum(a < e for a, _ in parts)) for k, s, e in certain
                             if s <= parts[at][0] < e and (at == 0 or parts[at - 1][0] < s)), None)
                kind, stop = held if held and held[1] - at <= MAX_PARTS else (OTHER, at + 1)
                truth.append((kind, at, stop))
                at = stop
            seen[tuple(map(tuple, shapes)), tuple(truth)] += 1
    field = SegmentField(np.zeros((FEATURES, OTHER + 1)), np.zeros((OTHER + 1, OTHER + 1)))
    field.span[:, OTHER] = 0.5  # without evidence a span is no entity
    field.span[range(IMPOSSIBLE, FEATURES), range(OTHER)] = -1000
    examples = seen.most_common(trained_zones)
    weights = np.sqrt([n for _, n in examples])
    for epoch in range(epochs if examples else 0):
        span, follow = -0.01 * field.span, -0.01 * field.follow
        for ((shapes, truth), _), weight in zip(examples, weights / weights.sum()):
            a, b = field.gradient([list(s) for s in shapes], list(truth))
            span += weight * a
            follow += weight * b
        field.span += rate * 10 / (1 + epoch / 10) * span
        field.follow += rate * 10 / (1 + epoch / 10) * follow
    return field


def find_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """The certain spans, and those that the field adds outside them; both by kind and start."""
    certain = certain_spans(text)
    taken = sorted((s, e) for _, s, e in certain)
    added = []
    for start, end in zones(text):
        if any(s <= start and end <= e for s, e in taken):
            continue
        parts, shapes = zone_shapes(text, start, end)
        for kind, first, last in field.best(shapes) if parts else ():
            a, b = parts[first][0], parts[last - 1][1]
            if all(b <= s or e <= a for s, e in taken):
                added.append((kind, a, b))
                taken.append((a, b))
    return certain, sorted(added)


def train_on(docs: DataFrame, text_col: str = "text") -> SegmentField:
    """Fit on parts of SAMPLE_TEXTS different texts that hold a digit or an @, chosen by a hash of the text."""
    texts = docs.select(F.col(text_col).alias("text")).filter("text rlike '[0-9@]'")
    parts = (texts.select(F.xxhash64("text").alias("pick"), F.regexp_instr("text", F.lit("[0-9]{4}|[0-9][.][0-9]|@")).alias("at"), "text")
             .select("pick", F.expr(f"substring(text, greatest(at - {SAMPLE_CHARS // 2}, 1), {SAMPLE_CHARS})").alias("text")))
    total = texts.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    parts = parts.filter(among_first(F.col("pick"), SAMPLE_TEXTS, total)).distinct()
    return fit_field([r.text for r in first_rows(parts, SAMPLE_TEXTS, "pick", "text").collect()])


def detect(docs: DataFrame, field: SegmentField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and spans (array of kind, start, end, certain) of every row, in code points.

    Spans come by kind as in KINDS, then start; a null or empty text has none.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_blocks(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                certain, added = find_spans(text or "", field)
                rows.append([{"kind": KINDS[k], "start": s, "end": e, "certain": c}
                             for k, s, e, c in sorted([(*x, True) for x in certain] + [(*x, False) for x in added])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(item))], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "spans array<struct<kind: string, start: int, end: int, certain: boolean>>")


def redact_text(text: str, field: SegmentField) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one.

    An e-mail address goes with all letters before it, also those that the fixed pattern does not know.
    """
    certain, added = find_spans(text, field)
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in certain + added):
        if KINDS[kind] == "email":
            start = address_start(text, start, at)
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame, field: SegmentField, text_col: str = "text", chars_col: str | None = "n_chars") -> DataFrame:
    """The same rows and columns with personal data replaced, and ``chars_col`` counted anew; null stays null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_blocks(batches, text_col):
            texts = [t if t is None else redact_text(t, field) for t in batch.column(text_col).to_pylist()]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns[text_col] = pa.array(texts, pa.string())
            if chars_col in columns:
                columns[chars_col] = pa.array([None if t is None else len(t) for t in texts]).cast(columns[chars_col].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and digest of the certain spans, and all spans."""
    docs = read_documents(spark, root)
    found = detect(docs, train_on(docs))
    certain = F.filter("spans", lambda s: s.certain)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.certain and s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
