"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The patterns find assignments to secret-like names, access keys and long hexadecimal runs.
The random field tags tokens as outside, begin or inside of a secret, from a token's shape,
the tokens around it and what kind of file the text looks like. It is fitted on what the
patterns find in about `SAMPLE` texts, but without the names that they look for in half of
the cases, so it also finds values that stand in such places under other names.

Secrets often hold no digit, so it is also fitted on made-up values of letters and words in the
places of those found.

Tokens of `LEAST_CHARS` or more with a digit, mixed case or many different characters can be
secrets, and so can all tokens of a value that is assigned to a secret-like name. All others
are outside for certain, so tags are decoded (by Viterbi) in each run of possible
tokens alone, and the result is that of decoding the whole text.

Pattern matches stay as they are; tagged spans are added where they overlap none. Positions
count characters. A null or empty text has no spans.
"""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.text_batches import Texts, extended_schema, text_slices, with_column

#: Kinds in order: their pattern, and how many characters a group of it must have.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}
TAGGED = "tagged"
KINDS = [*PATTERNS, TAGGED]
NAMES = re.compile(rb"password|passwd|secret|token|api_?key|akia", re.IGNORECASE)

TOKEN = re.compile(r"[A-Za-z0-9+/_-]+(?:[.@]+[A-Za-z0-9+/_-]+)*|[^\sA-Za-z0-9+/_-]")
MIXED = re.compile("[0-9]|[a-z][A-Z]")
SECRET_NAME = re.compile(r"pass|pwd|secret|token|key|auth|cred|private", re.IGNORECASE | re.ASCII)
ASSIGNED_TO = r"""(?:pass|pwd|secret|token|key|auth|cred|private)[A-Za-z0-9_.-]{0,40}["'\]]{0,2}[\x20\t]{0,9}(?::=|=>|[:=])"""
ASSIGNED = re.compile(ASSIGNED_TO + r"""[\x20\t]{0,9}(?:"([^"\n]{8,200})"|'([^'\n]{8,200})'|["']?([A-Za-z0-9+/_.@-]{7,}[A-Za-z0-9+/_-]))""",
                      re.IGNORECASE | re.ASCII)
ASSIGNED_BYTES = re.compile(ASSIGNED_TO.encode(), re.IGNORECASE)
LEAST_CHARS = 8
MANY_DIFFERENT = 12
FEATURES = 1 << 12
SAMPLE = 20_000
OUT, BEGIN, INSIDE = range(3)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost matches of each pattern that do not overlap, without those too short."""
    return [(kind, *m.span()) for kind, (pattern, group, least) in PATTERNS.items()
            for m in pattern.finditer(text) if len(m[group]) >= least]


def value_spans(text: str) -> list[tuple[int, int]]:
    """The secrets themselves, without the names they are assigned to."""
    return [m.span(group) for pattern, group, least in PATTERNS.values()
            for m in pattern.finditer(text) if len(m[group]) >= least]


def is_possible(token: str) -> bool:
    return len(token) >= LEAST_CHARS and (MIXED.search(token) is not None or len(set(token)) >= MANY_DIFFERENT)


def assigned_spans(text: str) -> list[tuple[int, int]]:
    """The values assigned to secret-like names, without quotes."""
    return [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]


def shape(token: str) -> list[str]:
    counts = Counter(token)
    entropy = -sum(n / len(token) * math.log2(n / len(token)) for n in counts.values())
    digits = sum(c.isdigit() for c in token)
    return [
        f"length {min(int(math.log2(len(token)) * 2), 16)}", f"entropy {int(2 * entropy)}",
        f"digits {5 * digits // len(token)}", f"changes {sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) * 8 // len(token)}",
        f"upper {any('A' <= c <= 'Z' for c in token)} lower {any('a' <= c <= 'z' for c in token)}",
        f"other {bool(re.search('[^A-Za-z0-9]', token))}", f"hexadecimal {not token.strip('0123456789abcdef')}",
    ]


def kind_of(token: str) -> str:
    if not token[0].isalnum():
        return token[0]
    return "name" if SECRET_NAME.search(token) else "number" if token.isdigit() else "possible" if is_possible(token) else "word"


def file_features(text: str) -> list[str]:
    signs = sum(text.count(c) for c in "=;{}<>")
    return [f"signs {min(int(math.log2(1 + 1000 * signs / len(text))), 6)}", f"lines {min(int(math.log10(1 + text.count(chr(10)))), 4)}"]


def possible_runs(text: str, hide_names: bool = False) -> Iterator[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Each run of neighbouring possible tokens: their spans and features."""
    tokens = [(m.start(), m.end(), m[0]) for m in TOKEN.finditer(text)]
    of_file, run, features = [f"file {f}" for f in file_features(text)], [], []
    values, k = assigned_spans(text), 0
    for i, (start, end, token) in enumerate(tokens):
        while k < len(values) and values[k][1] <= start:
            k += 1
        assigned = k < len(values) and values[k][0] <= start and end <= values[k][1]
        if assigned or is_possible(token):
            around = {d: kind_of(tokens[i + d][2]) if 0 <= i + d < len(tokens) else "end" for d in (-4, -3, -2, -1, 1, 2)}
            if hide_names:
                around = {d: "word" if k == "name" else k for d, k in around.items()}
            named = "name" in [around[d] for d in (-4, -3, -2, -1)] and not {"=", ":"}.isdisjoint(around.values())
            own = ["all", f"named {named}", f"assigned {assigned and not hide_names}", *shape(token), *of_file, *(f"{d} {k}" for d, k in around.items())]
            run.append((start, end))
            features.append([zlib.crc32(f.encode()) % FEATURES for f in own])
        elif run:
            yield run, features
            run, features = [], []
    if run:
        yield run, features


class Field:
    """Weights of a linear-chain conditional random field over the three tags; runs begin and end outside."""

    def __init__(self) -> None:
        self.state = np.zeros((FEATURES, 3))
        self.step = np.zeros((3, 3))

    def scores(self, features: list[list[int]]) -> np.ndarray:
        return np.stack([self.state[f].sum(0) for f in features])

    def decode(self, features: list[list[int]]) -> list[int]:
        """The best tags by Viterbi; inside never follows outside."""
        scores, back = self.scores(features), []
        best = scores[0] + self.allowed()[OUT]
        for own in scores[1:]:
            ways = best[:, None] + self.allowed() + own[None, :]
            back.append(ways.argmax(0))
            best = ways.max(0)
        tags = [int((best + self.step[:, OUT]).argmax())]
        for before in reversed(back):
            tags.append(int(before[tags[-1]]))
        return tags[::-1]

    def allowed(self) -> np.ndarray:
        step = self.step.copy()
        step[OUT, INSIDE] = -1e9
        return step

    def fit(self, runs: list[tuple[list[list[int]], list[int]]], rounds: int = 200, rate: float = 0.5, decay: float = 1e-4) -> None:
        """Adam on the mean log-likelihood; runs of one length are taken together."""
        by_length: dict[int, list[int]] = {}
        for i, (_, tags) in enumerate(runs):
            by_length.setdefault(len(tags), []).append(i)
        groups = []
        for rows in by_length.values():
            most = max(len(f) for i in rows for f in runs[i][0])
            features = np.array([[f + [FEATURES] * (most - len(f)) for f in runs[i][0]] for i in rows])
            groups.append((features, np.array([runs[i][1] for i in rows])))
        moments = [np.zeros((FEATURES + 1, 3)), np.zeros((FEATURES + 1, 3)), np.zeros((3, 3)), np.zeros((3, 3))]
        weights, step = np.zeros((FEATURES + 1, 3)), self.step
        for t in range(1, rounds + 1):
            slope_state, slope_step = -decay * weights, -decay * step
            self.step = step
            for features, tags in groups:
                own, moved = self._slope(weights[features].sum(2), tags)
                for tag in range(3):
                    slope_state[:, tag] += np.bincount(features.ravel(), np.repeat(own[:, :, tag].ravel(), features.shape[2]),
                                                       FEATURES + 1) / len(runs)
                slope_step += moved / len(runs)
            slope_state[FEATURES] = 0
            for k, (w, slope) in enumerate(((weights, slope_state), (step, slope_step))):
                mean, square = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                w += rate * 0.1 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
        self.state, self.step = weights[:FEATURES], step

    def _slope(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed less expected tags and steps, by forward and backward sums."""
        n, length, _ = scores.shape
        step = self.allowed()
        ahead, behind = [scores[:, 0] + step[OUT]], [np.tile(self.step[:, OUT], (n, 1))]
        for t in range(1, length):
            ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + step, axis=1) + scores[:, t])
            behind.append(np.logaddexp.reduce(step + (scores[:, length - t] + behind[-1])[:, None, :], axis=2))
        behind = behind[::-1]
        total = np.logaddexp.reduce(ahead[-1] + behind[-1], axis=1)
        own = np.eye(3)[tags] - np.stack([np.exp(a + b - total[:, None]) for a, b in zip(ahead, behind)], 1)
        moved = np.zeros((3, 3))
        path = np.concatenate([np.full((n, 1), OUT), tags, np.full((n, 1), OUT)], 1)
        np.add.at(moved, (path[:, :-1].ravel(), path[:, 1:].ravel()), 1.0)
        moved[OUT] -= np.exp(ahead[0] + behind[0] - total[:, None]).sum(0)
        moved[:, OUT] -= np.exp(ahead[-1] + behind[-1] - total[:, None]).sum(0)
        for t in range(1, length):
            ways = ahead[t - 1][:, :, None] + step + (scores[:, t] + behind[t])[:, None, :]
            moved -= np.exp(ways - total[:, None, None]).sum(0)
        return own, moved


CODE, DIGIT, HEX, LOWER, UPPER = np.zeros((5, 256), bool)
CODE[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.@-"]] = True
DIGIT[0x30:0x3A] = True
HEX[[*b"0123456789abcdef"]] = True
LOWER[0x61:0x7B] = UPPER[0x41:0x5B] = True
#: A bit for each character of a token but digits, as a run with a digit is read anyway.
BIT = np.zeros(256, np.uint64)
BIT[CODE & ~DIGIT] = np.uint64(1) << np.arange((CODE & ~DIGIT).sum(), dtype=np.uint64)


def long_runs(inside: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of at least so many set bytes begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= least
    return begin[long], end[long]


def texts_to_read(texts: Texts) -> list[int]:
    """The texts that may hold a pattern or a possible token; no other text has a span."""
    # A blank between the texts ends every name and run where its text ends.
    data = np.insert(texts.data, texts.offsets[1:-1], 0x20)
    offsets = texts.offsets + np.arange(len(texts.offsets))
    at = [m.start() for m in NAMES.finditer(data.tobytes())]
    at += long_runs(HEX[data], 32)[0].tolist()
    at += [m.start() for m in ASSIGNED_BYTES.finditer(data.tobytes())]
    begin, end = long_runs(CODE[data], LEAST_CHARS)
    mixed = DIGIT[data]
    mixed[1:] |= LOWER[data[:-1]] & UPPER[data[1:]]
    count = np.concatenate([[0], np.cumsum(mixed)])
    at += begin[count[end] > count[begin]].tolist()
    begin, end = long_runs(CODE[data], MANY_DIFFERENT)
    if len(begin):
        bits = np.bitwise_or.reduceat(np.append(BIT[data], np.uint64(0)), np.stack([begin, end], 1).ravel())[::2]
        at += begin[np.bitwise_count(bits) >= MANY_DIFFERENT].tolist()
    return np.unique(np.searchsorted(offsets, np.array(at, np.int64), "right") - 1).tolist()


def made_up(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """The text with its first assigned secret replaced by values without digits: where they are, and whether they are secret."""
    found = next((m for m in PATTERNS["assign"][0].finditer(text) if len(m[2]) >= LEAST_CHARS), None)
    if found is None:
        return
    r = random.Random(zlib.crc32(found[2].encode()))
    letters = string.ascii_lowercase
    words = ["".join(r.choices(letters, k=r.randint(3, 9))) for _ in range(r.randint(3, 6))]
    (first, last), start, name = found.span(2), found.start(), found[1]
    after = text[last:].lstrip("\"'")
    for sign in ("=", ":"):
        for value in ("".join(r.choices(string.ascii_letters, k=r.randint(8, 24))), "".join(r.choices(letters, k=r.randint(8, 24))),
                      "-".join(words), " ".join(words)):
            before = f'{text[:start]}{name} {sign} "'
            yield f'{before}{value}" {after}', len(before), len(before) + len(value), True
    # Prose goes on after a colon with a plain word and no quotes.
    before, value = f"{text[:start]}{name}: ", "".join(r.choices(letters, k=r.randint(8, 14)))
    yield f"{before}{value} {after}", len(before), len(before) + len(value), False


def training_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(features, tags) of each run of possible tokens, tagged by the patterns; with names, and without."""
    for texts in text_slices(batches, "text"):
        features, tags = [], []
        for i in texts_to_read(texts):
            text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode()
            secrets = value_spans(text)
            for hide in (False, True):
                for spans, own in possible_runs(text, hide):
                    inside = [next((k for k, (a, b) in enumerate(secrets) if start < b and a < end), None) for start, end in spans]
                    features.append(own)
                    tags.append([OUT if k is None else INSIDE if j and inside[j - 1] == k else BEGIN for j, k in enumerate(inside)])
            for changed, first, last, secret in made_up(text):
                for spans, own in possible_runs(changed):
                    if first <= spans[0][0] and spans[-1][1] <= last:
                        features.append(own)
                        tags.append([BEGIN, *[INSIDE] * (len(own) - 1)] if secret else [OUT] * len(own))
        yield pa.RecordBatch.from_pydict({"features": pa.array(features, pa.list_(pa.list_(pa.int32()))),
                                          "tags": pa.array(tags, pa.list_(pa.int32()))})


def fit_field(docs: DataFrame, sample: int = SAMPLE, text_col: str = "text") -> Field:
    """A random field from the patterns' matches in about `sample` texts, drawn by a hash of the text."""
    total = max(docs.count(), 1)
    drawn = (docs.select(F.col(text_col).alias("text"))
             .filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / total))))
    rows = (drawn.mapInArrow(training_runs, "features array<array<int>>, tags array<int>")
            .distinct().toPandas().sort_values("tags", key=lambda c: c.map(str)))  # a few runs a text, of a bounded sample
    field = Field()
    runs = [([list(map(int, f)) for f in r.features], list(map(int, r.tags))) for r in rows.itertuples()]
    if any(max(tags) for _, tags in runs):
        field.fit(runs)
    else:
        field.state[:, OUT] = 1.0
    return field


def find_in(text: str, field: Field) -> list[tuple[str, int, int]]:
    """All spans of a text by start, then kind."""
    spans = pattern_spans(text)
    base = sorted((a, b) for _, a, b in spans)
    for run, features in possible_runs(text):
        open_from = None
        for (start, end), tag in zip([*run, (0, 0)], [*field.decode(features), OUT]):
            if tag != INSIDE and open_from is not None:
                if not any(a < open_to and open_from < b for a, b in base):
                    spans.append((TAGGED, open_from, open_to))
                open_from = None
            if tag != OUT:
                open_from, open_to = start if open_from is None else open_from, end
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """`docs` with `secrets`: the kind, start and end of each, by start."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text_col):
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for i in texts_to_read(texts):
                text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode()
                found[i] = [{"kind": k, "start": a, "end": b} for k, a, b in find_in(text, shared.value)]
            yield with_column(texts.rows, "secrets", pa.array(found, kind))

    return docs.mapInArrow(find, extended_schema(docs, secrets=SPANS))


def masked(text: str, field: Field, mask: str) -> str:
    """The text with each secret replaced; the name that one is assigned to stays."""
    spans = value_spans(text) + [(a, b) for kind, a, b in find_in(text, field) if kind == TAGGED]
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(docs: DataFrame, field: Field, mask: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """`docs` with every secret in the texts replaced by `mask`; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text_col):
            found = texts_to_read(texts)
            if found:
                column = texts.rows.column(text_col).to_pylist()
                for i in found:
                    column[i] = masked(column[i], shared.value, mask)
                yield with_column(texts.rows, text_col, pa.array(column, pa.string()))
            else:
                yield texts.rows

    return docs.mapInArrow(replace, docs.schema)


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
