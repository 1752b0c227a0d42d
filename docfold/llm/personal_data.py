"""Personal data in texts: fixed patterns and a semi-Markov conditional random field.

The fixed patterns find the plain forms of e-mail addresses, IP addresses, card
and phone numbers, and what they find always stays.  The random field adds what
they miss: numbers written otherwise, keys and passwords.  It scores whole
candidate segments of neighbouring words by what the segment looks like as one
string, and chooses boundaries and kinds together by dynamic programming over
segments of a few words.  It learns from the patterns' own finds, some of them
rewritten in other common forms.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.texts import text_udf

KINDS = ["email", "ip", "card", "phone", "secret"]
Span = tuple[int, int, int]  # start, number of the kind, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that starts inside a run of digits would have matched from its start.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What the random field learns to call a secret: cloud access keys and assigned values.
SECRET = re.compile(r"\bAKIA[0-9A-Z]{16}\b|(?<=password=)[0-9a-zA-Z]{12,}"
                    r"|(?<=token = \")[0-9a-zA-Z]{16,}")

# Documents that the random field is trained on, at most, and words in a segment.
SAMPLE_ROWS, MOST_WORDS = 20_000, 6
# Words that it learns from at a time.
STRETCH = 8
ISLANDS, ROUNDS, RATE = 1_500, 8, 0.2
# How much better than no entity an added segment must score.
LEAST_GAIN = 2.0


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    own, doubled = digits[::-2], digits[-2::-2]
    return (sum(map(int, own)) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of name, ``@`` and a domain with a dot, in linear time."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            out.append((start, free))
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))
    return out


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and kind."""
    out = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdecimal, m[0])) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def islands(text: str) -> list[list[tuple[int, int]]]:
    """Neighbouring words with a digit or ``@``, as (start, end) without the quotes,
    brackets and stops around them, an assigned value without its name."""
    out, last = [], -2
    for m in re.finditer(r"[0-9@]\S*", text):
        start, end = m.span()
        while start > max(last, 0) and not text[start - 1].isspace():
            start -= 1
        joined = bool(out) and text[last:start] == " "
        last = end
        start = text.rfind("=", start, m.start()) + 1 or start
        while end > start and text[end - 1] in "\"'),.;:!?]}>":
            end -= 1
        while start < end and text[start] in "\"'([{<":
            start += 1
        if start < end:
            if not joined:
                out.append([])
            out[-1].append((start, end))
    return out


def features(text: str, start: int, end: int, count: int) -> list[int]:
    """Numbers of the properties that a candidate segment has as a whole."""
    s = text[start:end]
    digits = re.sub(r"[^0-9]", "", s)
    n, name = len(digits), text[max(0, start - 12):start].lower()
    plain = re.fullmatch(r"[+ ().0-9-]+", s) is not None
    mixed = len(s) >= 12 and s.isalnum() and not s.isdigit() and n >= 2
    tests = [True, count == 1, count == 2, count == 3, count > 3, n == 0, 0 < n < 7, 7 <= n < 10,
             10 <= n <= 11, 12 <= n <= 13, 14 <= n <= 19, n > 19, plain, plain and s[0] in "+(",
             plain and 10 <= n <= 13 and re.search(r"[0-9][) .-]+[0-9]{3}[ .-]?[0-9]{4}$", s) is not None,
             plain and 14 <= n <= 19 and passes_luhn(digits),
             plain and s.count(".") == 3 and 4 <= n <= 12, "@" in s and "." in s.partition("@")[2],
             "@" in s, mixed, mixed and s.isupper(), mixed and len(s) >= 32,
             re.search(r"(token|password|secret|key)\W*$", name) is not None, " " in s,
             len(s) > 60, plain and re.fullmatch(r"0[0-9](?:[ .-][0-9]{2}){4}", s) is not None]
    return [k for k, t in enumerate(tests) if t]


WIDTH = 26


class SemiMarkovField:
    """Weights of segment properties for each kind, and of which kind follows which.
    The kind after the last one in ``KINDS`` is no entity: one word, score 0."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), WIDTH))
        self.follow = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def _segments(self, text: str, words: list[tuple[int, int]]) -> dict:
        return {(i, j): features(text, words[i][0], words[j - 1][1], j - i)
                for i in range(len(words)) for j in range(i + 1, min(i + MOST_WORDS, len(words)) + 1)}

    def _score(self, found: list[int], words: int) -> np.ndarray:
        none = 0.0 if words == 1 else -np.inf
        return np.append(self.weights[:, found].sum(axis=1), none)

    def decode(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """The best segmentation's entities."""
        k = len(KINDS) + 1
        best = np.full((len(words) + 1, k), -np.inf)
        best[0, -1] = 0
        back = {}
        for (i, j), found in sorted(self._segments(text, words).items(), key=lambda x: x[0][1]):
            ways = best[i][:, None] + self.follow
            came, score = ways.argmax(axis=0), ways.max(axis=0) + self._score(found, j - i)
            for y in np.flatnonzero(score > best[j]):
                best[j, y], back[j, y] = score[y], (i, int(came[y]))
        out, at, y = [], len(words), int(best[-1].argmax())
        while at:
            i, came = back[at, y]
            if y < len(KINDS) and self._score(features(
                    text, words[i][0], words[at - 1][1], at - i), at - i)[y] >= LEAST_GAIN:
                out.append((words[i][0], y, words[at - 1][1]))
            at, y = i, came
        return out[::-1]

    def learn(self, text: str, words: list[tuple[int, int]], gold: list[Span]) -> None:
        """One gradient step on the log-likelihood of the gold segmentation."""
        n, k, parts = len(words), len(KINDS) + 1, self._segments(text, words)
        scores = {s: self._score(f, s[1] - s[0]) for s, f in parts.items()}
        ahead, behind = np.full((n + 1, k), -np.inf), np.full((n + 1, k), -np.inf)
        ahead[0, -1], behind[n] = 0, 0
        for i, j in sorted(parts, key=lambda s: s[1]):
            reach = np.logaddexp.reduce(ahead[i][:, None] + self.follow, axis=0) + scores[i, j]
            ahead[j] = np.logaddexp(ahead[j], reach)
        for i, j in sorted(parts, key=lambda s: -s[0]):
            reach = np.logaddexp.reduce(self.follow + scores[i, j] + behind[j], axis=1)
            behind[i] = np.logaddexp(behind[i], reach)
        total = np.logaddexp.reduce(ahead[n])
        starts, ends = {w[0]: i for i, w in enumerate(words)}, {w[1]: i for i, w in enumerate(words)}
        true = {(starts[a], ends[b] + 1): y for a, y, b in gold if a in starts and b in ends}
        inside = {i for a, b in true for i in range(a, b)}
        true |= {(i, i + 1): k - 1 for i in range(n) if i not in inside}
        step, turn, came = np.zeros_like(self.weights), np.zeros_like(self.follow), k - 1
        for (i, j), found in parts.items():
            chance = np.exp(ahead[i][:, None] + self.follow + scores[i, j] + behind[j] - total)
            turn -= chance
            step[:, found] -= chance.sum(axis=0)[:-1, None]
        for (i, j), y in sorted(true.items()):
            turn[came, y] += 1
            if y < len(KINDS) and (i, j) in parts:
                step[y, parts[i, j]] += 1
            came = y
        self.weights += RATE * (step - 1e-3 * self.weights)
        self.follow += RATE * (turn - 1e-3 * self.follow)


def _rewritten(text: str, kind: int, draw: random.Random) -> str:
    """Another common way to write a phone or card number."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == 3 and len(digits) == 11:
        a, b, c = digits[1:4], digits[4:7], digits[7:]
        pairs = draw.choice(" .-").join(["0" + digits[2], *(digits[k:k + 2] for k in range(3, 11, 2))])
        return draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", pairs])
    if kind == 2 and len(digits) == 16:
        return draw.choice([" ", "-", "."]).join(digits[k:k + 4] for k in range(0, 16, 4))
    return text


def fit_field(docs: DataFrame, key: str = "doc_id", text: str = "text",
              rows: int = SAMPLE_ROWS) -> SemiMarkovField:
    """A random field trained on at most ``ISLANDS`` groups of words with digits from
    at most ``rows`` documents, chosen by the hash of their key."""

    def gather(texts: list[str | None]) -> pd.DataFrame:
        out = []
        for t in texts:
            t, own = t or "", []
            for words in islands(t):
                for at in range(0, len(words), STRETCH):
                    a, b = words[at][0], words[min(at + STRETCH, len(words)) - 1][1]
                    own.append(t[max(0, a - 12):b + 2])
            out.append(own)
        return pd.DataFrame({"found": out})

    chosen = docs.select(F.col(key).alias("k")).orderBy(F.xxhash64("k"), "k").limit(rows).distinct()
    column = text_udf("found array<string>", lambda: gather)
    found = (docs.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
             .select("k", F.explode(column(F.col("t"))["found"]).alias("part"))
             .orderBy(F.xxhash64("part"), "part").limit(ISLANDS).collect())
    field, draw, cases = SemiMarkovField(), random.Random(3), []
    for r in found:
        part = r.part
        for again in (False, True):
            gold = sorted([*base_spans(part), *((m.start(), 4, m.end()) for m in SECRET.finditer(part))])
            if again:
                if len(gold) != 1:
                    continue
                a, y, b = gold[0]
                new = _rewritten(part[a:b], y, draw)
                part = part[:a] + new + part[b:]
                gold = [(a + (new[0] == "("), y, a + len(new))]
            cases += [(part, words, [g for g in gold if words[0][0] <= g[0] < words[-1][1]])
                      for words in islands(part)]
    for _ in range(ROUNDS):
        draw.shuffle(cases)
        for case in cases:
            field.learn(*case)
    return field


def all_spans(text: str, field: SemiMarkovField) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and that with what the random field adds beside it."""
    base = base_spans(text)
    # Spans of one pattern don't overlap, so the last to start before an end decides.
    taken = [[s for s in base if s[1] == k] for k in range(4)]
    added = []
    for words in islands(text):
        for a, y, b in field.decode(text, words):
            before = (own[bisect_left(own, (b,)) - 1:][:1] for own in taken
                      if own and own[0][0] < b)
            if all(s[2] <= a for found in before for s in found):
                added.append((a, y, b))
    return base, sorted(base + added)


def written(spans: list[Span]) -> str:
    """``kind:start:end``, comma-joined; places in code points, ends exclusive."""
    return ",".join(f"{KINDS[y]}:{a}:{b}" for a, y, b in spans)


def find_personal_data(field: SemiMarkovField):
    """Column function from a text to a struct: the numbers of pattern finds by kind,
    the checksum of their list, and ``spans``, the list of all finds.  A null text
    counts as empty."""

    def look(texts: list[str | None]) -> pd.DataFrame:
        out = []
        for t in texts:
            base, every = all_spans(t or "", field)
            out.append((*(sum(y == k for _, y, _ in base) for k in range(4)),
                        hashlib.sha256(written(base).encode()).hexdigest(), written(every)))
        return pd.DataFrame(out, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                                          "spans"])

    return text_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                    "spans string", lambda: look)
