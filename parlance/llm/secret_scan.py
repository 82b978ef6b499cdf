"""Finding secrets in texts: known forms by pattern, others by a small network.

Assignments to password-like names, access keys and long hexadecimal strings are
always findings. Every other token of eight characters or more is a candidate, also in
links and after colons. A character convolutional network looks at each finding and
candidate with the text around it; a candidate becomes a finding if its calibrated
probability passes a threshold set for a given recall on held-out secrets.

The network learns from the findings of known form, which are labelled by it, and from
credentials of many other forms that are made up and put into the corpus's own texts.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.llm.arrow import add_columns

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OTHER = re.compile(r"[A-Za-z0-9+/_-]{8,}={0,2}")
KINDS = ("assign", "access", "hex", "learned")
# The same forms for Spark's filters: a text without them has no known finding.
KNOWN_FORMS = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"

BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH = BEFORE + INSIDE + AFTER


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Findings of known form, leftmost and non-overlapping within each kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidate_spans(text: str, taken: Sequence[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """All tokens of eight characters or more that touch no finding of known form."""
    found = [m.span() for m in OTHER.finditer(text)]
    if taken:
        covered = np.zeros(len(text) + 1, np.int64)
        for _, start, end in taken:
            covered[start + 1:end + 1] = 1
        covered = np.cumsum(covered)
        found = [(start, end) for start, end in found if covered[start] == covered[end]]
    return found


def windows(text: str, spans: Sequence[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes around spans, one row for each ``INSIDE`` characters, and each row's span."""
    codes = np.zeros(BEFORE + len(text) + INSIDE + AFTER, np.uint8)
    codes[BEFORE:BEFORE + len(text)] = np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 127)
    start, end = np.array(spans, np.int64).reshape(-1, 2).T
    parts = -((start - end) // INSIDE)
    of = np.repeat(np.arange(len(start)), parts)
    at = start[of] + INSIDE * (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.minimum(at + INSIDE, end[of])
    rows = codes[at[:, None] + np.arange(WIDTH)]
    rows[:, BEFORE:BEFORE + INSIDE][np.arange(INSIDE) >= (stop - at)[:, None]] = 0
    rows[:, BEFORE + INSIDE:] = codes[BEFORE + stop[:, None] + np.arange(AFTER)]
    return rows, of


@dataclass
class CharNet:
    """Embedding, one convolution with maximum pooling, one output; calibrated."""

    embed: np.ndarray  # (128, dim)
    filters: np.ndarray  # (5 * dim, n)
    out: np.ndarray  # (n + 1,), the last one is the bias
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0  # over 1: adds nothing

    SPAN = 5

    @classmethod
    def new(cls, seed: int = 5, dim: int = 12, n: int = 48) -> CharNet:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (128, dim)), rng.normal(0, 0.2, (cls.SPAN * dim, n)), np.zeros(n + 1))

    def _forward(self, x: np.ndarray):
        size = WIDTH - self.SPAN + 1
        at = np.arange(size)[:, None] + np.arange(self.SPAN)
        seen = self.embed[x[:, at]].reshape(len(x), size, -1)
        maps = seen @ self.filters
        best = maps.argmax(1)
        top = np.take_along_axis(maps, best[:, None], 1)[:, 0]
        return np.maximum(top, 0) @ self.out[:-1] + self.out[-1], top, best, seen

    def _tables(self) -> list[np.ndarray]:
        """What each pair of neighbouring characters, and the last one, adds to each filter."""
        one = [(self.embed @ part).astype(np.float32) for part in np.split(self.filters, self.SPAN)]
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, a.shape[1])
        return [pair(one[0], one[1]), pair(one[2], one[3]), one[4]]

    def logits(self, x: np.ndarray) -> np.ndarray:
        first, second, last = self._made = getattr(self, "_made", None) or self._tables()
        out, size = [np.empty(0)], WIDTH - self.SPAN + 1
        for i in range(0, len(x), 64):  # small enough for a processor's cache
            codes = x[i:i + 64].astype(np.int32)
            pairs = codes[:, :-1] * 128 + codes[:, 1:]
            maps = first.take(pairs[:, :size], 0)
            maps += second.take(pairs[:, 2:2 + size], 0)
            maps += last.take(codes[:, 4:], 0)
            out.append(np.maximum(maps.max(1), 0) @ self.out[:-1] + self.out[-1])
        return np.concatenate(out)

    def probabilities(self, text: str, spans: Sequence[tuple[int, int]]) -> np.ndarray:
        """Calibrated probability for the most suspicious part of each span."""
        best = np.full(len(spans), -np.inf)
        if spans:
            rows, of = windows(text, spans)
            np.maximum.at(best, of, self.logits(rows))
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.shift, -500, 500)))

    def learn(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, rate: float = 0.05, seed: int = 5) -> None:
        """Plain stochastic gradient descent; both classes weigh the same."""
        self._made = None
        rng = np.random.default_rng(seed)
        weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), 32):
                rows = order[i:i + 32]
                logit, top, best, seen = self._forward(x[rows])
                error = weight[rows] * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - y[rows]) / len(rows)
                back = error[:, None] * self.out[:-1] * (top > 0)  # to each filter's best place
                self.out[:-1] -= rate * error @ np.maximum(top, 0)
                self.out[-1] -= rate * error.sum()
                looked = np.take_along_axis(seen, best[:, :, None], 1)  # (rows, n, span * dim)
                to_input = (back[:, :, None] * self.filters.T).reshape(-1, self.embed.shape[1])
                self.filters -= rate * np.einsum("rn,rnd->dn", back, looked)
                chars = x[rows[:, None, None], best[:, :, None] + np.arange(self.SPAN)]
                np.subtract.at(self.embed, chars.reshape(-1), rate * to_input)

    def calibrate(self, x: np.ndarray, y: np.ndarray, recall: float) -> None:
        """Fit slope and shift on held-out rows, then the highest threshold with the wanted recall."""
        logit = self.logits(x)
        scale = max(float(np.abs(logit).mean()), 1e-6)
        slope, shift = 1 / scale, 0.0
        # Targets a little inside 0 and 1 keep the fit finite on separable rows.
        n1, n0 = int(y.sum()), int(len(y) - y.sum())
        target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
        for _ in range(2000):
            error = 1 / (1 + np.exp(-np.clip(slope * logit + shift, -50, 50))) - target
            slope -= 0.5 * float((error * logit).mean()) / scale ** 2
            shift -= 0.5 * float(error.mean())
        self.slope, self.shift, self._made = slope, shift, None  # tables are made again where they are used
        good = np.sort(1 / (1 + np.exp(-np.clip(slope * logit[y == 1] + shift, -500, 500))))
        self.threshold = float(good[int((1 - recall) * len(good))])


# Forms of made-up credentials: their characters, least and greatest length.
SMALL, LARGE, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
FORMS = {
    "mixed": (SMALL + LARGE + DIGITS, 12, 64),
    "base64": (SMALL + LARGE + DIGITS + "+/", 16, 88),
    "url_safe": (SMALL + LARGE + DIGITS + "_-", 16, 64),
    "small": (SMALL + DIGITS, 12, 48),
    "capital": (LARGE + DIGITS, 12, 48),
    "hex": ("abcdef" + DIGITS, 14, 64),
}
# Where credentials stand, and where anything may stand.
SECRET_PLACES = ("key {} ", "auth:{} ", "Bearer {}", "https://user:{}@host.example/", "?sig={}&")
PLACES = (" {} ", " {}, ", '"{}"', "({})", "id:{} ", "https://host.example/{} ", "={}\n")
# Harmless tokens: 9 stands for any digit, w for a word W for a capitalised one, C for one in
# capitals and x for a hexadecimal digit.
HARMLESS = ("9999999999999999", "99999999", "999-9999", "9999-99-99", "9999-99-99T99", "w-w-9999", "w_w_99", "wWW", "WW", "w/w/w",
            "w-w-w", "W-9999-99999", "9999/99/w-w", "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx", "w9999", "WWW99", "C", "CC", "C-C", "CCC")


def credential(rng: np.random.Generator, form: str) -> str:
    """A made-up credential, sometimes with a short prefix as issuers add them."""
    signs, least, most = FORMS[form]
    value = "".join(rng.choice([*signs], rng.integers(least, most + 1)))
    prefix = "".join(rng.choice([*SMALL], rng.integers(2, 5))) + str(rng.choice(["_", "-"])) if rng.random() < 0.2 else ""
    return prefix + value


def harmless(rng: np.random.Generator, words: Sequence[str]) -> str:
    """A made-up token as dates, numbers, file names and links hold them."""
    word = lambda: words[rng.integers(len(words))].lower()
    make = {"9": lambda: str(rng.integers(10)), "x": lambda: "0123456789abcdef"[rng.integers(16)],
            "w": word, "W": lambda: word().capitalize(), "C": lambda: word().upper()}
    return "".join(make.get(c, lambda c=c: c)() for c in HARMLESS[rng.integers(len(HARMLESS))])


def _examples(texts: Sequence[str], forms: Sequence[str], rng: np.random.Generator, each: int) -> Iterator[tuple[np.ndarray, int, str]]:
    """Windows with their label and the token itself: findings, candidates and made-up tokens in the texts."""
    words = sorted({w for text in texts for w in re.findall("[A-Za-z]{3,12}", text[:2000])}) or ["word"]
    for text in texts:
        known = known_spans(text)
        for kind, start, end in known:
            if kind == "assign":  # also without the name before it, to learn its look
                start = ASSIGN.match(text, start).start(2)
                yield windows(" " + text[start:end + AFTER], [(1, 1 + end - start)])[0][0], 1, text[start:end]
            yield windows(text, [(start, end)])[0][0], 1, text[start:end]
        plain = candidate_spans(text, known)
        if plain:
            rows, of = windows(text, plain)
            yield from ((row, 0, text[slice(*plain[i])]) for row, i in zip(rows, of))
    for i in range(each * len(forms) * 2):
        text, secret = texts[rng.integers(len(texts))], i % 2
        at = text.rfind(" ", 0, rng.integers(len(text) + 1)) + 1
        places = PLACES + SECRET_PLACES if secret else PLACES
        before, after = places[rng.integers(len(places))].split("{}")
        token = credential(rng, forms[i // 2 % len(forms)]) if secret else harmless(rng, words)
        before = text[max(0, at - BEFORE):at] + before
        for row in windows(before + token + after + text[at:at + AFTER], [(len(before), len(before) + len(token))])[0]:
            yield row, secret, token


def train(texts: Sequence[str], recall: float = 0.95, seed: int = 5, forms: Sequence[str] = (*FORMS,), each: int = 400) -> CharNet:
    """Train on the findings and candidates of some texts and on ``each`` made-up credentials of every form.

    A fifth of all different tokens is held out and sets calibration and threshold, so no
    secret is on both sides. Ordinary words are many and easy: the network first learns
    with a few of them, then with those that it took for secrets. Without any text it
    adds nothing.
    """
    net, rng = CharNet.new(seed), np.random.default_rng(seed)
    texts = [text for text in texts if text]
    if not texts:
        return net
    rows, labels, tokens = zip(*_examples(texts, forms, rng, each))
    x, y = np.array(rows), np.array(labels)
    held = np.array([zlib.crc32(token.encode()) % 5 == 0 for token in tokens])
    good, bad = np.flatnonzero(~held & (y == 1)), np.flatnonzero(~held & (y == 0))
    made = bad[-each * len(forms) // 2:]
    few = np.concatenate([made, rng.choice(bad, min(len(bad), len(good)), replace=False)])
    for rate in (0.05, 0.05, 0.02):
        chosen = np.concatenate([good, few])
        net.learn(x[chosen], y[chosen], epochs=5, rate=rate, seed=seed)
        few = np.union1d(few, bad[np.argsort(-net.logits(x[bad]), kind="stable")[:len(good) // 4]])
    net.calibrate(x[held], y[held], recall)
    return net


def _cut(key: DataFrame, rows: int) -> Column:
    """Whether a text's hash is among the ``rows`` lowest of those in ``key``; only hashes are sorted."""
    lowest = key.distinct().orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    return F.lit(False) if lowest is None else F.xxhash64("text") <= lowest


def fit(docs: DataFrame, rows: int = 400, text_col: str = "text", longest: int = 50_000) -> CharNet:
    """Train on at most ``rows`` different texts with findings of known form and ``rows`` of all texts.

    Both are chosen by hash, from texts of at most ``longest`` characters.
    """
    texts = docs.select(docs[text_col].alias("text")).where(F.length("text").between(1, longest))
    known, key = F.col("text").rlike(KNOWN_FORMS), F.xxhash64("text").alias("key")
    chosen = _cut(texts.select(key), rows) | (_cut(texts.where(known).select(key), rows) & known)
    return train([r["text"] for r in texts.where(chosen).distinct().orderBy("text").collect()])


SPAN = T.StructType([T.StructField("kind", T.StringType(), False), T.StructField("start", T.LongType(), False),
                     T.StructField("end", T.LongType(), False), T.StructField("score", T.DoubleType(), False)])


def find_secrets(text: str, net: CharNet) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each finding, by start and then by kind."""
    known = known_spans(text)
    found = [(*span, float(score)) for span, score in zip(known, net.probabilities(text, [span[1:] for span in known]))]
    others = candidate_spans(text, known)
    for at in range(0, len(others), 4096):
        scores = net.probabilities(text, others[at:at + 4096])
        found += [("learned", *others[at + i], float(scores[i])) for i in np.flatnonzero(scores >= net.threshold)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, net: CharNet, text_col: str = "text") -> DataFrame:
    """Append ``secrets``: kind, start, end (code points, end exclusive) and score of each finding.

    Ordered by start, then by kind. Null and empty texts have none; repeated rows
    get the same findings. An input column named ``secrets`` is replaced.
    """
    fields = T.StructType([T.StructField("secrets", T.ArrayType(SPAN, False), False)])
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                    ("end", pa.int64()), ("score", pa.float64())]))
    names = [f.name for f in SPAN]
    return add_columns(docs, text_col, fields, lambda: lambda texts: [
        pa.array([[dict(zip(names, s)) for s in find_secrets(t or "", net)] for t in texts], kind_type)])


def redact(text: str, spans: Sequence[tuple[int, int]], mark: str = "[secret]") -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, net: CharNet, text_col: str = "text") -> DataFrame:
    """Replace every finding in the text itself; null texts stay null and all other columns as they are."""
    clean = lambda text: text and redact(text, [s[1:3] for s in find_secrets(text, net)])
    done = add_columns(docs, text_col, T.StructType([T.StructField(text_col, T.StringType())]),
                       lambda: lambda texts: [pa.array([*map(clean, texts)], pa.string())])
    return done.select(docs.columns)
