"""Find credentials in texts: fixed patterns, and a conditional random field for what they miss.

The field tags each token of a text as the beginning or inside of a secret, or as outside of one. It
weighs the token's own shape, the words and signs around it and traits of the whole text, and the
best sequence of tags is found with the Viterbi algorithm. It is trained on lines that are made up
from a seed, so it needs no labelled secrets and is the same in every run.

Every token is weighed. Where no run of tags could outweigh leaving all tokens outside, they are outside;
the rest of a text are short runs, and decoding these one by one gives the same tags as decoding the
text in one go.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import packed

# kind, pattern, the group that has to be long enough, and its least length
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED, LEAST_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "model")

OUTSIDE, BEGIN, INSIDE = range(3)
TRAINING_LINES = 2500
_TOKEN = re.compile(r"[\w+/.\-]+|[^\w\s+/.\-]+")
_NOTHING = bytes(72)  # weights of a word that training never saw
_TOKENS_KEPT = 1 << 16  # tokens whose weights a task remembers before it starts afresh


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, stop, kind) of the fixed patterns, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    return found + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def shape(token: str) -> tuple[str, ...]:
    """Features of a token by itself."""
    size = len(token)
    if not any(map(str.isalnum, token)):
        return ("sign", f"sign{min(3, size)}")
    digits = changes = dots = 0
    plain = token.isalpha()
    if not plain:
        digits = sum(map(str.isdigit, token))
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
        dots = token.count(".") + token.count("/")
    kinds = f"{digits > 0:d}{token.lower() != token:d}{token.upper() != token:d}{not token.isalnum():d}"
    # Random letters change their case often, names made of words seldom.
    cases = 8 * sum(a.isupper() != b.isupper() for a, b in zip(token, token[1:])) // size
    return (f"length{min(12, size)}", f"cases{cases}", f"cases{cases}length{min(12, size)}", f"size{min(8, size // 5)}", f"kinds{kinds}", f"changes{min(6, changes)}", f"digits{4 * digits // size}",
            f"distinct{min(5, len(set(token)) // 4)}", f"kinds{kinds}size{min(8, size // 5)}", f"ascii{token.isascii():d}",
            f"dots{min(3, dots)}")


def traits(text: str) -> list[str]:
    """Features of a whole text: how much it looks like code or settings."""
    lines = text.count("\n") + 1
    return [f"signs{min(3, (text.count('=') + text.count(':')) // lines)}", f"braces{'{' in text:d}"]


def _made_up(rng: random.Random) -> list[tuple[str, int]]:
    """One invented line as (piece, tag); pieces tagged BEGIN are invented secrets."""
    chars = lambda of, a, b: "".join(rng.choices(of, k=rng.randint(a, b)))
    word = lambda: chars("aeioulnrst", 1, 9)
    letters = string.ascii_letters + string.digits
    secret = rng.choice([lambda: chars("0123456789abcdef", 24, 64), lambda: chars(letters, 20, 44), lambda: chars(letters + "+/", 24, 60),
                         lambda: chars("0123456789ABCDEF", 32, 40), lambda: chars(letters, 10, 16) + chars(string.digits, 1, 3),
                         lambda: chars(string.ascii_letters, 16, 40),
                         lambda: "".join(chars(letters, 2, 6) + rng.choice("!$%&*#@^") for _ in range(rng.randint(2, 4))) + chars(letters, 2, 6),
                         lambda: "AKIA" + chars(string.ascii_uppercase + string.digits, 16, 16), lambda: "ghp_" + chars(letters, 36, 36)])
    name = rng.choice(["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "auth_token", "access_key", "client_secret",
                       "private_key", "credentials", "passphrase", "bearer", "Authorization", "TOKEN", "API_KEY", "PASSWORD"])
    plain = rng.choice([lambda: chars(string.digits, 1, 10), lambda: f"{rng.randint(1, 9)}.{rng.randint(0, 20)}.{rng.randint(0, 9)}",
                        lambda: f"20{rng.randint(10, 30)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"www.{word()}.com/{word()}/{word()}{rng.randint(1, 999)}",
                        lambda: f"{word()}.{word()}{rng.randint(1, 99)}", lambda: word().upper(), lambda: word() + "-" + word(), word,
                        lambda: word() + "".join(word().title() for _ in range(rng.randint(1, 4))), lambda: chars("0123456789abcdef", 6, 10)])
    sign, quote = rng.choice(["=", ":", " = ", ": ", " ", " is ", " => "]), rng.choice(["", '"', "'"])
    if (draw := rng.random()) < 0.45:
        tokens = [(name, OUTSIDE), (sign, OUTSIDE), (quote, OUTSIDE), (secret(), BEGIN), (quote, OUTSIDE)]
        if draw < 0.06:  # a key that goes on over several lines
            tokens[4:4] = [p for _ in range(rng.randint(1, 4)) for p in (("\n", OUTSIDE), (chars(letters + "+/", 40, 64), INSIDE))]
    elif draw < 0.6:
        tokens = [(name, OUTSIDE), (sign, OUTSIDE), (rng.choice([word(), "of", "was", "the"]), OUTSIDE)]
    else:
        tokens = [(word(), OUTSIDE), (sign, OUTSIDE), (quote, OUTSIDE), (plain(), OUTSIDE), (quote, OUTSIDE)]
    around = lambda: [(w, OUTSIDE) for _ in range(rng.randint(0, 5)) for w in (" ", rng.choice([word(), word().title(), word().title() + ".", word() + ",", plain()]), " ")]
    return [*around(), *tokens, *around()]


def made_up_lines(count: int, seed: int) -> list[tuple[str, list[int]]]:
    """Invented lines with the tag of each token, for training and for measuring."""
    rng, out = random.Random(seed), []
    for _ in range(count):
        text, tags = "", []
        for piece, tag in _made_up(rng):
            tags += [tag, *[INSIDE if tag != OUTSIDE else OUTSIDE] * (len(piece) - 1)] if piece else []
            text += piece
        out.append((text, [tags[m.start()] for m in _TOKEN.finditer(text)]))
    return out


class Field:
    """A linear-chain conditional random field over the tokens of a text."""

    def __init__(self, lines: Sequence[tuple[str, list[int]]], rounds: int = 80):
        names: dict[str, int] = {}
        longest = max(len(tags) for _, tags in lines)
        rows, tags = [], np.full((len(lines), longest), -1)
        for i, (text, own) in enumerate(lines):
            tags[i, :len(own)] = own
            for t, features in enumerate(self._features(text)):
                rows += [(i * longest + t, names.setdefault(f, len(names))) for f in features]
        place, feature = np.array(rows).T
        self.names, self.weights, self.moves = names, np.zeros((len(names), 3)), np.zeros((3, 3))
        self._fit(tags, place, feature, rounds)
        self.known: dict[str, bytes] = {}
        self.shapes: dict[tuple, bytes] = {}
        self.sides = self._sides()

    @staticmethod
    def _features(text: str) -> list[list[str]]:
        own, whole = _TOKEN.findall(text), traits(text)
        near = ["", "", *(t.lower()[:16] for t in own), ""]
        return [[*shape(t), *whole, f"before {near[i + 1]}", f"earlier {near[i]}", f"after {near[i + 3]}"] for i, t in enumerate(own)]

    def _fit(self, tags: np.ndarray, place: np.ndarray, feature: np.ndarray, rounds: int) -> None:
        """Gradient steps up the likelihood; expectations come from the forward-backward algorithm."""
        n, longest = tags.shape
        real = tags >= 0
        pairs = real[:, 1:]
        truth = np.eye(3)[np.where(real, tags, 0)] * real[..., None]
        seen = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        values = np.concatenate([self.weights, self.moves])
        mean, spread = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, rounds + 1):
            weights, moves = values[:-3], np.exp(values[-3:])
            scores = np.stack([np.bincount(place, weights[feature, k], n * longest) for k in range(3)], 1).reshape(n, longest, 3)
            local = np.exp(scores - scores.max(axis=2, keepdims=True))
            ahead, back = local.copy(), np.ones_like(local)
            ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, longest):
                ahead[:, t] *= ahead[:, t - 1] @ moves
                ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
            for t in range(longest - 2, -1, -1):
                behind = (local[:, t + 1] * back[:, t + 1]) @ moves.T
                back[:, t] = np.where(pairs[:, t, None], behind / behind.sum(axis=1, keepdims=True), 1.0)
            chance = ahead * back
            chance *= real[..., None] / chance.sum(axis=2, keepdims=True)
            joint = ahead[:, :-1, :, None] * moves * (local * back)[:, 1:, None, :]
            joint *= pairs[..., None, None] / joint.sum(axis=(2, 3), keepdims=True)
            error = (truth - chance).reshape(-1, 3)
            slope = np.concatenate([np.stack([np.bincount(feature, error[place, k], len(weights)) for k in range(3)], 1),
                                    seen - joint.sum(axis=(0, 1))]) / n - 1e-4 * values
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            values = values + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.moves = values[:-3], values[-3:]

    def _weigh(self, features: Sequence[str]) -> np.ndarray:
        return self.weights[[self.names[f] for f in features if f in self.names]].sum(axis=0)

    def _sides(self) -> dict[str, bytes]:
        """For each word that training saw, what it adds to the tokens after, two after and before it."""
        sides: dict[str, np.ndarray] = {}
        for k, side in enumerate(("before ", "earlier ", "after ")):
            for name, i in self.names.items():
                if name.startswith(side):
                    sides.setdefault(name[len(side):], np.zeros((3, 3)))[k] = self.weights[i]
        return {word: parts.tobytes() for word, parts in sides.items()}

    def _parts(self, token: str) -> bytes:
        """What a token adds to its own scores and to those of the tokens after, two after and before it."""
        if len(self.known) >= _TOKENS_KEPT:
            self.known.clear()
        # Plain words are of few shapes, told apart by less than all features.
        title = token[1:].islower() and token[0].isupper()
        if token.isalpha() and (title or token.islower()):
            key = (len(token), title, token.upper() != token, len(set(token)) // 4, token.isascii())
        else:
            key = shape(token)
        if key not in self.shapes:
            self.shapes[key] = self._weigh(shape(token)).tobytes()
        self.known[token] = self.shapes[key] + self.sides.get(token.lower()[:16], _NOTHING)
        return self.known[token]

    def scores(self, own: Sequence[str], whole: Sequence[str]) -> np.ndarray:
        """The weight of each tag for each token; ``whole`` are the text's traits."""
        get = self.known.get
        parts = np.frombuffer(b"".join([get(t) or self._parts(t) for t in own])).reshape(-1, 4, 3)
        total = parts[:, 0] + self._weigh(whole)
        total[1:] += parts[:-1, 1]
        total[2:] += parts[:-2, 2]
        total[:-1] += parts[1:, 3]
        total[0] += self._weigh(["before "])
        total[:2] += self._weigh(["earlier "])
        total[-1] += self._weigh(["after "])
        return total

    def _open(self, scores: np.ndarray) -> np.ndarray:
        """Places of the tokens that lie in some run whose tags may outweigh leaving it outside."""
        gain = np.maximum(0, (self.moves - self.moves[OUTSIDE, OUTSIDE]).max(axis=0))
        most = (scores[:, 1:] - scores[:, :1] + gain[1:]).max(axis=1)
        sums = np.concatenate([[0.0], np.cumsum(most)])
        highest = np.maximum.accumulate(sums[:0:-1])[::-1]
        return np.flatnonzero(highest - np.minimum.accumulate(sums[:-1]) + gain[OUTSIDE] > -1e-6)

    def best(self, scores: np.ndarray, first: bool = True, last: bool = True) -> list[int]:
        """Viterbi: the best tags. Unless ``first`` and ``last``, tokens outside stand at the ends."""
        total, steps = scores[0] + (0 if first else self.moves[OUTSIDE]), []
        for row in scores[1:]:
            ways = total[:, None] + self.moves
            steps.append(ways.argmax(axis=0))
            total = ways.max(axis=0) + row
        tags = [int((total + (0 if last else self.moves[:, OUTSIDE])).argmax())]
        for step in reversed(steps):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def tags(self, text: str) -> dict[int, int]:
        """The tokens that are not outside, with their tags."""
        own = _TOKEN.findall(text)
        if not own:
            return {}
        scores = self.scores(own, traits(text))
        places = self._open(scores)
        scores = scores[places]
        found: dict[int, int] = {}
        ends = np.flatnonzero(np.diff(places) > 1) + 1
        for run, rows in zip(np.split(places, ends), np.split(scores, ends), strict=True):
            if len(run):
                tags = self.best(rows, run[0] == 0, run[-1] == len(own) - 1)
                found.update((int(i), tag) for i, tag in zip(run, tags, strict=True) if tag != OUTSIDE)
        return found

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and stop of each secret, in code points."""
        tags = self.tags(text)
        out: list[tuple[int, int]] = []
        if tags:
            for i, m in enumerate(_TOKEN.finditer(text)):
                if i in tags:
                    if tags[i] == INSIDE and i - 1 in tags:
                        out[-1] = out[-1][0], m.end()
                    else:
                        out.append(m.span())
        return out


@lru_cache(1)
def trained_field(lines: int = TRAINING_LINES, seed: int = 17) -> Field:
    """The field trained on ``lines`` invented lines."""
    return Field(made_up_lines(lines, seed))


def uncovered(text: str, start: int, stop: int, fixed: Sequence[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """The parts of a span that none of ``fixed`` covers, without white space at their ends."""
    for a, b, _ in [*sorted(fixed), (stop, stop, "")]:
        part = text[start:min(a, stop)] if a > start else ""
        if part.strip():
            yield start + len(part) - len(part.lstrip()), start + len(part.rstrip())
        start = max(start, b)


def secret_spans(text: str | None, field: Field) -> list[tuple[int, int, str]]:
    """All secrets of a text by start; the field adds what no pattern's match covers."""
    if not text:
        return []
    fixed = pattern_spans(text)
    found = fixed + [(*part, "model") for a, b in field.spans(text) for part in uncovered(text, a, b, fixed)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(documents: DataFrame, *, text_col: str = "text") -> DataFrame:
    """(row, secrets) for each document: itself, and an array of (start, stop, kind).

    Offsets count code points, with ``stop`` exclusive. NULL and empty texts have none.
    """
    field = documents.sparkSession.sparkContext.broadcast(trained_field())

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": a, "stop": b, "kind": k} for a, b, k in secret_spans(t, field.value)] for t in texts], dtype=object)

    found = F.pandas_udf(find, "array<struct<start:int,stop:int,kind:string>>")
    return packed(documents).withColumn("secrets", found(F.col(f"row.`{text_col}`")))
