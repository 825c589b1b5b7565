"""Find personal data in texts: fixed patterns, and a classifier taught by labelers that may be wrong.

Patterns alone find e-mail and IP addresses, payment cards and international phone numbers. Names, street
addresses and other numbers take more: simple labelers look at a candidate's form, at lists of known words
and at the words around it, and each votes for, against or not at all. No one labels a text by hand.
Expectation maximisation estimates from their agreement in the whole corpus how reliable each labeler is,
and so how likely each candidate is personal. A logistic classifier learns these chances from votes and
shape, and decides.

The corpus enters through counts of equal candidates, that is of equal kind, votes and shape. There are at
most ``3 * 3**5 * 2**5`` different ones, so the counts fit the driver whatever the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import packed

KINDS = ("email", "ip", "card", "phone", "name", "address", "number")
GUESSED = KINDS[4:]
LABELERS = ("form", "gazetteer", "before", "after", "company")
ABSTAIN, PERSONAL, OTHER = range(3)
SHAPES = 5  # yes-or-no traits of a candidate
NEAR_CHARS = 60

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TITLES = "Mr|Mrs|Ms|Dr|Dear|Herr|Frau|Señor|Señora|Monsieur|Madame"
_NAME = re.compile(rf"(?<![^\W_])(?!(?:{_TITLES})\b)[A-ZÀ-ÖØ-Þ][^\W\d_]++(?:[ -][A-ZÀ-ÖØ-Þ](?:[^\W\d_]+|\.)){{1,3}}")
_STREET = "street|avenue|road|lane|drive|boulevard|square|calle|avenida|plaza|rue|place|via|rua|straße|strasse|weg|platz|allee"
_HOUSE = re.compile(r"(?<!\w)[0-9]{1,5}(?!\w)")
_HOUSE_FIRST = re.compile(rf"[0-9]{{1,5}},? (?:[^\W\d_]+ ){{1,3}}(?:{_STREET})(?!\w)", re.I)
_HOUSE_LAST = re.compile(rf"(?<!\w)(?:(?:{_STREET}) (?:[^\W\d_]+ ){{1,4}}|[^\W\d_]{{2,30}}(?:{_STREET}) )[0-9]{{1,5}}\Z", re.I)
_STREET_WORD = re.compile(_STREET, re.I)
_NUMBER = re.compile(r"(?<![\w+.,/-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,17}(?![\w/-])")
_KNOWN_NUMBER = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|0[0-9]([ .-]?[0-9]{2}){4}")
_DATED = re.compile(r"(19|20)[0-9]{2}[-. ][0-9]{1,2}[-. ][0-9]{1,2}|[0-9]{1,2}[-. ][0-9]{1,2}[-. ](19|20)[0-9]{2}|(19|20)[0-9]{2} ?- ?(19|20)[0-9]{2}|97[89]-?[0-9-]{10,14}")
_WORD = re.compile(r"[^\W\d_]+")

# Common given names in English, Spanish, French and German.
GIVEN_NAMES = frozenset("""
james mary john patricia robert jennifer michael linda david elizabeth william barbara richard susan joseph jessica thomas sarah
charles karen daniel lisa matthew nancy anthony margaret steven emily paul laura andrew anna peter julia emma oliver sophia
maria jose juan carlos luis ana carmen javier miguel pedro lucia elena pablo sofia diego marta jean pierre marie michel jacques
claire nicolas camille louis sophie antoine juliette hans klaus jürgen wolfgang ursula petra sabine stefan monika heike lukas lena
""".split())
# Capitalised words that stand in titles and in names of places and firms.
NOT_NAMES = frozenset("""
the and of in for on at to january february march april may june july august september october november december monday tuesday
wednesday thursday friday saturday sunday street avenue road university college school company corporation inc ltd gmbh institute
museum park river lake mountain island city county state states united north south east west new chapter table figure section version
""".split())
# Words before and after a candidate that speak for and against personal data.
BEFORE = {w: PERSONAL for w in """mr mrs ms dr name named contact dear regards sincerely señor señora monsieur madame herr frau phone tel
telephone mobile cell call fax ssn passport patient employee customer born address lives resides home account teléfono téléphone telefon
""".split()} | {w: OTHER for w in """order invoice version page pages isbn issn model serial price total part item figure table chapter
article section release build ticket reference museum battle university company""".split()}
AFTER = {w: PERSONAL for w in "born aged lives resides wrote phone email tel ext apt apartment né née geboren".split()} | {
    w: OTHER for w in "km kg mm cm usd eur dollars euros pages items people copies percent units times inc ltd gmbh university museum".split()}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part and a domain, found from the sign between them: long texts have few of these."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            last = found.end()
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, stop, kind) of the fixed patterns, in code points and in order."""
    found = [(a, b, "email") for a, b in _emails(text)]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if len(m[0]) >= 14 and 14 <= len(d := digits(m)) <= 19 and _luhn(d)]
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _votes(text: str, start: int, stop: int, kind: str, company: bool) -> tuple[int, ...]:
    """What each labeler says of a candidate."""
    span = text[start:stop]
    words = [w.lower() for w in _WORD.findall(span)]
    form = gazetteer = ABSTAIN
    if kind == "number":
        # A card number would have passed its check, and been found by its pattern.
        form = OTHER if _DATED.fullmatch(span) or sum(map(str.isdigit, span)) >= 14 else PERSONAL if _KNOWN_NUMBER.fullmatch(span) else ABSTAIN
    elif kind == "name":
        form = OTHER if span.isupper() or _STREET_WORD.fullmatch(words[-1]) else ABSTAIN
        gazetteer = OTHER if NOT_NAMES.intersection(words) else PERSONAL if words[0] in GIVEN_NAMES else ABSTAIN
    else:
        gazetteer = OTHER if NOT_NAMES.intersection(w for w in words if not _STREET_WORD.fullmatch(w)) else PERSONAL
    cue = lambda near, cues: next((cues[w] for w in near if w in cues), ABSTAIN)
    before = [w.lower() for w in _WORD.findall(text, max(0, start - NEAR_CHARS), start)][:-4:-1]
    after = [w.lower() for w in _WORD.findall(text, stop, stop + NEAR_CHARS)][:2]
    return form, gazetteer, cue(before, BEFORE), cue(after, AFTER), PERSONAL if company else ABSTAIN


def _addresses(text: str) -> Iterator[re.Match]:
    """Street names with a house number, which is looked for first, since few words are numbers."""
    for house in _HOUSE.finditer(text):
        found = _HOUSE_FIRST.match(text, house.start()) or _HOUSE_LAST.search(text, max(0, house.start() - NEAR_CHARS), house.end())
        if found:
            yield found


def candidates(text: str, fixed: Sequence[tuple[int, int, str]]) -> list[tuple[int, int, int]]:
    """(start, stop, code) of spans that some labeler takes for personal data and no pattern covers.

    The code holds kind, votes and shape. Of overlapping candidates the first one counts, an address before
    a name before a number.
    """
    taken, out = [(a, b) for a, b, _ in fixed], []
    for kind, find in (("address", _addresses), ("name", _NAME.finditer), ("number", _NUMBER.finditer)):
        for m in find(text):
            start, stop = m.span()
            if any(a < stop and start < b for a, b in taken):
                continue
            company = any(a - NEAR_CHARS < stop and start < b + NEAR_CHARS for a, b, _ in fixed)
            votes = _votes(text, start, stop, kind, company)
            if PERSONAL not in votes[:-1]:  # company alone makes no candidate
                continue
            taken.append((start, stop))
            lone = start == 0 or text[start - 1] == "\n"
            shape = (len(m[0]) > 14, m[0].count(" ") > 1, lone, text[start - 2:start] == ": ", text[stop:stop + 1] in ("", "\n", ",", ";"))
            code = sum(vote * 3 ** i for i, vote in enumerate(votes)) * 2 ** SHAPES + sum(2 ** i for i, yes in enumerate(shape) if yes)
            out.append((start, stop, code * len(GUESSED) + GUESSED.index(kind)))
    return out


def _unpacked(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kind, votes and shape of each code."""
    rest, kind = np.divmod(codes, len(GUESSED))
    votes, shape = np.divmod(rest, 2 ** SHAPES)
    return kind, votes[:, None] // 3 ** np.arange(len(LABELERS)) % 3, shape[:, None] >> np.arange(SHAPES) & 1


def reliabilities(kind: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50, prior: float = 20.0) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over counted candidates.

    Returns the chance of each vote by (kind, labeler, truth), with truth 1 for personal, and the chance that
    each candidate is personal. ``prior`` is the number of imagined candidates behind the assumption that a
    vote is right four times out of five, which decides where the corpus says little.
    """
    assumed = np.array([[0.5, 0.1, 0.4], [0.5, 0.4, 0.1]])
    kinds, labelers = len(GUESSED), np.arange(len(LABELERS))
    chance = np.tile(assumed, (kinds, len(LABELERS), 1, 1))
    share = np.full(kinds, 0.5)
    for _ in range(rounds):
        odds = np.log(share / (1 - share))[kind]
        each = np.log(chance[kind[:, None], labelers, 1, votes] / chance[kind[:, None], labelers, 0, votes])
        personal = 1 / (1 + np.exp(-(odds + each.sum(axis=1))))
        for k in range(kinds):
            own = kind == k
            weights = np.stack([(1 - personal[own]) * counts[own], personal[own] * counts[own]])
            seen = np.stack([weights @ (votes[own] == vote) for vote in range(3)], axis=-1).transpose(1, 0, 2)
            chance[k] = seen + prior * assumed
            share[k] = (weights[1].sum() + prior / 2) / (weights.sum() + prior)
        chance /= chance.sum(axis=3, keepdims=True)
    return chance, personal


class SpanClassifier:
    """Decides on candidates by kind, votes and shape; trained on counted candidates of a corpus."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, rounds: int = 300):
        kind, votes, _ = _unpacked(codes)
        self.chance, personal = reliabilities(kind, votes, counts)
        features = self._features(codes)
        self.weights = np.zeros(features.shape[1])
        heavy = counts / max(1, counts.sum())
        for _ in range(rounds):
            error = (personal - self._score(features)) * heavy
            self.weights += 2.0 * (features.T @ error - 1e-5 * self.weights)

    @staticmethod
    def _features(codes: np.ndarray) -> np.ndarray:
        kind, votes, shape = _unpacked(codes)
        own = np.eye(len(GUESSED))[kind]
        cast = np.eye(3)[votes][:, :, 1:].reshape(len(codes), 2 * len(LABELERS))
        return np.concatenate([own, cast, shape, (own[:, :, None] * cast[:, None, :]).reshape(len(codes), own.shape[1] * cast.shape[1])], axis=1)

    def _score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-features @ self.weights))

    def keeps(self, codes: Sequence[int]) -> list[bool]:
        """Whether each candidate is more likely personal than not."""
        return (self._score(self._features(np.array(codes, np.int64))) > 0.5).tolist()


def fit_classifier(documents: DataFrame, *, text_col: str = "text") -> SpanClassifier:
    """A classifier for the names, addresses and numbers of these documents, from all their candidates."""
    def codes(texts: pd.Series) -> pd.Series:
        return pd.Series([[c for *_, c in candidates(t, pattern_spans(t))] if t else [] for t in texts], dtype=object)

    found = documents.select(F.explode(F.pandas_udf(codes, "array<int>")(F.col(text_col))).alias("code"))
    rows = found.groupBy("code").count().collect()
    code, count = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 2).T
    return SpanClassifier(code, count)


def personal_spans(text: str | None, classifier: SpanClassifier) -> list[tuple[int, int, str]]:
    """All personal data of a text in order: every match of the patterns, and what the classifier adds."""
    if not text:
        return []
    fixed = pattern_spans(text)
    guessed = candidates(text, fixed)
    if not guessed:
        return fixed
    kept = classifier.keeps([code for *_, code in guessed])
    added = [(a, b, GUESSED[code % len(GUESSED)]) for (a, b, code), keep in zip(guessed, kept, strict=True) if keep]
    return sorted(fixed + added, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(documents: DataFrame, classifier: SpanClassifier | None = None, *, text_col: str = "text") -> DataFrame:
    """(row, spans) for each document: itself, and an array of (start, stop, kind).

    Offsets count code points, with ``stop`` exclusive. NULL and empty texts have none. Without a
    ``classifier``, one is fitted to the documents first.
    """
    known = documents.sparkSession.sparkContext.broadcast(classifier or fit_classifier(documents, text_col=text_col))

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "stop": b, "kind": k} for a, b, k in personal_spans(t, known.value)] for t in texts], dtype=object)

    found = F.pandas_udf(find, "array<struct<start:int,stop:int,kind:string>>")
    return packed(documents).withColumn("spans", found(F.col(f"row.`{text_col}`")))
