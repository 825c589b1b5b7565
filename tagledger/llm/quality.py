"""Keep documents worth training on: a text classifier, corrected by what is known about their site.

A logistic classifier, fitted on labelled documents, gives each text the chance that it is junk and
the chance that it is toxic. These chances are summed by host and by path below the host over all
documents. A host's rate is shrunk toward the global rate and a path's toward its host's, the more
the fewer documents they have (hierarchical empirical Bayes). The posterior of a document adds its
path's log-odds to the evidence of its own text, which its site's rate leaves out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import cut, packed, small_side, word_bytes

TRAINING_ROWS = 8000  # labelled documents the classifier is fitted on at most
TRAINING_PARTS = 32  # tasks that reduce these documents to numbers
WORDS = 1000  # words with a weight of their own, for each question
LONGEST_WORD = 64  # bytes of such a word at most
KINDS = ("junk", "toxic")
MOST = 0.25  # chance of being junk or toxic from which a document is dropped
_UPPER = bytes(range(65, 91))
_PLAIN = bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)) + b" .,\n\r\t"

_TWICE = re.compile(rb" ([^ ]+)(?= \1 )")  # a word that follows itself


def style(text: str | None, own: list[bytes], distinct: int) -> list[float]:
    """Traits of a text's layout: for the whole text, and for its most unusual line."""
    data = (text or "").encode()
    traits = [(0.0,) * 4]
    for line in data.split(b"\n"):
        size, parts = len(line), line.count(b" ") + 1
        if size > 2:
            traits.append((1 - len(line.translate(None, _UPPER)) / size, len(line.translate(None, _PLAIN)) / size,
                           len(_TWICE.findall(line)) / parts, line.count(b"|") / parts))
    columns = list(zip(*traits, strict=True))
    size = max(1, len(own))
    # Shares are scaled up so that all traits have weights of a like size.
    return [*(5 * sum(c) / len(c) for c in columns), *(5 * max(c) for c in columns), distinct / size, math.log1p(len(own)) / 10,
            len(data) / size / 20, float(not own)]


class Classifier:
    """For each of ``KINDS``: weights of the style traits and of telling words, and a constant."""

    def __init__(self, look: np.ndarray, places: list[np.ndarray], answers: np.ndarray, telling: list[list[str]]):
        """Fit on documents given by their traits ``look`` and by ``places``, the telling words they hold.

        ``answers`` has a column of 0 and 1 for each of ``KINDS``, and ``telling`` a list of words. Places
        count through the sorted words of all lists.
        """
        union = sorted(set().union(*telling))
        rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
        held = np.concatenate([*places, np.zeros(0, np.int16)])
        self.heads, self.words = [], frozenset(w.encode() for w in union)
        for answer, own in zip(answers.T.astype(np.float32), telling, strict=True):
            known = set(own)
            column = np.full(len(union), -1)
            used = [i for i, word in enumerate(union) if word in known]
            column[used] = np.arange(len(used)) + look.shape[1]
            x = np.zeros((len(look), look.shape[1] + len(used) + 1), np.float32)
            x[:, :look.shape[1]], x[:, -1] = look, 1
            inside = column[held] >= 0
            x[rows[inside], column[held[inside]]] = 1
            weights = _fit(x, answer)
            of_word = dict(zip([union[i].encode() for i in used], weights[look.shape[1]:-1].tolist(), strict=True))
            self.heads.append((weights[:look.shape[1]].tolist(), of_word, float(weights[-1])))

    def scores(self, text: str | None) -> list[float]:
        """The log-odds of each of ``KINDS``."""
        own = word_bytes(text)
        held = set(own)
        traits, telling = style(text, own, len(held)), held & self.words
        return [sum(map(mul, traits, weights)) + sum(known.get(w, 0.0) for w in telling) + constant
                for weights, known, constant in self.heads]


def _fit(x: np.ndarray, answer: np.ndarray, rounds: int = 200, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression by gradient steps scaled for each weight."""
    weights, mean, spread = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    if not len(x):
        weights[-1] = -20  # nothing speaks for the answer
        return weights
    for i in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - answer
        slope = (error.astype(np.float32) @ x) / max(1, len(x)) + ridge * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights = weights - 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(spread / (1 - 0.99 ** i)) + 1e-8)
    return weights


def telling_words(held: DataFrame, kind: str) -> list[str]:
    """The up to ``WORDS`` words whose presence says most about ``kind``.

    ``held`` has the distinct ``words`` of each document and its answers, 0 or 1.
    """
    total = held.agg(F.count("*").alias("all"), F.coalesce(F.sum(kind), F.lit(0)).alias("yes")).first()
    both, yes = F.col("both"), F.col("yes")
    odds = F.log((yes + 0.5) / (total["yes"] + 1)) - F.log((both - yes + 0.5) / (total["all"] - total["yes"] + 1))
    counts = held.select(F.explode("words").alias("word"), kind).groupBy("word").agg(
        F.count("*").alias("both"), F.sum(kind).alias("yes")).where("both >= 5")
    gains = counts.select("word", F.round(F.abs(odds) * F.sqrt("both"), 6).alias("gain")).where("gain > 0")
    return [r["word"] for r in gains.orderBy(F.desc("gain"), "word").limit(WORDS).collect()]


def fit_classifier(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS
) -> Classifier:
    """Fit on up to ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id, quality (0: junk) and toxic (1: toxic); rows without either are left out. Of rows
    that repeat an id, one is used. Without labels every document is taken for clean. Texts are reduced to
    numbers where they are: the driver gets the traits of each document and the places of its telling
    words, at most some kilobytes however long the text.
    """
    known = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").select(
        F.col("doc_id").alias("of"), (F.col("quality") == 0).cast("int").alias("junk"), F.col("toxic").cast("int").alias("toxic"))
    picked = small_side(known.orderBy(F.xxhash64("of"), "of").limit(rows), F.lit(24))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        picked, F.col("id") == F.col("of")).groupBy("id").agg(F.min(F.struct("text", *KINDS)).alias("own"))

    def reduce(column: pd.Series) -> pd.DataFrame:
        out = []
        for text in column:
            own = word_bytes(text)
            distinct = set(own)
            out.append((style(text, own, len(distinct)), [w.decode() for w in distinct if len(w) <= LONGEST_WORD]))
        return pd.DataFrame(out, columns=["traits", "words"])

    reduced = F.pandas_udf(reduce, "traits array<float>, words array<string>")
    held = cut(texts.repartition(TRAINING_PARTS, "id").select("id", "own.*").select("id", *KINDS, reduced("text").alias("of")).select(
        "id", *KINDS, "of.*"))
    telling = [telling_words(held, kind) for kind in KINDS]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*telling)))}

    def place(column: pd.Series) -> pd.Series:
        return column.map(lambda own: np.array(sorted(numbers[w] for w in own if w in numbers), np.int16).tobytes())

    found = held.select("id", "traits", *KINDS, F.pandas_udf(place, "binary")("words").alias("places")).collect()
    found.sort(key=lambda r: r["id"])
    look = np.array([r["traits"] for r in found], np.float32).reshape(len(found), len(style("", [], 0)))
    answers = np.array([[r[k] for k in KINDS] for r in found]).reshape(-1, len(KINDS))
    return Classifier(look, [np.frombuffer(r["places"], np.int16) for r in found], answers, telling)


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    inside = F.greatest(F.least(rate, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(inside / (1 - inside))


def site_rates(scored: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """What the sites hold, and the numbers that shrink their rates.

    ``scored`` has host, path and the log-odds of ``KINDS``. The table has a row for each path: the
    sums over its documents and over its host's. The numbers are the global rate of each kind and
    how many documents a host's and a path's prior count for: the more alike sites are, the more.
    """
    sums = [F.count("*").alias("n")] + [F.sum(_chance(F.col(k))).alias(k) for k in KINDS]
    paths = cut(scored.groupBy("host", "path").agg(*sums))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), *[F.sum(k).alias(f"host_{k}") for k in KINDS])
    both = paths.join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of"))).drop("of")

    numbers: dict[str, float] = {}
    total = hosts.agg(F.sum("host_n").alias("n"), F.count("*").alias("sites"), *[F.sum(f"host_{k}").alias(k) for k in KINDS]).first()
    for k in KINDS:
        numbers[k] = rate = (total[k] or 0.0) / max(1, total["n"] or 0)
        for level, table, n, held, prior in (
            ("host", hosts, F.col("host_n"), F.col(f"host_{k}"), F.lit(rate)),
            ("path", both, F.col("n"), F.col(k), F.col(f"host_{k}") / F.col("host_n")),
        ):
            # Variance between sites: what their rates differ by beyond chance.
            spread = table.agg(F.sum(n * (held / n - prior) ** 2), F.count("*"), F.sum(n)).first()
            chance, sites, rows = rate * (1 - rate), spread[1] or 0, spread[2] or 0
            between = max(1e-6, ((spread[0] or 0.0) - sites * chance) / max(1, rows))
            numbers[f"{level}_{k}"] = min(1e6, max(1.0, chance / between))
    return both, numbers


def judge(
    documents: DataFrame, classifier: Classifier, *, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    path_col: str = "lang", most: float = MOST
) -> DataFrame:
    """(id, mark, junk, toxic, keep) for each document: both posterior chances and the verdict.

    ``host_col`` and ``path_col`` name the site and its part; NULL is a site of its own. A document is
    kept unless one of its chances exceeds ``most``. NULL and empty texts are judged as empty texts.
    ``mark`` is a hash of the text, to tell rows with one id apart.
    """
    model = documents.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.value.scores(t) for t in texts], columns=list(KINDS))

    text = F.col(text_col)
    # The scores are a few numbers for each document; they are kept so that texts are judged once.
    scored = cut(documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("mark"), F.col(host_col).alias("host"), F.col(path_col).alias("path"),
        F.pandas_udf(score, "junk double, toxic double")(text).alias("own")))
    rates, numbers = site_rates(scored.select("host", "path", "own.*"))
    sites = small_side(rates.select(F.struct("*").alias("site")), F.lit(100))
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("site.host")) & F.col("path").eqNullSafe(F.col("site.path")))

    def posterior(k: str) -> Column:
        own, site = F.col(f"own.{k}"), F.col("site")
        rate, at_host, at_path = (F.lit(numbers[x]) for x in (k, f"host_{k}", f"path_{k}"))
        host = (site[f"host_{k}"] - _chance(own) + at_host * rate) / (site["host_n"] - 1 + at_host)
        path = (site[k] - _chance(own) + at_path * host) / (site["n"] - 1 + at_path)
        return _chance(own + _log_odds(path) - _log_odds(rate))

    chances = joined.select("id", "mark", *[posterior(k).alias(k) for k in KINDS])
    return chances.withColumn("keep", F.greatest(*KINDS) <= most)


def keep_good(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """The documents that are neither junk nor toxic, unchanged and with their own columns."""
    names = {"id_col": id_col, "text_col": text_col}
    verdicts = judge(documents, fit_classifier(documents, labels, **names), **names, **options)
    gone = small_side(cut(verdicts.where("NOT keep").select(F.struct("id", "mark").alias("gone"))), F.lit(24))
    rows = packed(documents)
    same = F.col(f"row.`{id_col}`").eqNullSafe(F.col("gone.id")) & (F.xxhash64(F.col(f"row.`{text_col}`")) == F.col("gone.mark"))
    return rows.join(gone, same, "left_anti").select("row.*")
