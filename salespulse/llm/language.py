"""Language identification in two steps: the family of the language first, then the language within it.

Close languages, such as Spanish and Portuguese, share most of their letter sequences. A model that has to tell them
from all others at once spends its weights on the easy cases. Here linear support vector machines first tell the
families apart, and others, trained on two languages of one family each, then decide between those.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.common import byte_runs
from salespulse.udf import ship_by_value

ship_by_value(__name__)

#: Language families by ISO 639-1 code. Any other language is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "germanic": "af da de en fy is lb nl nn no sv yi",
    "indic": "bn gu hi mr ne pa sa ur",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

#: Sequences of four bytes are hashed to so many features.
FEATURES = 1 << 13

#: Passes over the sample when a machine is fitted, and the cost of a document on the wrong side.
ROUNDS, COST = 20, 1.0


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes.split()), lang)


def features(data: np.ndarray) -> np.ndarray:
    """The feature of the four bytes from each place on (the last three places have none), ignoring the case of A-Z."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(low) < 4:
        return np.empty(0, np.uint32)
    four = low[:-3] | low[1:-2] << 8 | low[2:-1] << 16 | low[3:] << 24
    return four * np.uint32(2654435761) >> np.uint32(32 - 13)


@dataclass
class Model:
    """``pairs``: the two sides of each machine; ``weights``: a column for each, its intercept last."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray


def shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their shares in hundredths, and a constant as the last feature."""
    found, times = np.unique(features(np.frombuffer(text.encode(), np.uint8)), return_counts=True)
    return np.append(found, FEATURES).astype(int), np.append(times / max(1, times.sum()) * 100, 1.0)


def fit_machine(rows: pd.DataFrame) -> pd.DataFrame:
    """A linear support vector machine with squared hinge loss, by dual coordinate descent.

    ``rows``: ``machine, side`` (1 or -1), ``text``. Gives one row ``machine, weights``.
    """
    rows = rows.sort_values(["side", "doc_id"])
    texts, sides = [shares(x) for x in rows.text], rows.side.to_numpy(float)
    weights, parts = np.zeros(FEATURES + 1), np.zeros(len(texts))
    order = np.random.default_rng(5)
    for _ in range(ROUNDS):
        for i in order.permutation(len(texts)):
            at, value = texts[i]
            slope = sides[i] * (weights[at] @ value) - 1 + parts[i] / (2 * COST)
            part = max(0.0, parts[i] - slope / (value @ value + 1 / (2 * COST)))
            weights[at] += (part - parts[i]) * sides[i] * value
            parts[i] = part
    weights[:-1] *= 100
    return pd.DataFrame({"machine": rows.machine.iloc[:1], "weights": [weights.astype(np.float32)]})


def train(docs: DataFrame, per_side: int = 600) -> Model:
    """Fit on rows ``doc_id, text, lang``; rows without a language or a letter teach nothing.

    Each machine learns from about ``per_side`` documents on either side, chosen by a hash of their ids and shared
    evenly by the languages of that side. The machines are fitted in parallel, a task each. There must be few enough
    languages for a machine for each pair.
    """
    known = docs.where("lang IS NOT NULL").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    families = sorted({family(x) for x in languages})
    members = {f"/{f}": [x for x in languages if family(x) == f] for f in families}  # marked, as a language may have the same name
    pairs = list(combinations(members, 2)) + [(a, b) for a, b in combinations(languages, 2) if family(a) == family(b)]
    if not pairs:
        return Model(languages, [], np.zeros((FEATURES + 1, 0), np.float32))
    lessons = [
        (machine, lang, side, per_side / len(group) / counts[lang])
        for machine, pair in enumerate(pairs)
        for side, name in zip((1, -1), pair)
        for group in (members.get(name, [name]),)
        for lang in group
    ]
    table = docs.sparkSession.createDataFrame(lessons, "machine int, lang string, side int, part double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.join(F.broadcast(table), "lang").where(draw < F.col("part")).where(F.col("text").rlike(r"\p{L}"))
    fitted = chosen.select("machine", "side", "doc_id", "text").groupBy("machine").applyInPandas(fit_machine, "machine int, weights array<float>")
    columns = np.zeros((len(pairs), FEATURES + 1), np.float32)
    for row in fitted.collect():
        columns[row["machine"]] = row["weights"]
    return Model(languages, pairs, columns.T)


def choose(names: list[str], pairs: list[tuple[str, str]], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the name that wins most of its pairs, and the chance that it is right by its closest win."""
    votes = np.zeros((len(margins), len(names)))
    least = np.full((len(margins), len(names)), np.inf)
    for (a, b), margin in zip(pairs, margins.T):
        if a in names and b in names:
            for name, own in ((a, margin), (b, -margin)):
                at = names.index(name)
                votes[:, at] += (own > 0) + np.tanh(own) / 1000
                least[:, at] = np.minimum(least[:, at], own)
    best = votes.argmax(1)
    return best, 1 / (1 + np.exp(-2 * least[np.arange(len(best)), best]))


def predictor(model: Model):
    """A column function from texts to a struct ``lang_pred, score``."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        margins = np.empty((len(texts), len(model.pairs)))
        for first, data, places in byte_runs(texts):
            found = features(data)
            # sequences that reach into the next text count for neither
            last = np.maximum(places[1:] - 3, places[:-1])
            for k in range(len(model.pairs)):
                sums = np.concatenate([[0.0], np.cumsum(model.weights[:-1, k][found], dtype=np.float64), [0.0] * 3])
                sums[len(found) + 1 :] = sums[len(found)]
                margins[first : first + len(last), k] = (sums[last] - sums[places[:-1]]) / np.maximum(1, last - places[:-1]) + model.weights[-1, k]
        families = sorted({family(x) for x in model.languages})
        group, sure = choose([f"/{x}" for x in families], model.pairs, margins)
        names, score = np.empty(len(texts), object), np.zeros(len(texts))
        for at, name in enumerate(families):
            rows = np.flatnonzero(group == at)
            inside = [x for x in model.languages if family(x) == name]
            best, sure_too = choose(inside, model.pairs, margins[rows])
            names[rows], score[rows] = np.array(inside, object)[best], sure[rows] * sure_too
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return predict


def identify_language(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of ``docs``, and a struct ``language`` of ``lang_pred`` and ``score`` (0 to 1).

    Only the text is read, and all of it. ``lang_pred`` is a language that the model has learned, or ``und`` with score
    0 where the text is null or has no letter, or where the model has learned no language. A column of ``docs`` that is
    named ``language`` is replaced.
    """
    unknown = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn("language", unknown)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(has_letter, predictor(model)("text")).otherwise(unknown))
