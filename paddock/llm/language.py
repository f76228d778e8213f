"""Languages of a text as a mixture, inferred from byte trigrams.

Each language has a distribution over hashed trigrams.  Expectation-maximisation
estimates what share of a text each language wrote, and the set of languages is
the one with the best likelihood after a penalty for every further language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.batches import with_text_columns
from paddock.llm.words import text_bytes

BUCKETS = 1 << 15

# Letters keep their byte, with A-Z as a-z; all else is a space.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    names: list[str]
    likelihoods: np.ndarray    # trigrams by languages


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed trigrams of some bytes, without those that span two spaces."""
    own = np.full(len(data) + 2, 32, dtype=np.uint32)     # a space before and after the text
    own[1:-1] = _LETTERS[data]
    codes = (own[:-2] << 16) | (own[1:-1] << 8) | own[2:]
    codes = codes[(own[1:-1] != 32) | (own[:-2] != 32) & (own[2:] != 32)]
    return ((codes * np.uint32(2654435769)) >> np.uint32(17)).astype(np.int64)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn trigram distributions from all rows of `docs` that have text and lang.

    Each task adds up its own rows, so what is gathered is bounded by the number
    of languages and trigram buckets, not by the corpus.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for lang, first, last in zip(batch.column("lang").to_pylist(), offsets, offsets[1:]):
                own = totals.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                found = _trigrams(data[first:last])
                if len(found) > BUCKETS // 8:
                    own += np.bincount(found, minlength=BUCKETS)
                else:
                    np.add.at(own, found, 1)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                 pa.array(own[seen], pa.int64())], names=["lang", "trigram", "n"])

    table = (docs.where("text is not null and lang is not null").select("lang", "text")
             .mapInArrow(count, "lang string, trigram int, n long")
             .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(table["lang"].to_pylist()))
    counts = np.zeros((BUCKETS, len(names)))
    place = {name: i for i, name in enumerate(names)}
    counts[table["trigram"].to_numpy(), [place[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    return LanguageModel(names, (counts + 0.5) / (counts + 0.5).sum(axis=0, keepdims=True))


def _shares(chances: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: the languages' shares and the log-likelihood.

    `chances` has a row for each language and a column for each trigram of the text.
    """
    shares = np.full(len(chances), 1 / len(chances))
    for _ in range(steps if len(chances) > 1 else 0):
        new = shares * (chances @ (1 / (shares @ chances))) / chances.shape[1]
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(np.log(shares @ chances).sum())


def language_mixture(found: np.ndarray, likelihoods: np.ndarray, penalty: float = 2.0) -> np.ndarray:
    """The share of each language in a text with the trigrams `found`.

    Languages join in order of their share in the full mixture for as long as the
    log-likelihood grows by `penalty` times the logarithm of the text's length.
    """
    chances = np.ascontiguousarray(likelihoods[found].T)
    order = np.argsort(-_shares(chances)[0], kind="stable")
    best, value = np.array([1.0]), float(np.log(chances[order[0]]).sum())
    for size in range(2, len(order) + 1):
        shares, own = _shares(chances[order[:size]])
        if own - value < penalty * np.log(len(found) + 1):
            break
        best, value = shares, own
    result = np.zeros(len(order))
    result[order[:len(best)]] = best
    return result


def identify_languages(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """`docs` with `lang_pred`, `score` and `lang_shares`, inferred from `text` alone.

    lang_pred is the language with the largest share of the whole text, score that
    share, and lang_shares maps each language of the chosen set to its share.  A
    text that is null or has no letter, and any text when the model knows no
    language, is `und` with score 0.
    """
    kinds = {"lang_pred": pa.string(), "score": pa.float64(),
             "lang_shares": pa.map_(pa.string(), pa.float64())}

    def compute(texts):
        data, offsets = text_bytes(texts)
        values = {name: [] for name in kinds}
        for i, (first, last) in enumerate(zip(offsets, offsets[1:])):
            found = _trigrams(data[first:last])
            plain = _LETTERS[data[first:last]]
            has_letter = ((plain >= 97) & (plain <= 122)).any() or any(
                c.isalpha() for c in texts[i].as_py() or "")
            if not (has_letter and len(found) and model.names):
                shares, name, score = {}, "und", 0.0
            else:
                mix = language_mixture(found, model.likelihoods)
                shares = {model.names[k]: float(mix[k]) for k in np.flatnonzero(mix)}
                name = max(shares, key=shares.get)
                score = min(1.0, shares[name])
            for key, value in zip(kinds, (name, score, list(shares.items()))):
                values[key].append(value)
        return values

    return with_text_columns(docs, kinds, compute, keep_text)
