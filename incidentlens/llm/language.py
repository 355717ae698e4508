"""Language identification with character language models.

One interpolated Kneser-Ney model per language is fitted on the letters of
words and kept as sorted arrays of n-gram hashes.  A text gets the language
whose model gives the lowest cross-entropy per character.  A text that even
its best model finds far stranger than the texts the model was checked on is
rejected.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import Interned, text_blocks
from incidentlens.shipping import ship_package

ORDER = 4
DISCOUNT = 0.75
#: Documents and characters per language, about, that a model is fitted on.
FIT_DOCUMENTS = 2000
FIT_CHARS = 50_000_000
#: Languages that are learned at most, those with the most documents first.
LANGUAGES = 500
UNDETERMINED = "und"
#: Characters at the average rate that a text's cross-entropy is mixed with
#: before it is compared with the rejection limit, so that a short text is not
#: rejected for one odd word.
PRIOR_CHARS = 50.0
_WORD = regex.compile(r"\p{L}+")
_REMEMBERED = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_EDGE = np.uint64(1)
_FLOOR = 1e-6


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORD.findall(text.lower())


def _ngrams(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of each character's contexts and n-grams, the characters, and the
    word each belongs to.

    Words are scored apart: a word is its letters and a closing edge, and the
    places before it are opening edges.  Entry ``k`` of the contexts is the hash
    of the ``k`` characters before; entry ``k`` of the n-grams adds the character.
    """
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    codes = np.frombuffer("".join(w + "\x01" for w in words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    offset = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    contexts = [np.zeros(len(codes), dtype=np.uint64)]
    for k in range(1, ORDER):
        before = np.full(len(codes), _EDGE)
        inside = np.flatnonzero(offset >= k)
        before[inside] = codes[inside - k]
        contexts.append(_mixed(contexts[-1], before))
    return contexts, [_mixed(~c, codes) for c in contexts], codes, owner


def _mixed(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (codes + _EDGE)) * _MIX
    return mixed ^ (mixed >> np.uint64(29))


def _totals(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, weights, len(found))


def fit_model(words: Counter) -> dict:
    """Interpolated Kneser-Ney tables from word counts.

    The highest order uses counts, the lower ones the number of different
    characters seen before an n-gram.  Each order keeps sorted n-gram hashes with
    their discounted share and sorted context hashes with the weight they leave
    to the next lower order.
    """
    names = list(words)
    contexts, grams, letters, owner = _ngrams(names)
    count = np.array([words[w] for w in names], dtype=np.float64)[owner]
    orders = []
    for k in range(ORDER):
        if k == ORDER - 1:
            weights, gram, context = count, grams[k], contexts[k]
        else:
            _, first = np.unique(grams[k + 1], return_index=True)
            weights, gram, context = np.ones(len(first)), grams[k][first], contexts[k][first]
        keys, totals = _totals(gram, weights)
        _, one = np.unique(gram, return_index=True)
        of_context = context[one]
        held, whole = _totals(of_context, totals)
        kinds = _totals(of_context, np.ones(len(one)))[1]
        orders.append((keys, (totals - DISCOUNT * np.minimum(totals, 1)) / whole[np.searchsorted(held, of_context)], held, DISCOUNT * kinds / whole))
    return {"orders": orders, "uniform": 1.0 / (len(np.unique(letters)) + 1)}


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def word_costs(models: list[dict], words: list[str]) -> np.ndarray:
    """Nats per word (rows) and model (columns), closing edge included."""
    contexts, grams, _, owner = _ngrams(words)
    costs = np.empty((len(words), len(models)))
    for m, model in enumerate(models):
        share = np.full(len(owner), model["uniform"])
        for k, (keys, shares, held, left) in enumerate(model["orders"]):
            share = _lookup(keys, shares, grams[k], 0.0) + _lookup(held, left, contexts[k], 1.0) * share
        costs[:, m] = np.bincount(owner, -np.log(np.maximum(share, _FLOOR)), len(words))
    return costs


def _smoothed(cost: np.ndarray, chars: np.ndarray, mean: float) -> np.ndarray:
    return (cost + PRIOR_CHARS * mean) / (chars + PRIOR_CHARS)


def _fit_language(rows: pd.DataFrame) -> pd.DataFrame:
    """One language's model.  Every fifth text is kept from the counts and sets
    the rejection limit: the strangest of them and once more its distance to the
    mean above it."""
    counted, checked = Counter(), []
    for i, text in enumerate(rows.sort_values("draw")["text"]):
        found = words_of(text)
        if i % 5 == 4:
            checked.append(Counter(found))
        else:
            counted.update(found)
    if not counted:
        return pd.DataFrame({"lang": [], "model": []})
    model = fit_model(counted)
    checked = [c for c in checked if c] or [counted]
    names = list(set(chain.from_iterable(checked)))
    costs = dict(zip(names, word_costs([model], names)[:, 0]))
    cost = np.array([sum(costs[w] * n for w, n in c.items()) for c in checked])
    chars = np.array([sum((len(w) + 1) * n for w, n in c.items()) for c in checked], dtype=np.float64)
    mean = float(cost.sum() / chars.sum())
    worst = float(_smoothed(cost, chars, mean).max())
    model |= {"mean": mean, "limit": worst + max(worst - mean, 0.5)}
    return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "model": [pickle.dumps(model)]})


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  fit_documents: int = FIT_DOCUMENTS, fit_chars: int = FIT_CHARS, most: int = LANGUAGES) -> dict[str, dict]:
    """A model for each of the ``most`` languages with the most documents in ``labelled``.

    About ``fit_documents`` documents per language are drawn by a hash of their
    id, or fewer if these would hold over ``fit_chars`` characters; the models are
    therefore bounded, whatever the size of the corpus.  Rows without text, id or
    language teach nothing.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)).alias("draw")
    ).where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    # One number per language; a join would shuffle all texts before any is left out.
    sizes = known.groupBy("lang").agg(F.count("*").alias("docs"), F.sum(F.length("text")).alias("chars")).orderBy(F.desc("docs"), "lang").limit(most).collect()
    if not sizes:
        return {}
    share = lambda r: min(1 << 30, (fit_documents << 30) // r["docs"], (fit_chars << 30) // max(r["chars"], 1))
    limits = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], share(r))])
    drawn = known.where(F.col("draw") < limits[F.col("lang")])
    models = drawn.groupBy("lang").applyInPandas(_fit_language, "lang string, model binary")
    return {r["lang"]: pickle.loads(r["model"]) for r in models.orderBy("lang").collect()}


def identify(docs: DataFrame, models: dict[str, dict], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id>, lang_pred, score, rejected)`` for every row of ``docs``.

    ``score`` is the chosen language's share of the likelihood per word, between
    0 and 1.  A text that is null or has no letter gets ``und``, score 0, and is
    rejected; so does every text when no language was learned.  Ties go to the
    first language by name.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = sorted(models)
    shared = spark.sparkContext.broadcast([models[n] for n in names])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        known, costs = Interned(), np.empty((0, len(names)))
        chars = np.empty(0)
        for part, texts in text_blocks(batches, "text"):
            if len(known) > _REMEMBERED:
                known, costs, chars = Interned(), np.empty((0, len(names))), np.empty(0)
            found = [words_of(t) if names else [] for t in texts]
            at, fresh = known.number(list(chain.from_iterable(found)))
            if fresh:
                costs = np.concatenate([costs, word_costs(fitted, fresh)])
                chars = np.concatenate([chars, [len(w) + 1.0 for w in fresh]])
            counts = np.array([len(f) for f in found])
            owner = np.repeat(np.arange(len(found)), counts)
            length = np.bincount(owner, chars[at], len(found))
            total = np.stack([np.bincount(owner, costs[at, m], len(found)) for m in range(len(names))] or [np.zeros(len(found))], 1)
            best = total.argmin(1)
            lowest = total[np.arange(len(found)), best]
            share = 1 / np.exp(-(total - lowest[:, None]) / np.maximum(counts, 1)[:, None]).sum(1)
            empty = counts == 0
            strange = np.array([
                bool(e) or _smoothed(c, n, fitted[b]["mean"]) > fitted[b]["limit"] for e, c, n, b in zip(empty, lowest, length, best)
            ], dtype=bool)
            yield pa.RecordBatch.from_arrays([
                part.column(0),
                pa.array([UNDETERMINED if e else names[b] for e, b in zip(empty, best)], pa.string()),
                pa.array(np.where(empty, 0.0, share)),
                pa.array(strange),
            ], names=[id_col, "lang_pred", "score", "rejected"])

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(
        predict, f"`{id_col}` {kind}, lang_pred string, score double, rejected boolean"
    )
