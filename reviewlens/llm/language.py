"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of letters, learned from a bounded
sample of labelled documents. All models share sorted arrays of n-gram hashes with one
column of log-probabilities per language, so that a text is looked up once for all of
them. The language with the lowest cross-entropy per character wins. How far it is
ahead of the second, calibrated on documents that the models have not seen, gives the
probability that it is right, below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from reviewlens.llm.quality import fit_logistic
from reviewlens.llm.text import cuts, utf8
from reviewlens.sources.storage import written
from reviewlens.sources.tables import read_table

#: Characters of an n-gram, and the Kneser-Ney discount.
ORDER, DISCOUNT = 4, 0.75
#: Labelled documents per language that the models learn from, and others that the
#: probabilities are calibrated on.
LEARN_TEXTS, CALIBRATE_TEXTS = 400, 200
#: Least probability of an accepted prediction.
ACCEPTED = 0.5
UNDETERMINED = "und"

_WIDTH = np.uint64(16)
_MASKS = [np.uint64(2 ** (16 * n) - 1) for n in range(ORDER)] + [np.uint64(2**64 - 1)]


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, and the texts' offsets.

    Characters are lower-case letters with one space for all that lies between them. An
    n-gram's hash is the low 16 bits of each character. Texts without letters are empty.
    """
    lead = " " * (ORDER - 1)
    texts = [lead + t.lower() for t in texts]
    ends = np.concatenate([[0], np.cumsum(list(map(len, texts)))]).astype(np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    for i in range(ORDER - 1):
        keep[ends[:-1] + i] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[ends]
    codes = np.where(letter, codes & 0xFFFF, 32)[keep].astype(np.uint64)
    out = np.zeros(len(codes), np.uint64)
    for i in range(ORDER):
        out[i:] |= codes[: len(codes) - i] << np.uint64(16 * i)
    inner = np.ones(len(codes), bool)
    for i in range(ORDER - 1):
        inner[kept[:-1] + i] = False
    return out[inner], kept - np.arange(len(kept)) * (ORDER - 1)


@dataclass(frozen=True)
class LanguageModels:
    """By order: sorted n-grams with log-probabilities, and sorted contexts with backoff weights."""

    languages: list[str]
    keys: list[np.ndarray]
    values: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    def log_probabilities(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of each n-gram's last character after the others, a column per language."""
        if not order:
            return np.full((len(gram), len(self.languages)), -np.log(2.0**16))
        at = np.minimum(np.searchsorted(self.keys[order], gram), len(self.keys[order]) - 1)
        out = self.values[order][at]
        missing = np.flatnonzero(self.keys[order][at] != gram)
        if len(missing):
            context = gram[missing] >> _WIDTH
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            known = self.contexts[order][at] == context
            weight = np.where(known[:, None], self.weights[order][at], 0)
            out[missing] = weight + self.log_probabilities(gram[missing] & _MASKS[order - 1], order - 1)
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per character, a row per text and a column per language; and each text's length."""
        gram, offsets = grams(texts)
        sums = np.zeros((len(gram) + 1, len(self.languages)))
        np.cumsum(self.log_probabilities(gram), axis=0, out=sums[1:])
        size = np.diff(offsets)
        return -np.diff(sums[offsets], axis=0) / np.maximum(size, 1)[:, None], size


def fit_models(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's distinct n-grams, sorted, and their counts.

    Shorter n-grams count the different characters before them and not occurrences.
    """
    names = sorted(counts)
    models = LanguageModels(names, *([np.empty(0)] * (ORDER + 1) for _ in range(4)))
    levels = {ORDER: [counts[n] for n in names]}
    for order in range(ORDER, 1, -1):
        levels[order - 1] = [
            np.unique(gram & _MASKS[order - 1], return_counts=True) for gram, _ in levels[order]
        ]
    for order in range(1, ORDER + 1):
        level = levels[order]
        keys = np.unique(np.concatenate([g for g, _ in level]))
        contexts = np.unique(keys >> _WIDTH)
        lower = np.exp(models.log_probabilities(keys & _MASKS[order - 1], order - 1))
        values, weights = np.empty(lower.shape), np.zeros((len(contexts), len(names)))
        for i, (gram, count) in enumerate(level):
            at = np.searchsorted(contexts, gram >> _WIDTH)
            total, kinds = np.bincount(at, count, len(contexts)), np.bincount(at, minlength=len(contexts))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            weights[:, i] = np.log(weight)
            own = np.zeros(len(keys))
            own[np.searchsorted(keys, gram)] = (count - DISCOUNT) / total[at]
            values[:, i] = np.log(own + weight[np.searchsorted(contexts, keys >> _WIDTH)] * lower[:, i])
        models.keys[order], models.values[order] = keys, values
        models.contexts[order], models.weights[order] = contexts, weights
    return models


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("language").to_pylist())
        texts = np.array(batch.column("text").to_pylist(), object)
        for language in np.unique(languages).tolist():
            gram, count = np.unique(grams(texts[languages == language].tolist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(count)],
                ["language", "gram", "times"],
            )


@dataclass(frozen=True)
class Identifier:
    """Language models with the calibration of their margins."""

    models: LanguageModels
    slope: float
    constant: float

    def margins(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, lead over the second in log-probability, and length of each text."""
        if not self.models.languages:
            return np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        entropy, size = self.models.cross_entropies(texts)
        if entropy.shape[1] < 2:
            return np.zeros(len(texts), np.int64), np.sqrt(size), size
        second = np.partition(entropy, 1, axis=1)[:, 1]
        return entropy.argmin(1), (second - entropy.min(1)) * np.sqrt(size), size

    def predict(self, text: Column) -> Column:
        """Struct of ``language``, ``score`` (probability that it is right) and ``accepted``.

        A null text, or one without a letter, is undetermined with a score of 0, and so are
        all if no language was learned.
        """

        def identify(texts: pa.Array) -> pa.Array:
            names = np.array([*self.models.languages, UNDETERMINED], object)
            best, score = [np.empty(0, np.int64)], [np.empty(0)]
            for a, b in cuts(utf8(texts)[1]):
                some = [t or "" for t in texts[a:b].to_pylist()]
                language, lead, size = self.margins(some)
                best.append(np.where(size > 0, language, len(names) - 1))
                right = 1 / (1 + np.exp(-np.clip(self.slope * lead + self.constant, -30, 30)))
                score.append(np.where(size > 0, right, 0))
            score = np.concatenate(score)
            language = pa.array(names[np.concatenate(best)], pa.string())
            return pa.StructArray.from_arrays(
                [language, pa.array(score), pa.array(score >= ACCEPTED)], ["language", "score", "accepted"]
            )

        kind = StructType(
            [
                StructField("language", StringType()),
                StructField("score", DoubleType()),
                StructField("accepted", BooleanType()),
            ]
        )
        return F.arrow_udf(identify, kind)(text)


def learn_languages(labelled: DataFrame) -> Identifier:
    """Fit and calibrate models on rows of ``text`` and ``language``.

    Takes LEARN_TEXTS and CALIBRATE_TEXTS whole texts of each language, chosen by hash;
    rows with a null are ignored and copies of a text count once. Without any labelled
    text, no language is learned. Texts are chosen by their hashes alone, so that only
    the chosen ones leave the tasks that read them.
    """
    hashed = labelled.where("language IS NOT NULL AND text IS NOT NULL").select(
        "language", "text", F.xxhash64("text").alias("hash")
    )
    chosen = (
        hashed.select("language", "hash")
        .distinct()
        .withColumn("nth", F.row_number().over(Window.partitionBy("language").orderBy("hash")))
        .where(F.col("nth") <= LEARN_TEXTS + CALIBRATE_TEXTS)
    )
    sample = written(
        hashed.join(written(chosen, "language-choice"), ["language", "hash"])
        .groupBy("language", "nth")
        .agg(F.min("text").alias("text")),
        "language-sample",
    )
    # Every third text calibrates, so that few labels are shared out as well.
    learn, calibrate = sample.where("nth % 3 > 0"), sample.where("nth % 3 = 0")
    rows = (
        learn.select("language", "text")
        .mapInArrow(_gram_counts, "language string, gram long, times long")
        .groupBy("language", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    language = np.array(rows.column("language").to_pylist(), object)
    gram, times = rows.column("gram").to_numpy().view(np.uint64), rows.column("times").to_numpy()
    counts = {}
    for name in set(language.tolist()):
        mine = np.flatnonzero(language == name)
        mine = mine[np.argsort(gram[mine])]
        counts[name] = gram[mine], times[mine]
    if not counts:
        return Identifier(LanguageModels([], [], [], [], []), 1.0, 0.0)
    fresh = Identifier(fit_models(counts), 1.0, 0.0)
    tests = calibrate.select("language", "text").collect()
    if not tests:
        return fresh
    best, lead, size = fresh.margins([r["text"] for r in tests])
    right = np.array([r["language"] for r in tests], object) == np.array(fresh.models.languages, object)[best]
    slope, constant = fit_logistic(lead[size > 0, None], right[size > 0].astype(float)).tolist()
    return Identifier(fresh.models, max(slope, 0.0), constant)


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of all ``documents``, a quarter of which is held out of learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    identifier = learn_languages(
        documents.where(~held_out).select("text", F.col("lang").alias("language"))
    )
    found = documents.select(
        "doc_id", held_out.alias("held_out"), identifier.predict(F.col("text")).alias("found")
    )
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"
    )
