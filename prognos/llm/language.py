"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and one binary character-n-gram
classifier per bit says on which side a text stands.  The prediction is the codeword with the
smallest loss, each bit weighted by how reliably its classifier recognised that
language in the labelled texts; a text whose two best codewords cost nearly the same is flagged as ambiguous.

The classifiers are log-ratios of n-gram counts, so fitting is one grouped count over all labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm.words import LOWER, as_bytes, chunks

FEATURE_BITS = 14
UNDETERMINED = "und"
#: Below this score the two nearest codewords are nearly as good as each other.
AMBIGUOUS_BELOW = 0.02

_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_FOLD = np.where(_LETTER, LOWER, 0x20).astype(np.uint8)


def _features(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """(hashed four-byte run at every byte, offsets of the texts); what isn't a letter counts as a space."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0]: offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
    folded = np.concatenate([_FOLD[data], np.full(3, 0x20, np.uint8)]).astype(np.uint32)
    run = folded[:-3] | folded[1:-2] << np.uint32(8) | folded[2:-1] << np.uint32(16) | folded[3:] << np.uint32(24)
    return (run * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS), offsets - offsets[0]


def codewords(n: int) -> np.ndarray:
    """A (languages, bits) matrix of -1 and 1: every way to split a few languages in two, or many random splits."""
    if n <= 6:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1).astype(np.float32)
    rng = np.random.default_rng(7)
    bits = int(np.ceil(15 * np.log2(n)))
    sides = [rng.permutation(np.arange(n) % 2) for _ in range(bits)]
    return np.where(np.array(sides).T, 1, -1).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray        # (languages, bits)
    weights: np.ndarray      # (features, bits) log-ratios
    reliability: np.ndarray  # (languages, bits), each row sums to 1

    def margins(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Mean log-ratio per text and bit; 0 for an empty text."""
        features, offsets = _features(texts)
        n = np.diff(offsets)
        sums = np.zeros((len(n), self.codes.shape[1]))
        filled = np.flatnonzero(n)
        if len(filled):
            for bit in range(sums.shape[1]):
                sums[filled, bit] = np.add.reduceat(self.weights[:, bit][features], offsets[:-1][filled], dtype=np.float64)
        return sums / np.maximum(n, 1)[:, None]

    def predict(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest codeword, score from 0 for a tie to 1 for no loss) per text."""
        if len(self.languages) < 2:
            return np.zeros(len(texts), np.int64), np.full(len(texts), float(len(self.languages)))
        per_bit = np.logaddexp(0, -8 * self.margins(texts)[:, None, :] * self.codes[None])
        loss = np.einsum("tlb,lb->tl", per_bit, self.reliability)
        two = np.partition(loss, 1, axis=1)[:, :2]
        return loss.argmin(axis=1), 1 - two[:, 0] / np.maximum(two[:, 1], 1e-300)


def _has_letter(texts: list[bytes]) -> np.ndarray:
    return np.array([any(c.isalpha() for c in t[:64].decode(errors="ignore")) or any(c.isalpha() for c in t.decode()) for t in texts], dtype=bool)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from every row with a text and a language; other rows are ignored.

    Only counts per language and feature (16,384 features) reach the driver.
    Without labelled rows the model knows no language.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = as_bytes(batch.column("text")), np.array(batch.column("lang").to_pylist(), dtype=object)
            for a, b in chunks(texts):
                features, offsets = _features(texts.slice(a, b - a))
                kind, at = np.unique(langs[a:b].astype(str), return_inverse=True)
                own = np.repeat(at, np.diff(offsets))
                table = np.bincount((own << FEATURE_BITS) + features, minlength=len(kind) << FEATURE_BITS)
                for k, row in zip(kind.tolist(), table.reshape(len(kind), -1)):
                    seen[k] = seen.get(k, 0) + row
        for k, row in seen.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(row[used])],
                                             names=["lang", "feature", "n"])

    totals = labelled.mapInArrow(count, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    rows = totals.toPandas()
    languages = sorted(rows["lang"].unique().tolist())
    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    counts[np.searchsorted(languages, rows["lang"].to_numpy(dtype=object)) if len(rows) else [], rows["feature"].to_numpy(dtype=np.int64)] = rows["n"]
    codes = codewords(len(languages))
    share = (counts + 0.5) / np.maximum(1, (counts + 0.5).sum(axis=1, keepdims=True)) if languages else counts
    ratios = [np.log(share[side > 0].mean(axis=0)) - np.log(share[side < 0].mean(axis=0)) for side in codes.T]
    weights = np.array(ratios, dtype=np.float32).T if ratios else np.zeros((1 << FEATURE_BITS, 0), np.float32)
    model = LanguageModel(languages, codes, weights, np.ones_like(codes) / max(1, codes.shape[1]))
    if len(languages) > 1:
        model.reliability = _reliability(labelled, model)
    return model


def _reliability(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """How often each bit's classifier is right on each language, as weights that sum to 1 per language."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        known = shared.value
        right, n = np.zeros(known.codes.shape), np.zeros(len(known.languages), np.int64)
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            at = np.searchsorted(known.languages, batch.column("lang").to_pylist())
            for a, b in chunks(texts, 1 << 20):
                np.add.at(right, at[a:b], known.margins(texts.slice(a, b - a)) * known.codes[at[a:b]] > 0)
                np.add.at(n, at[a:b], 1)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(right[used].tolist(), pa.list_(pa.float64()))],
                                         names=["language", "n", "right"])

    sums = [F.sum(F.col("right")[b]).alias(f"b{b}") for b in range(model.codes.shape[1])]
    rows = labelled.mapInArrow(judge, "language bigint, n bigint, right array<double>").groupBy("language").agg(F.sum("n").alias("n"), *sums)
    out = np.full(model.codes.shape, 1e-6)
    for r in rows.collect():                           # one row per language
        out[r["language"]] += np.array([r[f"b{b}"] for b in range(out.shape[1])]) / r["n"]
    return out / out.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Only the text is used.  A text that is NULL or has no letter is ``und`` with score 0,
    as is any text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest).alias("row") if rest else F.lit(0).alias("row"), F.col(text).alias("text"))

    def predict(batches):
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            for a, b in chunks(texts, 1 << 20):
                part = texts.slice(a, b - a)
                best, score = known.predict(part)
                lettered = _has_letter(part.to_pylist()) & (len(known.languages) > 0)
                best = np.where(lettered, best, len(known.languages))
                score = np.where(lettered, np.clip(score, 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(a, b - a), batch.column("text").slice(a, b - a), pa.array(names[best].tolist(), pa.string()),
                     pa.array(score), pa.array(lettered & (score < AMBIGUOUS_BELOW))],
                    names=["row", "text", "lang_pred", "score", "ambiguous"])

    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(predict, f"row {kind}, text string, lang_pred string, score double, ambiguous boolean")
    return out.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns],
                      "lang_pred", "score", "ambiguous")
