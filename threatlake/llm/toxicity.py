"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abusive text often mentions an identity group, so a naive classifier learns to treat the mention itself as toxic. To
counter this, each labelled sentence with an identity term is paired with counterfactuals that replace or remove the
term, and the squared difference of their raw scores is added to the loss (Garg et al., "Counterfactual fairness in
text classification through robustness", 2019).

The model is a noisy-OR: each distinct word or word prefix independently makes a passage toxic with some probability.
A long text gets the maximum score over its overlapping passages. As a result, a single insult is enough regardless of
text length, non-toxic text cannot dilute it, and weak signals that are far apart do not accumulate.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlake.llm.batches import split_batches
from threatlake.operators.skew import first_per_key
from threatlake.scratch import as_table

# Groups of interchangeable identity terms. Swapping terms within a group should not change a sentence's toxicity.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "russian",
        "turkish",
        "nigerian",
        "canadian",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
MAX_EXAMPLES = 40_000
PASSAGE_CHARACTERS = 4000
THRESHOLD = 0.5

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_HALF_PASSAGE = re.compile(rf"(?s).{{1,{PASSAGE_CHARACTERS // 2}}}\w*")
_STEM_LENGTHS = (4, 5)
_MIN_STEM_LENGTH = min(_STEM_LENGTHS)
_MIN_TOXIC_TEXTS = 2
_MAX_SWEEPS = 60
_TOLERANCE = 1e-3
_FEATURE_BATCH_SIZE = 256
# Soft label of one empty pseudo-example, which keeps the score well defined with single-class or no training data.
_PRIOR = 0.1
# Above this raw score, the non-toxic probability is negligible in double precision.
_SATURATION_SCORE = 50


def features(text: str | None) -> set[str]:
    """Return the distinct case-folded words of a text, plus prefix stems (ending in "-") to match inflected forms.

    A stem shared by several words also yields a feature ending in "--": a single match may be coincidental, whereas
    abusive text tends to use several forms.
    """
    return _extract_features(_words(text))


def _words(text: str | None) -> set[str]:
    """Return the distinct words. Most tokens are duplicates or alphanumeric, so the regex only runs on the rest."""
    tokens = set((text or "").casefold().split())
    alnum_tokens = set(filter(str.isalnum, tokens))
    return alnum_tokens.union(_WORD.findall(" ".join(tokens - alnum_tokens)))


def _extract_features(words: set[str]) -> set[str]:
    stem_counts = Counter(
        [
            f"{word[:length]}-"
            for length in _STEM_LENGTHS
            for word in words
            if len(word) >= length
        ]
    )
    return words.union(
        stem_counts, [f"{stem}-" for stem, count in stem_counts.items() if count > 1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model. A passage's raw score is the intercept plus its feature weights; P(non-toxic) = e^-score."""

    weights: Mapping[str, float]
    intercept: float

    @cached_property
    def _heads(self) -> frozenset[str]:
        """Prefixes of the weighted features, used to skip words that cannot affect the score."""
        return frozenset(feature[:_MIN_STEM_LENGTH] for feature in self.weights)

    def probability(self, text: str | None) -> float:
        prefixes = self._heads
        chunks = _HALF_PASSAGE.findall(text or "")
        chunk_words = [
            {word for word in _words(chunk) if word[:_MIN_STEM_LENGTH] in prefixes}
            for chunk in chunks
        ]
        passages = [
            first | second for first, second in pairwise(chunk_words)
        ] or chunk_words
        return -math.expm1(
            -self.intercept - max(map(self._weight, passages), default=0)
        )

    def _weight(self, words: set[str]) -> float:
        return math.fsum(
            map(self.weights.get, self.weights.keys() & _extract_features(words))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored on the intercept alone."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self.probability(text.as_py()) for text in texts), pa.float64()
            )

        return toxicity(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Only `text` is used for scoring."""
    return docs.where(model.score() < threshold)


def train(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 10.0,
    caution: float = 8.0,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model on `(doc_id, text)` documents and binary `(doc_id, toxic)` labels.

    Training uses at most `max_examples` documents, sampled by id hash, and every feature associated with toxic texts
    in that sample, with no cap on the feature count. Only the sparse matrix of those features over the toxic examples
    is collected to the driver. `fairness` is the weight of the counterfactual penalty (0 disables it). `caution` sets
    the regularization strength: features found in fewer than about `caution` toxic texts are shrunk towards zero.

    Null ids and labels are ignored. Rows are deduplicated by id, and conflicting labels resolve to toxic. Duplicate
    texts count once per label, null text is treated as empty, and long texts are not truncated. With no training
    examples, every text scores 0.1. Other columns are ignored.
    """
    examples = _sample_examples(docs, labels, max_examples)
    n_toxic, n_harmless = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    feature_table = _select_features(
        examples, (n_toxic + _PRIOR) / (n_toxic + n_harmless + 1)
    )
    feature_index = {
        feature: index
        for index, feature in enumerate(feature_table["feature"].to_pylist())
    }
    counterfactuals = [
        (signs, fairness * weight)
        for signs, weight in _aggregate_counterfactuals(
            examples, identity_terms, feature_index
        )
    ]
    weights, intercept = _CoordinateDescentSolver(
        feature_table, n_toxic, n_harmless, counterfactuals, caution
    ).run()
    return ToxicityModel(
        {
            feature: weight
            for feature, weight in zip(feature_index, weights.tolist())
            if weight
        },
        intercept,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample `(text, toxic, digest)` rows. The bounded id sample is broadcast to avoid shuffling unsampled texts."""
    sample_df = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", F.ifnull("text", F.lit("")).alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    deduplicated_df = first_per_key(
        texts_df.withColumn("digest", F.xxhash64("text")), ["doc_id"], ["digest"]
    )
    return as_table(
        first_per_key(deduplicated_df, ["digest", "toxic"], ["doc_id"]).drop("doc_id")
    )


def _select_features(examples: DataFrame, base_rate: float) -> pa.Table:
    """Return `(feature, harmless, toxic)` for features that at least double the toxic odds, most significant first.

    `harmless` is the number of non-toxic texts containing the feature, and `toxic` lists the digests of the toxic ones.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            harmless_counts, toxic_digests = Counter(), defaultdict(list)
            for text, label, digest in zip(
                batch["text"], batch["toxic"].to_pylist(), batch["digest"].to_pylist()
            ):
                text_features = features(text.as_py())
                harmless_counts.update(() if label else text_features)
                for feature in text_features if label else ():
                    toxic_digests[feature].append(digest)
            if batch_features := [*harmless_counts.keys() | toxic_digests.keys()]:
                digest_lists = pa.array(
                    [toxic_digests.get(feature, ()) for feature in batch_features],
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch(
                    {
                        "feature": batch_features,
                        "harmless": [harmless_counts[f] for f in batch_features],
                        "toxic": digest_lists,
                    }
                )

    counts_df = as_table(
        examples.mapInArrow(
            count_features, "feature string, harmless bigint, toxic array<bigint>"
        )
    )
    n_harmless = F.sum("harmless")
    n_toxic = F.sum(F.size("toxic"))
    class_stats = ((n_toxic, base_rate), (n_harmless, 1 - base_rate))
    log_likelihood_ratio = sum(
        F.zeroifnull(observed * F.log(observed / ((n_toxic + n_harmless) * prior)))
        for observed, prior in class_stats
    )
    is_candidate = (n_toxic >= _MIN_TOXIC_TEXTS) & (
        n_toxic * (1 - base_rate) >= 2 * n_harmless * base_rate
    )
    stats_df = counts_df.groupBy("feature").agg(
        is_candidate.alias("suspect"),
        log_likelihood_ratio.alias("surprise"),
        n_harmless.alias("n"),
    )
    matrix_df = (
        counts_df.select("feature", F.explode("toxic").alias("digest"))
        .join(stats_df.where("suspect"), "feature")
        .groupBy("feature", "surprise", F.col("n").alias("harmless"))
        .agg(F.sort_array(F.collect_list("digest")).alias("toxic"))
    )
    return matrix_df.toArrow().sort_by(
        [("surprise", "descending"), ("feature", "ascending")]
    )


def generate_counterfactuals(
    text: str, substitutes: Mapping[str, Sequence[str]]
) -> Iterator[tuple[tuple, tuple, float]]:
    """Yield `(removed features, added features, weight)` for each replacement or removal of an identity term.

    Counterfactuals are generated per sentence, and the weights for each mention sum to 1.
    """
    if _words(text).isdisjoint(substitutes):
        return
    for sentence in _SENTENCE.finditer(text):
        words = _words(sentence[0])
        for term in substitutes.keys() & words:
            original = _extract_features(words)
            for substitute in substitutes[term]:
                swapped = _extract_features((words | {substitute}) - {term})
                yield tuple(sorted(original - swapped)), tuple(
                    sorted(swapped - original)
                ), 1 / len(substitutes[term])


def _aggregate_counterfactuals(
    examples: DataFrame,
    identity_terms: Sequence[Sequence[str]],
    feature_index: Mapping[str, int],
) -> Iterator[tuple[dict[int, int], float]]:
    """Yield `({feature index: sign}, total weight)` per distinct counterfactual, with -1 for removed and 1 for added.

    Only features of identity terms can change, so the term list bounds the amount of data collected to the driver.
    """
    groups = [[term.casefold() for term in group] for group in identity_terms]
    substitutes = {term: group for group in groups for term in group}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = Counter()
        for text in (text.as_py() for batch in batches for text in batch["text"]):
            for removed, added, weight in generate_counterfactuals(text, substitutes):
                weights[" ".join(removed), " ".join(added)] += weight
        if weights:
            removed, added = zip(*weights)
            yield pa.record_batch(
                {"lost": removed, "gained": added, "weight": [*weights.values()]}
            )

    counterfactuals_df = examples.mapInArrow(
        aggregate_partition, "lost string, gained string, weight double"
    )
    for removed, added, weight in sorted(
        counterfactuals_df.groupBy("lost", "gained")
        .agg(F.round(F.sum("weight"), 6))
        .collect()
    ):
        signed_features = ((removed, -1), (added, 1))
        yield {
            feature_index[f]: sign
            for names, sign in signed_features
            for f in names.split()
            if f in feature_index
        }, weight


class _CoordinateDescentSolver:
    """Minimizes a convex objective: log loss + weighted squared counterfactual score gaps + ridge on rare features.

    Takes Newton steps on one weight at a time. Once the most significant features explain the toxic texts, most other
    weights need no update, so features are screened in vectorized batches.
    """

    def __init__(
        self,
        feature_table: pa.Table,
        toxic: int,
        harmless: int,
        counterfactuals: Sequence[tuple],
        caution: float,
    ):
        digest_lists = feature_table["toxic"].combine_chunks()
        self.texts = np.unique(digest_lists.flatten().to_numpy(), return_inverse=True)[
            1
        ]
        self.bounds = np.append(0, np.cumsum(digest_lists.value_lengths().to_numpy()))
        self.harmless = harmless
        self.in_harmless = feature_table["harmless"].to_numpy()

        # Hessian of the two penalties: `stiffness` is the diagonal, `across` holds the sparse off-diagonal entries.
        self.stiffness = (caution / np.diff(self.bounds)) ** 2
        self.across = defaultdict(Counter)
        for signs, weight in counterfactuals:
            for feature, sign in signs.items():
                self.stiffness[feature] += 2 * weight
                self.across[feature].update(
                    {f: 2 * weight * sign * signs[f] for f in signs if f != feature}
                )

        self.weights, self.pressure = np.zeros((2, len(digest_lists)))
        self.intercept = -math.log1p(-_PRIOR)
        self.scores = np.full(toxic, self.intercept)

    def run(self) -> tuple[np.ndarray, float]:
        for _ in range(_MAX_SWEEPS):
            prev_params = np.append(self.weights, math.log(self.intercept))
            for start, end in pairwise(
                [*range(0, len(self.weights), _FEATURE_BATCH_SIZE), len(self.weights)]
            ):
                steps = self._steps(start, end)
                weights = self.weights[start:end]
                for feature in np.flatnonzero(
                    (np.abs(steps) >= _TOLERANCE) | (steps == -weights) & (weights > 0)
                ):
                    self._move(start + feature)
            self._move_intercept()
            if (
                np.abs(
                    np.append(self.weights, math.log(self.intercept)) - prev_params
                ).max()
                < _TOLERANCE
            ):
                break
        return self.weights, float(self.intercept)

    def _steps(self, start: int, end: int) -> np.ndarray:
        """Return the projected Newton step for each weight in `[start, end)`, holding all other weights fixed."""
        block = slice(start, end)
        offsets = self.bounds[start : end + 1]
        derivatives = _loss_derivatives(
            self.scores[self.texts[offsets[0] : offsets[-1]]]
        )
        neg_gradient, curvature = np.add.reduceat(
            derivatives, offsets[:-1] - offsets[0], axis=1
        )
        gradient = (
            self.in_harmless[block]
            + self.stiffness[block] * self.weights[block]
            + self.pressure[block]
            - neg_gradient
        )
        return np.maximum(
            -gradient / (curvature + self.stiffness[block]), -self.weights[block]
        )

    def _move(self, feature: int) -> None:
        [step] = self._steps(feature, feature + 1)
        self.weights[feature] += step
        self.scores[self.texts[self.bounds[feature] : self.bounds[feature + 1]]] += step
        for other_feature, coupling in self.across.get(feature, {}).items():
            self.pressure[other_feature] += coupling * step

    def _move_intercept(self) -> None:
        neg_gradient, curvature = _loss_derivatives(self.scores).sum(
            axis=1
        ) + _PRIOR * _loss_derivatives(self.intercept)
        step = max(
            (neg_gradient - self.harmless - (1 - _PRIOR)) / curvature,
            -self.intercept / 2,
        )
        self.intercept += step
        self.scores += step


def _loss_derivatives(scores: np.ndarray | float) -> np.ndarray:
    """Return the negative first derivative and the second derivative of a toxic example's loss at each raw score."""
    odds = 1 / np.expm1(np.minimum(scores, _SATURATION_SCORE))
    return np.array([odds, odds * (1 + odds)])
