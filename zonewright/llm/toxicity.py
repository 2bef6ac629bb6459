"""Score documents for toxicity by fuzzy matching against a lexicon learned from labelled data."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc
from pyspark.sql.pandas.types import from_arrow_type

from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.llm.batches import (
    limit_arrow_batch_size,
    release_working_memory,
    text_chunks,
)
from zonewright.llm.corpus import (
    sample_labels,
    select_texts,
    with_computed_columns,
    extract_words,
)
from zonewright.llm.lexicon import TermMatcher, find_terms
from zonewright.operators.skew import Lookup, checkpoint_for_joins

# The lexicon and allowlist are broadcast, so each is capped at this many words, keeping those with the most evidence.
MAX_WORDS = 100_000
MAX_WORD_LENGTH = 40
# Length of the prefix used as a word's stem. Counts are pooled across words with the same stem.
STEM_LENGTH = 4
# A word becomes a term only if, in at least one toxic document, no other word outweighs it by more than this factor.
EXPLAINED_AWAY_RATIO = 1.25
# Multiplier applied to a match's weight per unit of edit distance.
EDIT_DISCOUNT = 0.6
# Maximum occurrences of a spelling counted per text, so that repeating an ambiguous word cannot saturate the score.
MAX_COUNTED_REPEATS = 2
# Standard deviation of the Gaussian prior that regularizes the fitted coefficients towards their defaults.
PRIOR_STDDEV = 3.0

_MATCH_TYPE = pa.struct(
    {
        "word": pa.string(),
        "term": pa.string(),
        "edits": pa.int32(),
        "context": pa.float64(),
    }
)
_EVIDENCE_TYPE = pa.struct({"evidence": pa.float64(), "matches": pa.list_(_MATCH_TYPE)})
_FEATURES = ("1D", "log1p(findings.evidence)")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression that scores a text from its matches. Construct it directly or use `fit`.

    Attributes:
        terms: Single lowercase words, each mapped to a weight from 0 to 1.
        harmless: Allowlist of benign words that would otherwise fuzzy-match a term.
        coefficients: The intercept (log-odds of a text with no matches) and the slope on log1p(evidence).
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, float] = (-3.0, 8.0)

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> "ToxicityModel":
        """Fit a model on the documents that `labels` marks as `toxic` (1) or clean (0), joined on `doc_id`.

        Word counts use all labelled documents. The regression is fitted on a sample of up to about `max_examples`.
        Null labels are ignored, conflicting labels resolve to toxic, and identical texts are deduplicated. If either
        class has no examples, the model matches nothing.
        """
        labelled = labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(toxic AS INT) != 0 AS toxic"
        ).dropna()
        labelled = Lookup(labelled, ["doc_id"]).join(
            select_texts(docs).selectExpr("doc_id", "xxhash64(text) AS text_hash")
        )
        deduplicated = summarize(
            labelled, ["text_hash"], doc_id="min(doc_id)", toxic="max(toxic)"
        ).drop("text_hash")
        examples = Lookup(deduplicated, ["doc_id"], n_toxic="count_if(toxic)")
        if examples.figures["n_toxic"] in (0, examples.rows):
            return cls({})
        texts = examples.join(select_texts(docs))
        counts = summarize(
            _distinct_words(texts),
            ["word"],
            n_toxic="count_if(toxic)",
            n_clean="count_if(NOT toxic)",
        )
        counts = checkpoint_for_joins(counts)
        terms = _select_toxic_terms(
            texts, counts, examples.figures["n_toxic"] / examples.rows
        )
        model = cls(terms, _build_allowlist(counts, terms))
        sample = Lookup(sample_labels(examples.table, max_examples), ["doc_id"]).join(
            select_texts(docs)
        )
        columns = (
            model._with_findings(sample)
            .selectExpr("double(toxic)", *_FEATURES)
            .toArrow()
            .columns
        )
        train_data = np.column_stack([column.to_numpy() for column in columns])
        return replace(
            model,
            coefficients=_fit_logistic_regression(
                train_data[:, 1:], train_data[:, 0], np.array(model.coefficients)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return all rows and columns of `docs`, plus a `score` from 0 to 1 and the `matches` that explain it.

        Each match contributes its term's weight, discounted per edit and scaled by context: down inside a quotation
        or near reported speech, and up near words that address someone. The score depends only on the text, so rows
        with null or duplicate ids are scored normally. A null or empty text has no matches and gets the baseline
        score for zero evidence.
        """
        return with_computed_columns(
            docs, self._with_findings, score=self._score(), matches="findings.matches"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`."""
        return with_computed_columns(
            docs,
            lambda df: self._with_findings(df).where(f"{self._score()} < {threshold}D"),
        )

    def _score(self) -> str:
        logit = " + ".join(
            f"{weight}D * {feature}"
            for weight, feature in zip(self.coefficients, _FEATURES)
        )
        return f"1 / (1 + exp(-({logit})))"

    def _with_findings(self, df: DataFrame) -> DataFrame:
        limit_arrow_batch_size(df.sparkSession)
        broadcast_lexicon = df.sparkSession.sparkContext.broadcast(
            (dict(self.terms), self.harmless)
        )

        @arrow_udf(from_arrow_type(_EVIDENCE_TYPE))
        def compute_findings(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            terms, allowlist = broadcast_lexicon.value
            matcher = TermMatcher(terms)
            for texts in text_batches:
                chunks = text_chunks(pa.record_batch({"text": texts.fill_null("")}))
                yield pa.concat_arrays(
                    [
                        _compute_evidence(chunk["text"], matcher, terms, allowlist)
                        for chunk in chunks
                    ]
                )
            release_working_memory()

        # Mark the UDF nondeterministic so Spark evaluates it once per row, however often its result is referenced.
        return df.withColumn("findings", compute_findings.asNondeterministic()("text"))


def _compute_evidence(
    texts: pa.Array,
    matcher: TermMatcher,
    terms: Mapping[str, float],
    allowlist: frozenset[str],
) -> pa.StructArray:
    matches, lengths = find_terms(texts, matcher, allowlist)
    rows = [{"evidence": 0.0, "matches": []} for _ in lengths]
    context_scores = defaultdict(list)
    for match in matches:
        rows[match.row]["matches"].append(match[1:])
        context_scores[match[:-1]].append(match.context)
    for (row_index, _, term, edits), scores in context_scores.items():
        # Spurious matches are likelier in long texts, so discount low-confidence ones. A confidence of 1 is unaffected.
        confidence = (terms[term] * EDIT_DISCOUNT**edits) ** (
            1 + math.log1p(lengths[row_index] / 1000)
        )
        rows[row_index]["evidence"] += confidence * sum(
            sorted(scores)[-MAX_COUNTED_REPEATS:]
        )
    return pa.array(rows, _EVIDENCE_TYPE)


def _distinct_words(texts: DataFrame) -> DataFrame:
    words = texts.selectExpr(
        "doc_id", "toxic", f"explode(array_distinct({extract_words('text')})) AS word"
    )
    return words.where(f"length(word) <= {MAX_WORD_LENGTH}")


def _select_toxic_terms(
    texts: DataFrame, counts: DataFrame, base_rate: float
) -> dict[str, float]:
    """Select the most predictive words of each toxic document, weighted by a conservative precision estimate.

    The estimate is the lower bound of the Wilson score interval (z = 2), for the word or for all words with its
    stem. It must exceed the toxic base rate by more than a third of the gap between that rate and 1.
    """
    word_and_stem_sql = f"explode(array(word, concat(left(word, {STEM_LENGTH}), '-')))"
    counts = summarize(
        with_sql_columns(counts, key=word_and_stem_sql),
        ["key"],
        hits="sum(n_toxic)",
        n="sum(n_toxic + n_clean)",
    )
    weights = counts.selectExpr(
        "key", "(hits + 2 - 2 * sqrt(hits / n * (n - hits) + 1)) / (n + 4) AS weight"
    )
    candidates = Lookup(
        weights.where(f"weight > {base_rate + (1 - base_rate) / 3}D"), ["key"]
    )
    word_keys = with_sql_columns(
        _distinct_words(texts.where("toxic")), key=word_and_stem_sql
    )
    candidates_by_doc = summarize(
        candidates.join(word_keys),
        ["doc_id"],
        words="collect_set(struct(word, weight))",
        best="max(weight)",
    )
    top_words = candidates_by_doc.selectExpr("best", "inline(words)").where(
        f"weight * {EXPLAINED_AWAY_RATIO}D >= best"
    )
    terms = summarize(top_words, ["word"], weight="max(weight)").orderBy(
        desc("weight"), "word"
    )
    return dict(terms.take(MAX_WORDS))


def _build_allowlist(counts: DataFrame, terms: Mapping[str, float]) -> frozenset[str]:
    """Return words that would match a term but occur in multiple clean documents, and more often than in toxic ones."""
    broadcast_terms = counts.sparkSession.sparkContext.broadcast(list(terms))

    def filter_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(broadcast_terms.value)
        for batch in batches:
            yield batch.filter(
                [
                    matcher.closest(word) is not None
                    for word in batch["word"].to_pylist()
                ]
            )

    clean_words = counts.where("n_clean > greatest(n_toxic, 1)")
    false_positives = clean_words.mapInArrow(
        filter_fuzzy_matches, clean_words.schema
    ).orderBy(desc("n_clean"), "word")
    return frozenset(row.word for row in false_positives.take(MAX_WORDS))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray
) -> tuple[float, ...]:
    """Compute the MAP coefficients under a Gaussian prior, using Newton's method with a clipped step size."""
    coefficients = prior_mean.copy()
    prior_precision = PRIOR_STDDEV**-2
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (probabilities - labels) + prior_precision * (
            coefficients - prior_mean
        )
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + prior_precision * np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(coefficients.round(6).tolist())
