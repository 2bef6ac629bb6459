"""A naive Bayes classifier that predicts domain probabilities for each document. Runs entirely in the JVM."""

import math

from pyspark.sql import DataFrame

from zonewright.functions.expressions import (
    array_of,
    with_sql_columns,
    literal,
    summarize,
    array_sum,
)
from zonewright.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sample_labels,
    select_texts,
    extract_words,
)
from zonewright.operators.skew import Lookup

MAX_DOMAINS = 100
# Words are hashed into this many features, which bounds the model size regardless of the vocabulary.
N_FEATURES = 1 << 16
SMOOTHING = 0.1

_FEATURE_INDEX_EXPR = f"pmod(hash(word), {N_FEATURES})"


class DomainClassifier:
    """Multinomial naive Bayes on hashed words, trained from `labels` that map `doc_id` to `domain`.

    Training uses at most about `max_examples` labelled rows. Labels containing nulls and examples without words are
    ignored. A document with multiple domains counts as an example of each.

    Attributes:
        domains: The domains that have training examples, in alphabetical order.
    """

    def __init__(
        self, docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
    ) -> None:
        labels = labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(domain AS STRING) AS domain"
        )
        labels = Lookup(labels.dropna().distinct(), ["doc_id"]).table
        examples = Lookup(sample_labels(labels, max_examples), ["doc_id"]).join(
            select_texts(docs)
        )
        words = examples.selectExpr(
            "domain", f"posexplode({extract_words('text')}) AS (place, word)"
        )
        counts = summarize(
            with_sql_columns(words, feature=_FEATURE_INDEX_EXPR),
            ["domain", "feature"],
            n_words="count(*)",
            n_docs="count_if(place = 0)",
        )
        counts = Lookup(counts, ["feature"]).table
        totals = summarize(
            counts, ["domain"], n_words="sum(n_words)", n_docs="sum(n_docs)"
        ).orderBy("domain")
        totals = totals.take(MAX_DOMAINS + 1)
        if len(totals) > MAX_DOMAINS:
            raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")

        self.domains: list[str] = [row.domain for row in totals]
        self._log_priors = [math.log(row.n_docs) for row in totals]
        log_likelihood_exprs = (
            f"ln((sum(IF(domain = {literal(row.domain)}, n_words, 0)) + {SMOOTHING}D)"
            f" / {row.n_words + SMOOTHING * N_FEATURES}D)"
            for row in totals
        )
        log_likelihoods = summarize(
            counts,
            ["feature"],
            log_chances=f"CAST({array_of(log_likelihood_exprs)} AS ARRAY<DOUBLE>)",
        )
        self._log_chances = Lookup(log_likelihoods, ["feature"])

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return each document's key, word count (`n_tokens`) and `posterior` probability for each of the `domains`.

        Words are far from independent, so the log-likelihood is divided by the square root of the word count;
        otherwise even a text split evenly between two domains would get an overconfident prediction. Features unseen
        in training are skipped, and a text with no known features gets the class priors. Duplicate rows collapse
        into one row with their token counts summed. Rows with a null id are dropped.
        """
        texts = select_keyed_texts(docs)
        words = texts.selectExpr(
            *DOCUMENT_KEY, f"posexplode_outer({extract_words('text')}) AS (place, word)"
        )
        words = self._log_chances.join(
            with_sql_columns(words, feature=f"nvl2(word, {_FEATURE_INDEX_EXPR}, NULL)"),
            "left",
        )
        sum_exprs = {
            f"sum_{i}": f"coalesce(sum(log_chances[{i}]), 0)"
            for i in range(len(self.domains))
        }
        scores = summarize(
            words,
            DOCUMENT_KEY,
            n_tokens="count(word)",
            n_rows="count_if(place = 0)",
            **sum_exprs,
        )
        damping = "sqrt(greatest(double(n_tokens) * n_rows, 1))"
        logits = array_of(
            f"{log_prior}D + {name} / {damping}"
            for log_prior, name in zip(self._log_priors, sum_exprs)
        )
        scores = with_sql_columns(scores, logits=f"CAST({logits} AS ARRAY<DOUBLE>)")
        scores = with_sql_columns(
            scores, odds="transform(logits, logit -> exp(logit - array_max(logits)))"
        )
        scores = with_sql_columns(scores, all_odds=array_sum("odds"))
        return scores.selectExpr(
            *DOCUMENT_KEY,
            "n_tokens",
            "transform(odds, part -> part / all_odds) AS posterior",
        )
