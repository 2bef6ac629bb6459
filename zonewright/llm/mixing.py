"""Resample a corpus to target domain proportions using soft domain assignments. Runs entirely in the JVM."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from zonewright.functions.draws import uniform
from zonewright.functions.expressions import array_of, with_sql_columns, literal
from zonewright.llm.corpus import (
    DOCUMENT_KEY,
    make_results_joiner,
    join_document_results,
    with_computed_columns,
)
from zonewright.llm.domains import DomainClassifier
from zonewright.operators.skew import checkpoint_for_joins
from zonewright.scratch import checkpoint

# The fit has converged when a step changes no domain's total by more than this fraction of the token budget.
TOLERANCE = 1e-5
MAX_STEPS = 200
# The rate expression grows with every step until a checkpoint truncates the plan.
STEPS_PER_CHECKPOINT = 8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixTargets:
    """Target domain mixture.

    Attributes:
        weights: Relative token share of each domain. Unlisted domains have a target of zero, and the share of a
            domain with no training examples is redistributed to the others.
        budget: Total token budget, as a multiple of the corpus token count.
        max_rate: Maximum sampling rate per document.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.budget, self.max_rate)
        ):
            raise ValueError(
                "weights, budget and max_rate must be finite and not negative"
            )


class Mixture:
    """Per-document sampling rates, fitted so that each domain's expected token count meets its target.

    A document contributes its token count times its rate to each domain, weighted by its posterior. Rates are bounded
    by 0 and `max_rate`, and minimise the squared errors from the targets, each divided by its domain's size. If the
    targets are infeasible, this gives the closest achievable mix. If no weighted domain has training examples, all
    documents get the same rate.

    Attributes:
        targets: Target token count per domain.
        expected: Expected token count per domain under the fitted rates.
    """

    def __init__(
        self,
        docs: DataFrame,
        classifier: DomainClassifier,
        target_mix: MixTargets,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._domains = classifier.domains
        rates = with_sql_columns(
            checkpoint_for_joins(classifier.posteriors(docs)), rate="1D"
        )
        sizes = _domain_tokens(rates, len(self._domains))
        weights = [target_mix.weights.get(domain, 0.0) for domain in self._domains]
        weights = weights if any(weights) else sizes
        targets = [
            target_mix.budget * sum(sizes) * weight / (sum(weights) or 1)
            for weight in weights
        ]
        rates, expected = _fit_rates(rates, sizes, targets, target_mix)
        self.targets, self.expected = dict(zip(self._domains, targets)), dict(
            zip(self._domains, expected)
        )
        self._plan = with_sql_columns(
            rates, n_copies=f"int(rate + {uniform(seed, 'mix', 'doc_id')})"
        )

    def rates(self) -> DataFrame:
        """Return the full corpus with `n_tokens`, per-domain `posteriors`, `rate` and `n_copies` columns added.

        `n_copies` is the rate after seeded stochastic rounding. A null or empty text has no tokens and gets the rate
        of an average training example. A row with a null id has zero copies and nulls in the other added columns.
        Different texts with the same id are treated as separate documents.
        """
        domains = f"CAST({array_of(map(literal, self._domains))} AS ARRAY<STRING>)"
        return join_document_results(
            self._docs,
            self._plan,
            n_tokens="n_tokens",
            posteriors=f"map_from_arrays({domains}, posterior)",
            rate="rate",
            n_copies="coalesce(n_copies, 0)",
        )

    def sample(self) -> DataFrame:
        """Return the resampled corpus, with each row appearing `n_copies` times as reported by `rates`."""
        join_copy_counts = make_results_joiner(
            self._plan.filter("n_copies != 1").select(*DOCUMENT_KEY, "n_copies")
        )

        def replicate_rows(df: DataFrame) -> DataFrame:
            df = join_copy_counts(df.filter("doc_id IS NOT NULL"))
            return with_sql_columns(
                df, copy="explode(array_repeat(true, coalesce(n_copies, 1)))"
            )

        return with_computed_columns(self._docs, replicate_rows)


def _fit_rates(
    rates: DataFrame,
    sizes: Sequence[float],
    targets: Sequence[float],
    target_mix: MixTargets,
) -> tuple[DataFrame, list[float]]:
    """Fit rates by projected gradient descent from uniform rates. Each step is one pass that collects domain totals.

    The per-token gradient for a document's rate is the dot product of its posterior and the domains' relative errors.
    Posteriors sum to one, so the curvature is at most one and a unit step never overshoots.
    """
    initial_rate = min(target_mix.budget, target_mix.max_rate)
    rates, totals = with_sql_columns(rates, rate=f"{initial_rate}D"), [
        initial_rate * size for size in sizes
    ]
    if not any(sizes):
        return rates, totals
    for step in range(1, MAX_STEPS + 1):
        errors = [
            (total - target) / size if size else 0.0
            for total, target, size in zip(totals, targets, sizes)
        ]
        gradient = " + ".join(
            f"posterior[{i}] * {error}D" for i, error in enumerate(errors)
        )
        rates = with_sql_columns(
            rates,
            rate=f"least(greatest(rate - ({gradient}), 0D), {target_mix.max_rate}D)",
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint(rates)
        prev_totals, totals = totals, _domain_tokens(rates, len(sizes))
        if all(
            abs(new - old) <= TOLERANCE * sum(targets)
            for new, old in zip(totals, prev_totals)
        ):
            break
    else:
        _log.warning(
            "the mix was still changing after %d steps: %s tokens, not %s",
            MAX_STEPS,
            totals,
            targets,
        )
    return rates, totals


def _domain_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    sum_exprs = [
        f"coalesce(sum(rate * n_tokens * posterior[{i}]), 0)" for i in range(n_domains)
    ]
    return list(rates.selectExpr(*sum_exprs).first()) if sum_exprs else []
