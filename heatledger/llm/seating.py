"""Random variate generation for Gibbs sampling of the Pitman-Yor Chinese restaurant process.

Every sample is a deterministic function of a key and a seed. All tasks therefore compute the same table count for a
dish without coordination, including on retries.
"""

from itertools import count

import numpy as np

from heatledger.llm.arrays import find_runs, mix_hash64

# Table counts are sampled exactly up to this many customers per dish, and by saddle-point approximation above it.
MAX_EXACT_CUSTOMERS = 64


def sample_uniform(rng_keys: np.ndarray, seed: int) -> np.ndarray:
    """Return one uniform sample per key from the open interval (0, 1)."""
    return ((mix_hash64(rng_keys, seed) >> 12) + 0.5) / (1 << 52)


def sample_gamma(shapes: np.ndarray, rng_keys: np.ndarray) -> np.ndarray:
    """Draw gamma variates by rejection sampling (Marsaglia and Tsang, 2000), using shape + 1 and then rescaling."""
    samples, pending = np.empty(len(shapes)), np.arange(len(shapes))
    for seed in count(1, 3):
        if not len(pending):
            return np.maximum(
                samples * sample_uniform(rng_keys, 0) ** (1 / shapes), 1e-100
            )
        u_radius, u_angle, u_accept = (
            sample_uniform(rng_keys[pending], seed + offset) for offset in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        mode = shapes[pending] + 2 / 3
        cube = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-30) ** 3
        samples[pending] = mode * cube
        pending = pending[
            np.log(u_accept) >= normal**2 / 2 + mode * (1 - cube + np.log(cube))
        ]


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng_keys: np.ndarray,
) -> np.ndarray:
    """Resample the number of tables for each dish given its customer count.

    For a given per-table weight, the probability that c customers occupy t tables is proportional to
    S(c, t) * weight ** t, where the generalised Stirling number S sums over all partitions into t tables.
    """
    table_counts = np.minimum(customer_counts, 1)
    exact_rows = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    log_stirling = log_stirling_numbers(MAX_EXACT_CUSTOMERS, discount)
    exact_rows = exact_rows[
        np.argsort(customer_counts[exact_rows].astype(np.uint8), kind="stable")
    ]
    for start, length in zip(*find_runs(customer_counts[exact_rows])):
        rows = exact_rows[start : start + length]
        n_customers = customer_counts[exact_rows[start]]
        logits = log_stirling[n_customers, 1 : n_customers + 1, None] + np.outer(
            np.arange(n_customers), np.log(weights[rows])
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[rows] += (
            cumulative < sample_uniform(rng_keys[rows], 0) * cumulative[-1]
        ).sum(axis=0)

    approx_rows = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    mean, variance = _compute_extra_table_moments(
        customer_counts[approx_rows] - 1, weights[approx_rows], discount
    )
    extra_tables = sample_gamma(
        mean**2 / variance, mix_hash64(rng_keys[approx_rows])
    ) * variance / mean + sample_uniform(rng_keys[approx_rows], 1)
    table_counts[approx_rows] += np.minimum(
        extra_tables, customer_counts[approx_rows] - 1
    ).astype(np.int64)
    return table_counts


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for c up to ``max_customers``.

    In the recurrence, each new customer either starts a table or joins one of the t existing tables.
    """
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for c in range(max_customers):
        log_join_weights = np.log(c - discount * np.arange(1, c + 1))
        log_stirling[c + 1, 1 : c + 1] = np.logaddexp(
            log_stirling[c, :c], log_stirling[c, 1 : c + 1] + log_join_weights
        )
        log_stirling[c + 1, c + 1] = 0
    return log_stirling


def _compute_extra_table_moments(
    extra_customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, ...]:
    """Approximate the mean and variance of the number of extra tables opened by customers after the first.

    The count is modelled as a Poisson number of tables whose sizes, exponentially tilted by a factor z per customer,
    sum to ``extra_customers``. Newton's method solves for the logit of z at which this holds in expectation.
    """
    target = np.log(extra_customers / weights)
    logit = np.where(target < 0, target, target / (1 - discount))
    for _ in range(5):
        softplus = _softplus(logit)
        logit -= (logit - discount * softplus - target) / (
            1 - discount * np.exp(logit - softplus)
        )
    softplus = _softplus(logit)
    mean = -weights / discount * np.expm1(-discount * softplus)
    variance = mean - extra_customers * np.exp(-softplus) / (
        1 - discount * np.exp(logit - softplus)
    )
    return mean, np.maximum(variance, 1e-6 * mean)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))
