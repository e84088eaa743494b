"""Scalar reference implementations of the privacy cost definitions, used to validate the Spark jobs.

Costs use 60-digit decimals, which do not underflow, so they do not need the library's log-space formulas.
"""

import math
from decimal import Decimal, localcontext
from functools import cache
from statistics import NormalDist

LOG_INVERSE_DELTA = math.log(1e5)


@cache
def erfc(x):
    if x < 20:
        return Decimal(math.erfc(x))
    series = sum(
        (-1) ** n * math.prod(range(1, 2 * n, 2)) / (2 * x * x) ** n for n in range(12)
    )
    return (-Decimal(x) ** 2).exp() * Decimal(series / (x * math.sqrt(math.pi)))


def flip_probability_bound(votes, sigma):
    top, *others = sorted(votes, reverse=True)
    return min(
        sum(erfc((top - count) / (2 * sigma)) / 2 for count in others),
        1 - Decimal(1) / len(votes),
    )


@cache
def query_cost(q, sigma, order):
    mu = sigma * math.sqrt(-q.ln())
    worst_case_cost = order / sigma**2
    if not (
        mu > max(order - 1, 1)
        and math.log((mu + 1) / (mu - 1)) <= (2 * mu - 1) / sigma**2
    ):
        return worst_case_cost
    with localcontext() as context:
        context.prec, context.Emax = 60, 10**9
        a = (1 - q) / (1 - Decimal(-((mu - 1) ** 2) / sigma**2).exp())
        b = Decimal((2 * mu + 1) / sigma**2).exp()
        power = Decimal(order - 1)
        return min(
            worst_case_cost, float(((1 - q) * a**power + q * b**power).ln() / power)
        )


def threshold_cost(margin, sigma, order):
    return query_cost(
        erfc(abs(margin) / (math.sqrt(2) * sigma)) / 2, math.sqrt(2) * sigma, order
    )


def is_data_independent(cost, worst_case_cost):
    return worst_case_cost - cost <= 1e-8 + 1e-5 * worst_case_cost


def best_epsilon(costs):
    """Return the ``(epsilon, order)`` pair with the smallest epsilon, given costs keyed by order."""
    return min(
        (cost + LOG_INVERSE_DELTA / (order - 1), order) for order, cost in costs.items()
    )


class LocalSensitivity:
    """Local sensitivity of Gaussian noisy max at one order. Uses floats, so the noise must not cause underflow."""

    def __init__(self, sigma, order, classes):
        self.sigma = sigma
        self.order = order
        self.rivals = classes - 1
        self.worst = order / sigma**2
        low = 1e-300
        high = math.exp(-((max(order - 1, 1.001) / sigma) ** 2))
        for _ in range(100):
            mid = math.sqrt(low) * math.sqrt(high)
            low, high = (low, mid) if self.bound(mid) >= self.worst else (mid, high)
        self.knee = high
        # The largest single-vote cost increase ends at or below ``self.knee``. Locate it by ternary search over ln q.
        low = max(-((math.sqrt(-math.log(high)) + order / sigma + 2) ** 2), -650)
        high = math.log(high)
        for _ in range(70):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right)
                if self.rise(left) > self.rise(right) + 1e-15
                else (left, high)
            )
        self.crest = math.exp(high)
        self.foot = self.after_one_vote(self.crest, +1)

    def rise(self, log_q):
        return self.bound(math.exp(log_q)) - self.bound(
            self.after_one_vote(math.exp(log_q), +1)
        )

    def bound(self, q):
        mu = self.sigma * math.sqrt(-math.log(q))
        power = self.order - 1
        a = (1 - q) / (1 - math.exp(-((mu - 1) ** 2) / self.sigma**2))
        return (
            math.log(
                (1 - q) * a**power + q * math.exp(power * (2 * mu + 1) / self.sigma**2)
            )
            / power
        )

    def after_one_vote(self, q, direction):
        x = -NormalDist().inv_cdf(q / self.rivals) / math.sqrt(2)
        return self.rivals / 2 * math.erfc(x + direction / self.sigma)

    def at(self, q):
        q = self.foot if self.foot <= q <= self.crest else q
        q_values = self.after_one_vote(q, +1), q, self.after_one_vote(q, -1)
        lower, current, upper = (
            self.bound(p) if p < self.knee * (1 - 1e-11) else self.worst
            for p in q_values
        )
        return max(upper - current, current - lower)

    def by_distance(self, votes, num_teachers):
        votes, path = sorted(votes, reverse=True), [
            float(flip_probability_bound(votes, self.sigma))
        ]
        direction = 1 if path[0] > self.crest else -1
        while (
            path[-1] > self.crest and votes[1]
            if direction == 1
            else path[-1] < self.foot
        ):
            votes = sorted(
                [votes[0] + direction, votes[1] - direction, *votes[2:]], reverse=True
            )
            path.append(float(flip_probability_bound(votes, self.sigma)))
        sensitivities = [
            self.at(q)
            for q in path
            if (q > self.crest if direction == 1 else q < self.foot)
        ]
        return sensitivities + [self.at(self.foot)] * (
            num_teachers - len(sensitivities)
        )


sensitivity = cache(LocalSensitivity)


def smooth_sensitivity(queries, num_teachers, order):
    """Return the smooth sensitivity of ``queries``, given as ``(votes, sigma)`` pairs."""
    rows = [
        sensitivity(sigma, order, len(votes)).by_distance(votes, num_teachers)
        for votes, sigma in queries
    ]
    return max(
        (
            sum(column) * math.exp(-0.49 * d / order)
            for d, column in enumerate(zip(*rows))
        ),
        default=0,
    )


def smooth_epsilon(queries, orders):
    num_teachers = max(sum(votes) for votes, _ in queries)
    costs = {}
    for order in orders:
        costs[order] = sum(
            query_cost(flip_probability_bound(votes, sigma), sigma, order)
            for votes, sigma in queries
        )
        data_dependent_queries = []
        for votes, sigma in queries:
            unanimous_q = flip_probability_bound(
                [num_teachers] + [0] * (len(votes) - 1), sigma
            )
            if not is_data_independent(
                query_cost(unanimous_q, sigma, order), order / sigma**2
            ):
                data_dependent_queries.append((votes, sigma))
        if (
            smooth_bound := smooth_sensitivity(
                data_dependent_queries, num_teachers, order
            )
        ) > 0:
            beta = 0.49 / order
            noise = (order * math.exp(2 * beta) / smooth_bound) ** (1 / 3)
            costs[order] += order * math.exp(2 * beta) / noise**2
            costs[order] += (beta * order - math.log(1 - 2 * order * beta) / 2) / (
                order - 1
            )
    return best_epsilon(costs)


def sampled_gaussian_epsilon(rate, steps, noise_multiplier):
    costs = {}
    for order in range(2, 512):
        terms = [
            math.log(math.comb(order, k))
            + k * math.log(rate)
            + (k * k - k) / (2 * noise_multiplier**2)
            + ((order - k) * math.log1p(-rate) if k < order else 0)
            for k in range(order if rate == 1 else 0, order + 1)
        ]
        max_term = max(terms)
        costs[order] = (
            steps
            * (max_term + math.log(math.fsum(math.exp(t - max_term) for t in terms)))
            / (order - 1)
        )
    return best_epsilon(costs)[0]
