"""Jobs for label aggregation, privacy accounting and noise calibration on teacher predictions and votes."""

from veilframe.plans.votes.budgets import (
    calibrate_sigma,
    calibrate_sigma_worst_case,
    confident_labels,
    dpsgd_noise_calibration,
    gnmax_epsilon,
    gnmax_epsilon_smooth,
    ledger_epsilon,
    releasable_epsilon,
    sigma_sweep,
    threshold_epsilon,
    worst_case_epsilon,
)
from veilframe.plans.votes.labels import (
    argmax_labels,
    label_noise_tradeoff,
    noisy_max,
    plurality_vote,
    teacher_accuracy,
    vote_histogram,
)
from veilframe.plans.votes.query_costs import (
    data_dependence_screen,
    gnmax_flip_risk,
    gnmax_local_sensitivity,
    gnmax_query_cost,
    lnmax_query_cost,
    smooth_sensitivity,
    threshold_local_sensitivity,
    threshold_query_cost,
)

__all__ = [
    "argmax_labels",
    "calibrate_sigma",
    "calibrate_sigma_worst_case",
    "confident_labels",
    "data_dependence_screen",
    "dpsgd_noise_calibration",
    "gnmax_epsilon",
    "gnmax_epsilon_smooth",
    "gnmax_flip_risk",
    "gnmax_local_sensitivity",
    "gnmax_query_cost",
    "label_noise_tradeoff",
    "ledger_epsilon",
    "lnmax_query_cost",
    "noisy_max",
    "plurality_vote",
    "releasable_epsilon",
    "sigma_sweep",
    "smooth_sensitivity",
    "teacher_accuracy",
    "threshold_epsilon",
    "threshold_local_sensitivity",
    "threshold_query_cost",
    "vote_histogram",
    "worst_case_epsilon",
]
