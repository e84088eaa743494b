"""Jobs that process the labour survey and randomized occupation reports."""

from veilframe.plans.labour.occupations import (
    ldp_decode,
    ldp_encode,
    ldp_occupation_study,
)
from veilframe.plans.labour.publication import survey_private_release
from veilframe.plans.labour.statistics import (
    dp_cdf_gaussian,
    dp_cdf_laplace,
    dp_cdf_renyi,
    dp_count_above,
    dp_mean,
    hours_cdf,
    hours_cdf_bucketed,
    laplace_release,
    release_error,
)

__all__ = [
    "dp_cdf_gaussian",
    "dp_cdf_laplace",
    "dp_cdf_renyi",
    "dp_count_above",
    "dp_mean",
    "hours_cdf",
    "hours_cdf_bucketed",
    "laplace_release",
    "ldp_decode",
    "ldp_encode",
    "ldp_occupation_study",
    "release_error",
    "survey_private_release",
]
