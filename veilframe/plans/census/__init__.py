"""Jobs for identified census records: ingestion, audits, anonymized releases and income models."""

from veilframe.plans.census.audits import (
    anonymity_audit_report,
    duplicate_rows,
    equivalence_classes,
    generalization_sweep,
    hierarchy_exposure_profile,
    homogeneity_audit,
    k_anonymity,
    l_diversity_check,
    max_l,
    minimal_generalization,
    sensitive_distribution,
)
from veilframe.plans.census.exports import census_file_audit, csv_table_audit
from veilframe.plans.census.income import (
    dpsgd_logistic,
    logistic_descent,
    logistic_gradient,
    rdp_gradient_descent,
)
from veilframe.plans.census.preparation import (
    census_csv_load,
    generalize_categories,
    generalize_table,
    head_sample,
    record_filter,
    table_profile,
)
from veilframe.plans.census.reidentification import (
    approx_uniqueness_scan,
    differencing_mean,
    differencing_sum,
    group_stats,
    linkage_audit,
    reidentification_report,
)
from veilframe.plans.census.releases import k_anonymous_release, l_diverse_release

__all__ = [
    "anonymity_audit_report",
    "approx_uniqueness_scan",
    "census_csv_load",
    "census_file_audit",
    "csv_table_audit",
    "differencing_mean",
    "differencing_sum",
    "dpsgd_logistic",
    "duplicate_rows",
    "equivalence_classes",
    "generalization_sweep",
    "generalize_categories",
    "generalize_table",
    "group_stats",
    "head_sample",
    "hierarchy_exposure_profile",
    "homogeneity_audit",
    "k_anonymity",
    "k_anonymous_release",
    "l_diverse_release",
    "l_diversity_check",
    "linkage_audit",
    "logistic_descent",
    "logistic_gradient",
    "max_l",
    "minimal_generalization",
    "rdp_gradient_descent",
    "record_filter",
    "reidentification_report",
    "sensitive_distribution",
    "table_profile",
]
