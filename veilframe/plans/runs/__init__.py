"""Jobs that load, store, export and compare the results of training runs."""

from veilframe.plans.runs.analysis import (
    grid_domains,
    interpolate_1d,
    interpolate_2d,
    method_comparison,
    privacy_cost_summary,
)
from veilframe.plans.runs.records import (
    metrics_json_sink,
    run_metrics_load,
    run_results_upsert,
    run_summary_load,
    summary_tsv_sink,
    training_curve,
)

__all__ = [
    "grid_domains",
    "interpolate_1d",
    "interpolate_2d",
    "method_comparison",
    "metrics_json_sink",
    "privacy_cost_summary",
    "run_metrics_load",
    "run_results_upsert",
    "run_summary_load",
    "summary_tsv_sink",
    "training_curve",
]
