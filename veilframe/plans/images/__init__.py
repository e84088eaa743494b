"""Jobs for labelled images: preparation, prediction, teacher ensembles and gradient descent."""

from veilframe.plans.images.ensemble_sweep import teacher_student_sweep
from veilframe.plans.images.ensembles import (
    resume_teachers,
    stored_ensemble_student,
    student_labels,
    teacher_student_run,
    teacher_tuning_grid,
    train_student,
    train_teachers,
)
from veilframe.plans.images.gradient_descent import (
    dpsgd_sweep,
    private_and_plain_training,
    private_batch_tuning,
    sgd_sweep,
    training_sweep,
)
from veilframe.plans.images.prediction import (
    batch_predict,
    dp_gradient,
    ensemble_predict,
)
from veilframe.plans.images.preparation import (
    channel_stats,
    image_store_load,
    normalize_features,
    student_split,
    teacher_shards,
)
from veilframe.plans.images.study import method_study_run

__all__ = [
    "batch_predict",
    "channel_stats",
    "dp_gradient",
    "dpsgd_sweep",
    "ensemble_predict",
    "image_store_load",
    "method_study_run",
    "normalize_features",
    "private_and_plain_training",
    "private_batch_tuning",
    "resume_teachers",
    "sgd_sweep",
    "stored_ensemble_student",
    "student_labels",
    "student_split",
    "teacher_shards",
    "teacher_student_run",
    "teacher_student_sweep",
    "teacher_tuning_grid",
    "train_student",
    "train_teachers",
    "training_sweep",
]
