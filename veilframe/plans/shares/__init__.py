"""Jobs that generate secret shares, compute on them, and reconstruct only the results."""

from veilframe.plans.shares.arithmetic import (
    share_add,
    share_constants,
    share_inner_product,
    share_multiply,
    share_reconstruct,
    share_sum,
)
from veilframe.plans.shares.dealing import (
    share_column,
    shared_product_roundtrip,
    shared_sum_roundtrip,
)

__all__ = [
    "share_add",
    "share_column",
    "share_constants",
    "share_inner_product",
    "share_multiply",
    "share_reconstruct",
    "share_sum",
    "shared_product_roundtrip",
    "shared_sum_roundtrip",
]
