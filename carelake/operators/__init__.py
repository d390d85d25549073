"""Relational building blocks shared by the jobs."""

from carelake.operators.joins import broadcast_if_bounded, estimated_bytes, flag_presence, within_bound
from carelake.operators.latest import keep_latest_per_key
from carelake.operators.numbering import with_positions

__all__ = ["broadcast_if_bounded", "estimated_bytes", "flag_presence", "within_bound", "keep_latest_per_key", "with_positions"]
