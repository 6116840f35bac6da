"""Column expressions shared by the operators."""

from tickflow.functions.arithmetic import wrap_int32
from tickflow.functions.json_codec import encode_tick, rejection_reason, tick_values
from tickflow.functions.time import epoch_second, sliding_window_ends

__all__ = [
    "encode_tick",
    "epoch_second",
    "rejection_reason",
    "tick_values",
    "sliding_window_ends",
    "wrap_int32",
]
