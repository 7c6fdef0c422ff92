"""Structured Streaming: running a stream to completion, and stateful
micro-batch steps that carry keyed state between micro-batches."""

from rivulet.streaming.runner import (
    CarriedState,
    flush,
    read_output,
    run_stateful,
    run_to_files,
)

__all__ = ["CarriedState", "flush", "read_output", "run_stateful", "run_to_files"]
