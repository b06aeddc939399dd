"""Timing utilities for Spark actions."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

Result = TypeVar("Result")


def timed(action: Callable[[], Result]) -> tuple[Result, float]:
    """Run an action and return its result and the elapsed wall-clock time in seconds."""
    start_time = time.perf_counter()
    result = action()
    return result, time.perf_counter() - start_time
