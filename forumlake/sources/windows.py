"""Limit the number of large zstd decompression windows in concurrent use on each executor.

A decoder touches window memory only up to the size of its output, so a small archive is cheap
regardless of its declared window size. Before a frame exceeds `FREE_BYTES`, its task must acquire
one of the executor's slots, blocking until one is free. A slot is a one-byte lock on an empty file
in the executor's local Spark folder, so it is released even if the task is killed.
"""

from __future__ import annotations

import fcntl
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark import SparkFiles
from pyspark.sql import SparkSession

SLOTS_CONFIG_KEY = "spark.forumlake.zstd.windowsPerExecutor"
FREE_BYTES = 64 << 20

_DEFAULT_SLOTS = 2
_RETRY_INTERVAL_SECONDS = 0.05


def slots_per_executor(spark: SparkSession) -> int:
    n_slots = int(spark.conf.get(SLOTS_CONFIG_KEY, str(_DEFAULT_SLOTS)))
    if n_slots < 1:
        raise ValueError(f"{SLOTS_CONFIG_KEY} must be at least 1")
    return n_slots


@contextmanager
def window_slot(n_slots: int) -> Iterator[None]:
    """Hold one of the executor's slots for the duration of the block. Call from within a task."""
    with open(
        os.path.join(SparkFiles.getRootDirectory(), "zstd-windows.lock"), "ab"
    ) as lock_file:
        while not any(_try_lock_slot(lock_file, slot) for slot in range(n_slots)):
            time.sleep(_RETRY_INTERVAL_SECONDS)
        yield


def _try_lock_slot(lock_file: BinaryIO, slot: int) -> bool:
    try:
        fcntl.lockf(lock_file, fcntl.LOCK_EX | fcntl.LOCK_NB, 1, slot)
    except (BlockingIOError, PermissionError):
        return False
    return True
