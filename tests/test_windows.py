"""Each executor limits how many large zstd decompression windows are in use concurrently."""

from __future__ import annotations

import time
from contextlib import contextmanager
from itertools import accumulate

import pytest

from forumlake.sources import archives, windows
from tests.support import assert_rows, make_df, settings, zstd_frame


def make_text_bytes(n_lines: int) -> bytes:
    return b"".join(b"%d %s\n" % (n * n, b"x" * 1_000) for n in range(n_lines))


@pytest.fixture
def slot_times(monkeypatch, tmp_path):
    """Set the large-window threshold to 1 MiB and log when tasks acquire and release a slot."""
    acquire_slot = windows.window_slot
    log_path = tmp_path / "slots"
    log_path.touch()

    @contextmanager
    def logged_slot(n_slots: int):
        with acquire_slot(n_slots), log_path.open("a") as log_file:
            acquired_at = time.monotonic()
            time.sleep(0.5)
            yield
            log_file.write(f"{acquired_at} 1\n{time.monotonic()} -1\n")

    logged_slot.__module__ = logged_slot.__wrapped__.__module__ = windows.__name__
    monkeypatch.setattr(windows, "FREE_BYTES", 1 << 20)
    monkeypatch.setattr(windows, "window_slot", logged_slot)
    return lambda: sorted(
        tuple(map(float, line.split())) for line in log_path.read_text().splitlines()
    )


def test_concurrency_limit_applies_only_to_large_windows(spark, slot_times):
    large_text = make_text_bytes(10_000)
    small_text = make_text_bytes(900)
    files = [(f"large{n}.zst", zstd_frame(large_text)) for n in range(5)]
    files += [
        ("small.zst", zstd_frame(small_text)),
        ("narrow.zst", zstd_frame(large_text, window_log=20)),
    ]
    files_df = make_df(spark, files, "file_name string, content binary").repartition(
        len(files)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes_df = archives.measure(files_df).drop("file_name")
        assert_rows(
            sizes_df, [(10_000, len(large_text))] * 6 + [(900, len(small_text))]
        )
    slot_deltas = [delta for _, delta in slot_times()]
    assert slot_deltas.count(1) == 5
    assert max(accumulate(slot_deltas)) <= 2


def test_slots_per_executor_rejects_zero(spark):
    session = spark.newSession()
    session.conf.set(windows.SLOTS_CONFIG_KEY, "0")
    with pytest.raises(ValueError, match="at least 1"):
        windows.slots_per_executor(session)
