"""A single-writer lease on a lake, which a run acquires before it fetches or writes any data."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from assayer.sources.files import HadoopFileStore
from assayer.sources.lake import Lake

LEASE_SECONDS = 600

_LEASES_DIR = "leases"


class LakeBusy(RuntimeError):
    """Another run holds the lake's lease."""


@contextmanager
def writer_lease(
    lake: Lake, holder: str, seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lease for the duration of the block, or raise :class:`LakeBusy`.

    A heartbeat thread renews the lease. If the process is killed, it expires within ``seconds`` so the run can resume.
    Each update is written as the next numbered record, which only one of several concurrent writers can create.
    """
    store = HadoopFileStore(lake.spark, lake.root)
    version = store.last_number(_LEASES_DIR)
    lease = (
        store.read_record(f"{_LEASES_DIR}/{version}")
        if version
        else {"holder": None, "until": 0}
    )

    def try_write_lease(expires_at: float) -> bool:
        nonlocal version
        created = store.create_record(
            f"{_LEASES_DIR}/{version + 1}", {"holder": holder, "until": expires_at}
        )
        version += created
        return created

    def renew_until_stopped() -> None:
        while not stop_event.wait(seconds / 3) and try_write_lease(
            time.time() + seconds
        ):
            continue

    if (ttl := lease["until"] - time.time()) > 0:
        raise LakeBusy(
            f"Run {lease['holder']} holds {lake.root}. If it has died, retry in {ttl:.0f} seconds."
        )
    if not try_write_lease(time.time() + seconds):
        raise LakeBusy(f"Another run has just taken {lake.root}.")
    stop_event, heartbeat_thread = threading.Event(), threading.Thread(
        target=renew_until_stopped, daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        try_write_lease(0)
