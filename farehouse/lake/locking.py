"""Lease-based distributed lock for applications that share only a directory."""

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from farehouse.storage import Location, ManagedLocation

LEASE_SECONDS = 300.0
_RENEWALS_PER_LEASE = 5
_MAX_BACKOFF_SECONDS = 2.0


@contextmanager
def exclusive(
    lock_dir: Location, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Block until the lock in ``lock_dir`` is acquired, and hold it until the context exits.

    A heartbeat thread renews the lease. A crashed application's lock file is left in place
    and ignored once its lease expires.
    """
    lock_file = _acquire_lock(lock_dir, lease_seconds)
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / _RENEWALS_PER_LEASE):
            lock_file.write(b"")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lock_file.remove()


def _acquire_lock(lock_dir: Location, lease_seconds: float) -> ManagedLocation:
    # Write before listing, so at least one of two contenders sees the other and backs off.
    while True:
        lock_file = lock_dir.new_child("claim")
        lock_file.write(b"")
        renewal_times = lock_dir.children()
        now = renewal_times.pop(lock_file.name)
        if all(
            now - renewed_at > lease_seconds for renewed_at in renewal_times.values()
        ):
            return lock_file
        lock_file.remove()
        time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))
