"""A file-based lease that enforces a single writer for a group of tables."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from forgelake.storage.files import Folder

LEASE_SECONDS = 120


class WriterActiveError(RuntimeError):
    """Another job holds the lease."""


class LeaseLostError(RuntimeError):
    """The lease could not be renewed in time, so another job may have acquired it."""


@contextmanager
def single_writer(
    spark: SparkSession, location: str, name: str, seconds: float = LEASE_SECONDS
) -> Iterator[Callable[[], None]]:
    """Acquire the lease ``name`` at ``location``, or raise :class:`WriterActiveError`.

    Each writer creates its lease file before checking for others, so two concurrent writers never both
    proceed. The file name holds the expiry time. The lease is renewed while the block runs and expires if
    the process is killed. Yields a callable that raises :class:`LeaseLostError` if the lease has expired.
    """
    lease_dir = Folder(spark, f"{location}/_writers/{name}")
    owner_id = uuid.uuid4().hex
    owned_files: list[str] = []
    released = threading.Event()

    def write_lease_file() -> None:
        owned_files.append(f"{time.time() + seconds:.3f}-{owner_id}")
        lease_dir.publish_json(
            owned_files[-1], {"application": spark.sparkContext.applicationId}
        )

    def is_expired() -> bool:
        return float(owned_files[0].partition("-")[0]) <= time.time()

    def renew_lease() -> None:
        while not released.wait(seconds / 4):
            write_lease_file()
            if is_expired():
                return
            lease_dir.discard(owned_files.pop(0))

    def check_lease() -> None:
        if is_expired():
            raise LeaseLostError(
                f"the lease on the {name} tables at {location} has lapsed"
            )

    write_lease_file()
    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        for lease_file in lease_dir.children():
            expiry, _, holder_id = lease_file.partition("-")
            if holder_id != owner_id and float(expiry) > time.time():
                raise WriterActiveError(
                    f"another job is writing the {name} tables at {location}"
                )
        yield check_lease
    finally:
        released.set()
        renewal_thread.join()
        for lease_file in owned_files:
            lease_dir.discard(lease_file)
