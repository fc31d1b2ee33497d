"""Lease-based single-writer locking. Concurrent writers would assign the same ids and could store duplicate items.

A writer creates its claim file before checking for others, so at least one of two concurrent writers sees the other.
A heartbeat renews the lease while the writer runs. The lease of a killed or stalled process expires and is taken over.

A stalled writer is fenced in two ways. First, it must renew its lease before publishing, which detects the expiry.
Second, it stages files inside its lease directory, which the next writer moves away, so even a writer that stalls
right after that check has nothing left to publish.
"""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from typing import TYPE_CHECKING

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from threatlake import files

if TYPE_CHECKING:
    from threatlake.store.tables import Store

log = logging.getLogger(__name__)

RENEW_SECONDS = 1.0
LAPSE_SECONDS = 60.0


class StoreBusy(RuntimeError):
    """Another job is writing to the store."""


class LeaseLostError(RuntimeError):
    """Raised when this job's lease has expired, so another job may have written since. It is safe to rerun the job."""


class Lease:
    """A lease held by this process. Only file system timestamps are compared, never the local clock."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.claim = f"{folder}/claim"
        self._lost = False
        self._renewing = threading.Lock()
        files.write(spark, self.claim, b"")

    def renew(self) -> bool:
        """Extend the lease for `LAPSE_SECONDS` and return whether it is still held. Expiry is permanent."""
        with self._renewing:
            if (
                self._lost
                or (previous_mtime := files.modified(self.spark, self.claim)) is None
            ):
                self._lost = True
            else:
                files.write(self.spark, self.claim, b"")
                current_mtime = files.modified(self.spark, self.claim)
                self._lost = (
                    current_mtime is None
                    or current_mtime - previous_mtime >= LAPSE_SECONDS
                )
            return not self._lost

    def check(self) -> None:
        if not self.renew():
            raise LeaseLostError(
                f"the claim {self.folder} has lapsed; run this job again"
            )


@contextmanager
def claimed(spark: SparkSession, path: str, role: str) -> Iterator[Lease]:
    """Hold an exclusive lease for `role` on `path` for the duration of the block, or raise `StoreBusy`."""
    leases_dir = f"{path}/_{role}s"
    lease_dir = files.ManagedDirectory(spark, leases_dir, role)
    stop_event = threading.Event()
    lease = Lease(spark, lease_dir.path)

    def run_heartbeat() -> None:
        while not stop_event.wait(RENEW_SECONDS):
            try:
                lease.renew()
            except Py4JJavaError:
                log.warning(
                    "the claim %s could not be renewed", lease_dir.path, exc_info=True
                )

    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        for other_lease_dir in {
            f"{leases_dir}/{name}" for name in files.children(spark, leases_dir)
        } - {lease_dir.path}:
            if _wait_for_renewal(spark, f"{other_lease_dir}/claim", clock=lease.claim):
                raise StoreBusy(
                    f"another job is writing to {path}; run this one again when it has finished"
                )
            if files.exists(spark, f"{other_lease_dir}/claim"):
                files.move(
                    spark, other_lease_dir, files.unique_path(f"{path}/_lapsed", role)
                )
        yield lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_dir.remove()


@contextmanager
def sole_writer(store: "Store") -> Iterator["Store"]:
    """Hold the writer lease for the block, or raise `StoreBusy`. Appends to the yielded store are fenced."""
    with (
        nullcontext(store.lease)
        if store.lease
        else claimed(store.spark, store.path, "writer")
    ) as lease:
        yield replace(store, lease=lease)


@contextmanager
def staged(spark: SparkSession, path: str, lease: Lease | None) -> Iterator[str]:
    """Yield a staging directory. If the block succeeds, move its entries to `path` one at a time, in name order."""
    staging_dir = files.ManagedDirectory(
        spark, lease.folder if lease else f"{path}/_staging", "staged"
    )
    try:
        yield staging_dir.path
        names = files.children(spark, staging_dir.path)
        if lease:
            lease.check()
        for name in names:
            files.move(spark, f"{staging_dir.path}/{name}", f"{path}/{name}")
    finally:
        staging_dir.remove()


def _wait_for_renewal(spark: SparkSession, claim: str, clock: str) -> bool:
    """Poll a claim file until its lease is renewed, released or expired, and return whether it was renewed."""
    initial_mtime = latest_mtime = files.modified(spark, claim)
    while (
        latest_mtime is not None
        and latest_mtime == initial_mtime
        and (files.modified(spark, clock) or initial_mtime) - initial_mtime
        < LAPSE_SECONDS
    ):
        time.sleep(RENEW_SECONDS / 2)
        latest_mtime = files.modified(spark, claim)
    return latest_mtime not in (None, initial_mtime)
