"""A durable pointer to the current data files, allowing a change to be committed in a single write."""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from starledger.sources.folders import resolve_hadoop_path

_PARTIAL_WRITE_EXCEPTIONS = ("ChecksumException", "EOFException")


class Pointer:
    """A JSON state object persisted in ``folder``. Concurrent writers are not supported.

    Writes alternate between two files, and reads use the complete one with the highest sequence number. An interrupted
    write can only corrupt the inactive file, so this needs no atomic rename and also works on object stores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._copies = [
            resolve_hadoop_path(spark, f"{folder}/_published.{slot}.json")
            for slot in range(2)
        ]

    def read(self) -> dict:
        """Return the last committed state, or an empty dict before the first write."""
        return self._newest()["state"]

    def write(self, state: dict) -> None:
        sequence_no = self._newest()["number"] + 1
        file_system, path = self._copies[sequence_no % 2]
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps({"number": sequence_no, "state": state}).encode())
        finally:
            stream.close()

    def _newest(self) -> dict:
        commits = filter(
            None, (_read_pointer_file(*location) for location in self._copies)
        )
        return max(
            commits,
            key=lambda commit: commit["number"],
            default={"number": 0, "state": {}},
        )


def _read_pointer_file(file_system, path) -> dict | None:
    if not file_system.exists(path):
        return None
    try:
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
    except ValueError:
        return None
    except Py4JJavaError as error:
        # Re-raise anything other than a partial write to avoid silently falling back to stale state.
        if (
            error.java_exception.getClass().getSimpleName()
            not in _PARTIAL_WRITE_EXCEPTIONS
        ):
            raise
        return None
