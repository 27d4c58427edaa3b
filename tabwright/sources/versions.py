"""Versioned outputs that make reruns safe: every write creates a new numbered directory, and nothing is deleted.

    report.csv/v000001/   committed, superseded
    report.csv/v000002/   committed, current
    report.csv/v000003/   left by an interrupted run, ignored

A version is committed once its completion marker exists. A table is written either always as a full snapshot or
always by partition, such as year or micro-batch. A partitioned version replaces only the partitions it contains, and
its marker is a manifest mapping every current partition to its version, so readers need not scan older versions.
Each table supports a single writer.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from tabwright.sources.storage import Location

COMPLETE_MARKER = "_COMPLETE"
PARTITION_COLUMN = "part"


def _list_version_numbers(table: Location) -> list[int]:
    return sorted(
        int(name[1:]) for name in table.children() if re.fullmatch(r"v[0-9]{6,}", name)
    )


def _get_version_location(table: Location, number: int) -> Location:
    return table / f"v{number:06d}"


def _find_current_version(
    table: Location, version_numbers: list[int]
) -> tuple[Location | None, dict[str, int] | None]:
    """Return the latest committed version and its partition manifest, which is ``None`` for a full snapshot."""
    for number in reversed(version_numbers):
        marker = _get_version_location(table, number) / COMPLETE_MARKER
        if marker.exists():
            return _get_version_location(table, number), json.loads(
                marker.read_text() or "null"
            )
    return None, {}


@contextmanager
def new_version(table: Location, in_parts: bool = False) -> Iterator[Location]:
    """Yield a new version directory and commit it only if the ``with`` block succeeds."""
    version_numbers = _list_version_numbers(table)
    next_number = max(version_numbers, default=0) + 1
    version = _get_version_location(table, next_number)
    manifest = _find_current_version(table, version_numbers)[1] if in_parts else None
    if in_parts and (manifest is None or (not version_numbers and table.exists())):
        raise FileExistsError(
            f"{table.path} was not written in parts, so parts cannot be added to it."
        )
    yield version
    if not in_parts:
        (version / COMPLETE_MARKER).write_text("")
        return
    entries = (name.partition("=") for name in version.children())
    manifest |= {
        partition: next_number
        for column, _, partition in entries
        if column == PARTITION_COLUMN
    }
    (version / COMPLETE_MARKER).write_text_at_once(json.dumps(manifest))


def get_current_paths(
    table: Location, partition_filter: Callable[[str], bool] | None = None
) -> list[str]:
    """Return the table's current data paths, applying ``partition_filter`` if the table is partitioned.

    An unversioned file or directory resolves to its own path.
    """
    version_numbers = _list_version_numbers(table)
    if not version_numbers:
        return [table.path] if table.exists() else []
    version, manifest = _find_current_version(table, version_numbers)
    if manifest is None:
        return [version.path]
    return [
        (
            _get_version_location(table, manifest[partition])
            / f"{PARTITION_COLUMN}={partition}"
        ).path
        for partition in filter(partition_filter, manifest)
    ]


def list_complete_versions(table: Location) -> list[Location] | None:
    """Return all committed versions, oldest first, or ``None`` for an unversioned file or directory."""
    versions = [
        _get_version_location(table, number) for number in _list_version_numbers(table)
    ]
    return (
        [version for version in versions if (version / COMPLETE_MARKER).exists()]
        if versions
        else None
    )
