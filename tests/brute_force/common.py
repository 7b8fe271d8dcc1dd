"""In-memory tables (lists of dictionaries) and helpers shared by the reference implementations."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache

import pyarrow.parquet as pq
import regex

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}_]+")
DECIMAL = regex.compile(r"-?[0-9]+(\.[0-9]+)?")
INTEGER = regex.compile(r"-?[0-9]+")


class Tables:
    """Cached reader for the Parquet tables in a directory."""

    def __init__(self, folder: str):
        self.folder = folder
        self.rows = cache(
            lambda table_name: pq.read_table(
                f"{folder}/{table_name}.parquet"
            ).to_pylist()
        )

    def calls(self, table_name: str) -> list[dict]:
        """Return a log's calls, deduplicated and sorted by ID (the first column)."""
        calls_by_id = {next(iter(row.values())): row for row in self.rows(table_name)}
        return [calls_by_id[call_id] for call_id in sorted(calls_by_id)]

    def store(self) -> dict[tuple, dict]:
        """Return the stored documents keyed by ``(index_name, index_type, doc_id)``."""
        return {address(row): row for row in self.rows("stored_docs")}


def address(row: dict) -> tuple:
    return row["index_name"], row["index_type"], row["doc_id"]


@cache
def tokens(text: str | None) -> tuple[str, ...]:
    return tuple(TOKEN.findall((text or "").lower()))


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_json_object(text: str | None) -> dict | None:
    try:
        parsed = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_path(value: object, path: str) -> object:
    """Return the value at a dotted path, or None if a key is missing or a parent is not an object."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def string(value: object) -> str | None:
    return value if isinstance(value, str) else None


def iter_scalars(value, path=()):
    """Flatten parsed JSON into a (key path, value) pair for every string, number and boolean."""
    if isinstance(value, dict):
        return [
            pair
            for key, child in value.items()
            for pair in iter_scalars(child, (*path, key))
        ]
    if isinstance(value, list):
        return [pair for element in value for pair in iter_scalars(element, path)]
    return [] if value is None else [(path, value)]
