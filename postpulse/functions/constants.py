"""Constant lookup tables written as Spark SQL expressions.

Jobs that ship a small, size-checked table with the plan (a lexicon, a set of
tracked keywords) write it as SQL literal text: one expression per table
instead of one driver call per value. Lookups are hashed: a membership test
``key IN (...)`` becomes a hash set, and the value comes from one of several
small constant maps chosen by the key's CRC-32, so a lookup compares the key
with a handful of entries, however large the table.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

#: Average number of keys per constant map in a hashed lookup.
KEYS_PER_BUCKET = 8


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_int(value: int | None) -> str:
    return "CAST(NULL AS INT)" if value is None else f"CAST({int(value)} AS INT)"


def sql_column(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def in_list(values: Sequence[str]) -> str:
    return ", ".join(sql_string(v) for v in values)


def bucket_of(key: str, buckets: int) -> int:
    """The bucket of ``key``: CRC-32 of its UTF-8 bytes modulo ``buckets`` (as Spark computes it)."""
    return zlib.crc32(key.encode("utf-8")) % buckets


def hashed_lookup(key_sql: str, keys: Sequence[str], values_sql: Sequence[str], null_sql: str) -> str:
    """SQL for the value of ``key_sql`` in the constant table ``keys -> values``, else ``null_sql``.

    ``values_sql`` are SQL expressions of one type. Keys must be distinct.
    """
    if not keys:
        return null_sql
    buckets = max(1, (len(keys) + KEYS_PER_BUCKET - 1) // KEYS_PER_BUCKET)
    parts: list[list[tuple[str, str]]] = [[] for _ in range(buckets)]
    for k, v in zip(keys, values_sql):
        parts[bucket_of(k, buckets)].append((k, v))
    maps = []
    for part in parts:
        if part:
            ks = ", ".join(sql_string(k) for k, _ in part)
            vs = ", ".join(v for _, v in part)
            maps.append(f"map_from_arrays(array({ks}), array({vs}))")
        else:
            maps.append(f"map_from_arrays(array({sql_string('')}), array({null_sql}))")
    table = "array(" + ", ".join(maps) + ")"
    slot = f"CAST(pmod(crc32(encode({key_sql}, 'UTF-8')), {buckets}) AS INT) + 1"
    return f"IF({key_sql} IN ({in_list(keys)}), element_at({table}, {slot})[{key_sql}], {null_sql})"
