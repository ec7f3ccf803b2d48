"""Column-name helpers.  They work on schema metadata on the Spark driver, never on data."""

from __future__ import annotations

import re
from typing import Iterable, Optional


def normalize_header(name: str) -> str:
    """Lower-case, spaces to '_', then drop all but ASCII letters, digits and '_'.

    'Order #' gives 'order_' and 'Created At (Utc)' gives 'created_at_utc'.
    """
    return re.sub(r"[^a-z0-9_]", "", name.lower().replace(" ", "_"))


def normalize_headers(names: Iterable[str]) -> list[str]:
    """Normalise every name; later names that collide get '_2', '_3', ... appended."""
    out: list[str] = []
    seen: dict[str, int] = {}
    taken: set[str] = set()
    for name in names:
        base = normalize_header(name)
        candidate = base
        if candidate in taken:
            n = seen.get(base, 1)
            while True:
                n += 1
                candidate = f"{base}_{n}"
                if candidate not in taken:
                    break
            seen[base] = n
        taken.add(candidate)
        out.append(candidate)
    return out


def match_header(columns: list[str], wanted: str) -> Optional[str]:
    """Find the column for a spec header.

    Exact match first; else ignoring case, where the last such header wins;
    else ignoring case and spaces, where the first such header wins.
    """
    if wanted in columns:
        return wanted
    lowered = [c for c in columns if c.lower() == wanted.lower()]
    if lowered:
        return lowered[-1]

    def squash(s: str) -> str:
        return s.lower().replace(" ", "")

    squashed = [c for c in columns if squash(c) == squash(wanted)]
    if squashed:
        return squashed[0]
    return None


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"
