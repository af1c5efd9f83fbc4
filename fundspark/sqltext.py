"""Assembling the DuckDB statements that state each query's result.

Each operator module keeps its statement as named ``WITH`` parts; this joins
the parts a statement needs into one text, over the raw tables registered
as views under their own names.
"""

from __future__ import annotations


def with_parts(final_select: str, *parts: str) -> str:
    """``WITH part1, part2, ... final_select`` with duplicate parts removed."""
    seen: list[str] = []
    for p in parts:
        p = p.strip()
        if p and p not in seen:
            seen.append(p)
    final = final_select.strip()
    if not seen:
        return final
    if final[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(seen) + ",\n" + final[5:]
    return "WITH " + ",\n".join(seen) + "\n" + final
