"""Column naming conventions of the catalog.

Dumps use camelCase names (``titleType``); loaded tables use snake_case
(``title_type``).  The catalog's own columns state both names in their table's
spec; these rules serve any other table.  They work on single names; the
table-level renames in :mod:`screenstats.functions.transforms` apply them to
every column at once.
"""

from __future__ import annotations

from string import ascii_uppercase


def snake_case(name: str) -> str:
    """``titleType`` -> ``title_type``; every later capital begins a word, so ``titleID`` becomes ``title_i_d``."""
    first, rest = name[:1], name[1:]
    for capital in ascii_uppercase:
        rest = rest.replace(capital, f"_{capital}")
    return (first + rest).lower()


def camel_case(name: str) -> str:
    """``title_type`` -> ``titleType``: the first word as it is, every later
    word capitalised with the rest lowered (so ``title_ID`` becomes ``titleId``)."""
    words = name.split("_")
    return words[0] + "".join(w.capitalize() for w in words[1:])
