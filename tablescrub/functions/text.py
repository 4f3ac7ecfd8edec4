"""Text keys for comparing free-text values that differ only in spelling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The Unicode blocks of accented Latin letters.
LATIN = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _accented_letters() -> tuple[str, str]:
    """All Latin letters that Unicode takes apart into a letter and accents, and these letters alone."""
    apart = {chr(k): unicodedata.normalize("NFD", chr(k)) for block in LATIN for k in block}
    found = {letter: parts[0] for letter, parts in apart.items() if len(parts) > 1}
    return "".join(found), "".join(found.values())


def without_accents(c: Column) -> Column:
    """Text without accents, whether they are part of a letter or marks of their own after it."""
    return F.regexp_replace(F.translate(c, *_accented_letters()), r"\p{M}+", "")


def place_key(c: Column) -> Column:
    """Fold a place name for comparison: no accents, lower case, single spaces.

    A trailing two-letter state written after a slash (``"cidade / sp"``) is
    dropped, and so are surrounding spaces. ``NULL`` stays ``NULL``.
    """
    folded = F.lower(without_accents(c))
    spaced = F.trim(F.regexp_replace(folded, r"\s+", " "))
    return F.trim(F.regexp_replace(spaced, r"\s*/\s*[a-z]{2}$", ""))
