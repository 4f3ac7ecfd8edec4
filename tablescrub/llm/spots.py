"""Document fingerprints from spot signatures: what follows common words.

Common words such as "the" stand all over running text, but hardly in menus
and other material around it. Each of them is an anchor: the next few words
that aren't common themselves form a chain, and the hashes of a text's chains
are its fingerprint. A change in one place alters only the chains around it.

Two fingerprints are compared as sets. The likeness of sets whose sizes differ
much can't be high, so sizes are dealt into classes, and only sets of the same
or neighbouring classes are intersected. Everything here is made of Spark's
own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common English, French, Spanish and German words, which serve as anchors.
COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from "
    "de la le et les en des un du une que est pour qui dans par sur au pas avec "
    "el y los se del las por con no una su para es al lo "
    "der die und den von zu das mit sich für auf im ist nicht dem ein eine als"
)
#: Words in a chain.
CHAIN = 3
#: Where no common word comes for so many characters, a chain starts at every so manyth word all the same.
LONG_GAP, GAP_WORDS = 128, 16
#: Likeness below this counts as none.
LEAST_LIKENESS = 0.05

_GAP = f"(?: [^ ]++){{1,{GAP_WORDS}}}+"
#: White space, marks and symbols part words; characters of scripts without spaces are words of their own.
_BETWEEN = r"[\x00-/:-@\[-`{-\u00BF\u2000-\u2BFF\u3000-\u303F]+|(?=\p{IsIdeographic})"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def spot_signatures(text: Column) -> Column:
    """The hashes of a text's chains, sorted and without repeats.

    The start of a text counts as an anchor, so only a text without words, or
    null, has none. Upper and lower case are the same.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN)
    common = COMMON_WORDS.split()
    marked = F.array_join(
        F.transform(words, lambda x: F.when(x.isin(common), "|").when(x != "", F.concat(F.lit(" "), x)).otherwise("")), ""
    )
    after = F.split(marked, r"\|")
    cut = F.transform(after, lambda x: F.when(F.length(x) < LONG_GAP, F.array(x)).otherwise(F.regexp_extract_all(x, F.lit(_GAP), F.lit(0))))
    parts = F.filter(F.flatten(cut), lambda x: x != "")

    def chains(found: Column) -> Column:
        def chain(part: Column, at: Column) -> Column:
            further = [F.get(found, at + k) for k in range(1, CHAIN)]
            return F.xxhash64(F.substring_index(F.concat_ws("", part, *further), " ", CHAIN + 1))

        return F.transform(found, chain)

    return F.sort_array(F.array_distinct(_bind(parts, chains)))


def fingerprint_text(signatures: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each signature."""
    return F.lower(F.array_join(F.transform(signatures, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def size_class(signatures: Column, least: float = LEAST_LIKENESS) -> Column:
    """Sets more than one class apart have a likeness below ``least``."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / -math.log(least))


def likeness(a: Column, b: Column, least: float = LEAST_LIKENESS) -> Column:
    """The Jaccard similarity of two fingerprints, from 0 to 1, or 0 if it is below ``least``.

    Two fingerprints without signatures are alike.
    """
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    found = shared / (F.size(a) + F.size(b) - shared)
    apart = (F.abs(size_class(a, least) - size_class(b, least)) > 1) | (smaller < least * larger)
    return F.when(larger == 0, 1.0).when(apart, 0.0).otherwise(F.when(found >= least, found).otherwise(0.0))
