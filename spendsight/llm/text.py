"""Column expressions over whole texts: words, shingles and plain statistics.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text has no words. Everything here is a
built-in expression, so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row.

    The optimizer may copy an expression to every place that names it, also
    into a lambda that runs for each array element; a lambda's own variable is
    never copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in ``characters``; 0 for a null text."""
    rest = F.length(F.translate(text, characters, ""))
    return F.coalesce(F.length(text) - rest, F.lit(0)).cast("long")


def shingle_hashes(terms: Column, size: int) -> Column:
    """The hash of each run of ``size`` words, in order; empty for fewer words."""
    last = F.size(terms) - size
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(terms, i + k) for k in range(size))))
    ).otherwise(F.array().cast("array<bigint>"))


def _covered(positions: Column, size: int) -> Column:
    """Words covered by windows of ``size`` words at these ascending positions."""
    start = F.struct(F.lit(0).alias("total"), F.lit(-size).alias("last"))
    return F.aggregate(
        positions, start,
        lambda a, p: F.struct((a["total"] + F.least(p - a["last"], F.lit(size))).alias("total"),
                              p.alias("last")),
        lambda a: a["total"])


def _repeated_positions(ordered: Column) -> Column:
    """Positions of hashes that occur twice or more, from sorted (hash, position) pairs."""
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    repeated = F.filter(ordered, lambda x, j: same(x, F.get(ordered, j - 1))
                        | same(x, F.get(ordered, j + 1)))
    return F.sort_array(F.transform(repeated, lambda x: x["i"]))


def _repeated_words(terms: Column, size: int) -> Column:
    """Words inside a window of ``size`` words that the text holds twice or more.

    All occurrences count, the first included. Only texts with an equal pair of
    windows pay for sorting, and the work grows as n log n with the text.
    """
    def repeats(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(pairs, lambda p: _covered(_repeated_positions(p), size)))

    return let(shingle_hashes(terms, size), repeats)


def word_counts(text: Column, window: int = 5) -> Column:
    """All counts that need the words, from splitting the text once.

    A struct of ``n_words``, ``n_distinct_words`` and ``n_repeat_words`` (words
    inside a window of ``window`` words that occurs twice or more).
    """
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        _repeated_words(w, window).cast("long").alias("n_repeat_words")))


def count_repeated_lines(text: Column) -> Column:
    """Lines (split at line feeds) with a word in them that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(WORD))
    hashed = F.transform(lines, lambda x: F.xxhash64(x))
    return let(hashed, lambda h: F.size(h) - F.size(F.array_distinct(h))).cast("long")
