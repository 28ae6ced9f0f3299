"""A battery of randomness tests on a string, in built-in expressions alone.

The hypothesis is that each symbol was drawn evenly and independently from the alphabet of an
encoding. Evidence against it is given as *surprise*, the negative natural logarithm of a p-value.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    cbrt,
    coalesce,
    exp,
    instr,
    lit,
    log,
    log1p,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from newsloom.llm.spans import let, total

# The classes of symbols in each encoding, from the narrowest encoding to the widest.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/", digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_", digits, ascii_uppercase, ascii_lowercase),
}
# How strongly the runs and serial-correlation scores of a random string go together.
_SCORE_CORRELATION = -0.75


def infer_encoding(token: Column) -> Column:
    """The ``name`` and symbol ``classes`` of the narrowest encoding that fits; null if none does.

    Letters alone are no sign of a narrow encoding, or every word in capitals would be base32.
    """
    choices = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        fits = token.rlike(rf"\A[{alphabet}]++\z")
        if len(alphabet) < 62:
            fits &= token.rlike("[0-9]")
        encoding = struct(lit(name).alias("name"), lit(list(classes)).alias("classes"))
        choices.append(when(fits, encoding))
    return coalesce(*choices)


def _two_sided_surprisal(z: Column) -> Column:
    """The surprise of a standard normal score, by Lin's approximation (1989)."""
    return let(F.abs(z), lambda size: size * (0.717 + 0.416 * size))


def _chi_squared_surprisal(token: Column, cells: Column, symbols: Column) -> Column:
    """The surprise of the token's counts in ``cells``, strings that divide the alphabet."""
    length = F.length(token)
    freedom = F.size(cells) - 1

    def deviation(cell: Column) -> Column:
        observed = length - F.length(call_function("translate", token, cell, lit("")))
        return let(
            length * F.length(cell) / symbols,
            lambda due: F.pow(observed - due, 2) / due,
        )

    # The cube root of the statistic is close to normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * freedom)
    z = (cbrt(total(transform(cells, deviation)) / freedom) - 1 + variance) / sqrt(
        variance
    )
    return let(
        z,
        lambda z: when(z > 0, math.log(2) + _two_sided_surprisal(z)).otherwise(
            -log1p(-exp(-_two_sided_surprisal(z)) / 2)
        ),
    )


def _sequence_surprisal(values: Column) -> Column:
    """The joint surprise of the runs and the serial correlation of standardised values."""
    steps = F.size(values) - 1

    def both(products: Column) -> Column:
        # A run ends wherever two neighbours lie on different sides of the alphabet's middle.
        changes = F.size(F.filter(products, lambda product: product < 0))
        serial = total(products) / sqrt(steps)
        # The serial test counts only for what the runs test has not seen already.
        spread = math.sqrt(1 - _SCORE_CORRELATION**2)
        return let(
            (2 * changes - steps) / sqrt(steps),
            lambda runs: _two_sided_surprisal(runs)
            + _two_sided_surprisal((serial - _SCORE_CORRELATION * runs) / spread),
        )

    return let(transform(F.slice(values, 2, steps), lambda x, i: x * values[i]), both)


def non_randomness_score(token: Column, classes: Column) -> Column:
    """The evidence that a token of two or more symbols from ``classes`` is not random.

    Four tests are combined by Fisher's method: chi-squared on the counts of single symbols and on
    those of their classes, runs above and below the middle, and serial correlation.
    """

    def tests(alphabet: Column) -> Column:
        size = F.length(alphabet)
        values = transform(
            split(token, ""),
            lambda s: (instr(alphabet, s) - (size + 1) / 2)
            / sqrt((size * size - 1) / 12),
        )
        return (
            _chi_squared_surprisal(token, split(alphabet, ""), size)
            + _chi_squared_surprisal(token, classes, size)
            + let(values, _sequence_surprisal)
        )

    summed = let(array_join(classes, ""), tests)
    return let(summed, lambda s: s - log(1 + s + s * s / 2 + s * s * s / 6))
