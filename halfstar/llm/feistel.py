"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses the alternating Feistel network with digit-wise addition from Bellare, Rogaway and Spies
(2010). Each digit keeps its own radix, so the permutation is format-preserving without cycle
walking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    get,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.expressions import let

STEPS = 12


def permute(
    digits: Column,
    radices: Column,
    key: Column | str,
    tweak: Column,
    inverse: bool = False,
) -> Column:
    """Apply the permutation selected by ``key`` and ``tweak``, where ``digits[i] < radices[i]``.

    Rounds alternate: one adds offsets derived from the SHA-256 of the key and the odd-indexed
    digits to the even-indexed digits, and the next does the opposite.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_digits = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
        parts = (lit(key), tweak, round_index, radices, fixed_digits)
        digest = sha2(concat_ws("|", *(part.cast("string") for part in parts)), 256)

        def shift_digits(round_digest: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                radix = get(radices, i)
                offset = pmod(xxhash64(round_digest, i), radix).cast("int")
                shifted = pmod(digit - offset if inverse else digit + offset, radix)
                return when((i + round_index) % 2 == 0, shifted).otherwise(digit)

            return transform(state, shift_digit)

        return let(digest, shift_digits)

    rounds = sequence(lit(0), lit(STEPS - 1))
    return aggregate(reverse(rounds) if inverse else rounds, digits, apply_round)
