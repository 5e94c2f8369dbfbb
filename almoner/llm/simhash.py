"""64-bit SimHash of word windows (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012).

Uses only bitwise arithmetic, which Spark's whole-stage code generation fuses with the scan.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
BLOCK_BITS = 16


def with_simhash(windows_df: DataFrame, max_width: int) -> DataFrame:
    """Add a SimHash ``fingerprint`` of the ``width`` elements of the ``hashes`` array starting at index ``first``.

    Each bit is set by majority vote over the window, with ties resolving to 0. Carry-save adders count
    all 64 bits in parallel, using one projection per binary digit of the count.
    """
    padded_width = max_width | 1
    majority = padded_width // 2 + 1
    num_digits = (majority - 1).bit_length()
    # Bias the counter so that it overflows its highest digit exactly when the majority is reached.
    bias = (1 << num_digits) - majority

    df = windows_df
    bits = [_hash_or_padding(offset) for offset in range(padded_width)]
    for digit in range(num_digits):
        carries = _carry_bits([*bits, _fill_bits(1)] if bias >> digit & 1 else bits)
        carry_columns = {f"_carry{index}": carry for index, carry in enumerate(carries)}
        df = df.select(
            *windows_df.columns,
            *(carry.alias(name) for name, carry in carry_columns.items()),
        )
        bits = [F.col(name) for name in carry_columns]
    return df.select(*windows_df.columns, bits[0].alias("fingerprint"))


def block_keys(fingerprint: Column, table_id: Column) -> Column:
    """Return one join key per fingerprint block. Keys never collide across blocks or ``table_id`` values."""
    values = [
        F.shiftright(fingerprint, block * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
        for block in range(NUM_BLOCKS)
    ]
    return F.array(
        *(
            (table_id * NUM_BLOCKS + block) * 2**BLOCK_BITS + value
            for block, value in enumerate(values)
        )
    )


def block_probe_masks(radius: int) -> list[int]:
    """Return the XOR masks that expand a block key into all the keys it must be indexed under.

    Fingerprints within Hamming distance ``radius`` differ by at most ``radius // NUM_BLOCKS`` bits in at least
    one block. Expanding one side of the join therefore guarantees a match on the other side's unexpanded keys.
    """
    bit_flips = (
        bits
        for count in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_flips]


def distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def _hash_or_padding(offset: int) -> Column:
    """Return the hash at ``offset`` in the window, or padding if the offset is beyond its width.

    Padding alternates between all zeros and all ones, so it cancels out in the majority vote.
    """
    return F.coalesce(
        F.when(F.col("width") > offset, F.get("hashes", F.col("first") + offset)),
        _fill_bits(offset % 2),
    )


def _carry_bits(bits: list[Column]) -> list[Column]:
    """Sum the bits of one binary digit and return the carries into the next digit."""
    carries = []
    while len(bits) > 1:
        a, b, carry_in = [*bits, _fill_bits(0)][:3]
        partial_sum = a.bitwiseXOR(b)
        carries.append(a.bitwiseAND(b).bitwiseOR(partial_sum.bitwiseAND(carry_in)))
        bits = [*bits[3:], partial_sum.bitwiseXOR(carry_in)]
    return carries


def _fill_bits(bit: int) -> Column:
    return F.lit(-bit).cast("long")
