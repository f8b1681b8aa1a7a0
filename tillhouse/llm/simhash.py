"""SimHash fingerprints of word windows, and their Hamming index, as native SQL expressions.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi et
al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, greatest, lit, sequence, size

NUM_BLOCKS = 4
BLOCK_BITS = 15
# Leave the top four bits of a long unused so that the sums below cannot overflow.
FINGERPRINT_MASK = 2 ** (NUM_BLOCKS * BLOCK_BITS) - 1
BYTE_LSB_MASK = 0x0101010101010101
# Counter width in bits -> (mask for each counter's lower half, maximum word count per half).
COUNTER_MASKS = {
    2: (0x5555555555555555, 1),
    4: (0x3333333333333333, 3),
    8: (0x0F0F0F0F0F0F0F0F, 15),
}


def fingerprint_windows(
    texts: DataFrame, widths: Sequence[int], stride: int
) -> DataFrame:
    """Return a row for every `stride`-th `start` in each text's `hashes` (a 64-bit hash per word).

    Each row has the `fingerprints` of the windows starting there, one per width (at most 127
    words), and all their index `keys`. A fingerprint is the bitwise majority of a window's hashes.

    Bit counters are packed into longs and summed in parallel. Windows with the same start reuse
    partial counts, and higher-order functions are avoided because they would prevent codegen.
    """
    runs = {width: _runs(range(width), bits=8) for width in widths}
    count_columns = {
        _count_column_name(run, lane): F.expr(counter)
        for run in dict.fromkeys(run for width in widths for run in runs[width])
        for lane, counter in enumerate(_pack_counters(run, bits=8))
    }
    fingerprints = [_majority_bits_sql(runs[width], width) for width in widths]
    keys = [
        key
        for table_id, fingerprint in enumerate(fingerprints)
        for key in build_block_keys(fingerprint, str(table_id))
    ]
    last_start = greatest(size("hashes") - 1, lit(0))
    return (
        texts.withColumn("start", explode(sequence(lit(0), last_start, lit(stride))))
        .withColumns(count_columns)
        .select(
            *texts.columns,
            "start",
            array(*map(F.expr, fingerprints)).alias("fingerprints"),
            array(*keys).alias("keys"),
        )
    )


def build_block_keys(fingerprint: str, table_id: str) -> list[Column]:
    """Build an index key per fingerprint block. Keys with different `table_id`s never collide."""
    blocks = (
        _bit_field_sql(fingerprint, block * BLOCK_BITS, 2**BLOCK_BITS - 1)
        for block in range(NUM_BLOCKS)
    )
    return [
        F.expr(f"{bits} + shiftleft({table_id} * {NUM_BLOCKS} + {block}, {BLOCK_BITS})")
        for block, bits in enumerate(blocks)
    ]


def extract_table_id(key: str) -> Column:
    """Extract the `table_id` encoded in a block key."""
    return F.expr(f"int({key} div {NUM_BLOCKS << BLOCK_BITS})")


def build_probe_masks(radius: int) -> list[int]:
    """Build the XOR masks that expand a key into all the keys it must be indexed under.

    Fingerprints within `radius` bits differ by at most `radius // NUM_BLOCKS` bits in some block.
    """
    distances = range(radius // NUM_BLOCKS + 1)
    bit_combinations = (
        bits
        for distance in distances
        for bits in combinations(range(BLOCK_BITS), distance)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _pack_counters(run: range, bits: int) -> list[str]:
    """Pack a word run's `bits`-bit counters into longs. Lane `i` counts bits `i`, `i + bits`, …"""
    if bits == 1:
        return [f"coalesce(get(hashes, start + {run.start}), 0L)"]
    parts = [_pack_counters(sub_run, bits // 2) for sub_run in _runs(run, bits)]
    return [
        _sum_sql(
            _bit_field_sql(part[lane], shift, COUNTER_MASKS[bits][0] & FINGERPRINT_MASK)
            for part in parts
        )
        for shift in (0, bits // 2)
        for lane in range(bits // 2)
    ]


def _runs(word_offsets: range, bits: int) -> list[range]:
    step = COUNTER_MASKS[bits][1]
    return [
        word_offsets[start : start + step]
        for start in range(0, len(word_offsets), step)
    ]


def _majority_bits_sql(runs: Sequence[range], width: int) -> str:
    # The bias makes a count carry into bit 6 of its byte exactly when it exceeds half the width.
    bias = f"{(63 - width // 2) * BYTE_LSB_MASK}L"
    totals = (
        _sum_sql([bias, *(_count_column_name(run, lane) for run in runs)])
        for lane in range(8)
    )
    majority_bits = (_bit_field_sql(total, 6, BYTE_LSB_MASK) for total in totals)
    return _sum_sql(
        f"shiftleft({bits}, {lane})" for lane, bits in enumerate(majority_bits)
    )


def _count_column_name(run: range, lane: int) -> str:
    return f"count_{run.start}_{run.stop}_{lane}"


def _bit_field_sql(expr: str, shift: int, mask: int) -> str:
    return (
        f"(shiftright({expr}, {shift}) & {mask}L)" if shift else f"({expr} & {mask}L)"
    )


def _sum_sql(exprs: Iterable[str]) -> str:
    return f"({' + '.join(exprs)})"
