"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a document is the sum of its
paragraphs' vectors modulo 2**32. So the order of paragraphs does not matter, and
adding or subtracting a paragraph's vector inserts or deletes it.

The first ``EXACT`` numbers are the 512 bits of the paragraph's digest and tell
whether two multisets are equal. The others count, over the runs of words in the
paragraph, the bits that are set at each place of the runs' hashes; they tell how much two
texts have in common.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = 16
RUN_WORDS = 3
MODULUS = 1 << 32

COUNTS = 64               # counters per document; four of them stay 0
BLOCK = 30_000            # hashes that are counted together: no counter of 16 bits can overflow
NIBBLES = 0x0111111111111111
QUARTERS = 0x000F000F000F000F
UNUSED = [15, 31, 47, 63]  # a number has 15 small counters, in the places of 16


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: (total + x) % MODULUS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _run_hashes(paragraph: Column) -> Column:
    def of_words(words: Column) -> Column:
        runs = F.greatest(F.size(words) - RUN_WORDS + 1, F.least(F.size(words), F.lit(1)))
        # a paragraph with fewer words is one run; missing words hash as nulls
        return F.transform(F.slice(words, F.lit(1), runs),
                           lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, RUN_WORDS))))

    return _let(F.transform(F.filter(F.split(paragraph, " "), lambda w: w != ""), lambda w: F.xxhash64(w)), of_words)


def text_fingerprint(text: Column) -> Column:
    """``array<bigint>`` of a whole text; paragraphs are separated by line ends, words by spaces.

    A null text counts as empty, which is one empty paragraph.
    """
    def of_paragraphs(paragraphs: Column) -> Column:
        # each number is a part of its own of the digest, eight hexadecimal digits long
        exact = _let(F.transform(paragraphs, lambda p: F.sha2(p, 512)), lambda digests: F.transform(
            F.sequence(F.lit(0), F.lit(EXACT - 1)), lambda lane: _sum(F.transform(
                digests, lambda d: F.conv(F.substring(d, lane * 8 + 1, F.lit(8)), 16, 10).cast("bigint")))))
        return F.concat(exact, _let(F.flatten(F.transform(paragraphs, _run_hashes)), _bit_counts))

    return _let(F.split(F.coalesce(text, F.lit("")), "\n"), of_paragraphs)


def _bit_counts(hashes: Column) -> Column:
    """The number of hashes, and how many of them have each of 60 bits set."""
    def cut(values: Column, length: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / length).cast("int")),
                           lambda b: F.slice(values, b * length + 1, F.lit(length)))

    def masked_sum(values: Column, shift: int, mask: int) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + F.shiftright(
            x, shift).bitwiseAND(F.lit(mask)))

    def of_block(block: Column) -> Column:
        # 15 hashes fill counters of 4 bits, 15 to a number; those are then added up in counters of 16 bits
        def counted(few: Column, shift: int) -> Column:
            return F.transform(few, lambda values: masked_sum(values, shift, NIBBLES))

        small = _let(cut(block, 15), lambda few: F.array(*(counted(few, shift) for shift in range(4))))
        wide = F.transform(small, lambda sums: F.array(*(masked_sum(sums, 4 * i, QUARTERS) for i in range(4))))
        return F.flatten(F.transform(F.flatten(wide), lambda total: F.array(*(
            F.shiftright(total, 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)))))

    zeros = F.array_repeat(F.lit(0).cast("bigint"), COUNTS)
    totals = F.aggregate(F.transform(cut(hashes, BLOCK), of_block), zeros, add_fingerprints)
    return F.concat(F.array(F.size(hashes).cast("bigint")), F.when(F.size(hashes) > 0, totals).otherwise(zeros))


def add_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both texts together."""
    return F.zip_with(a, b, lambda x, y: (x + y) % MODULUS)


def subtract_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of the first text after the paragraphs of the second are deleted from it."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def fingerprint_text(fingerprint: Column) -> Column:
    """The numbers as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two fingerprinted texts have in common, 0 to 1.

    It is the cosine between the bit counts, each taken from what half of the runs
    would give. Equal fingerprints give 1. Unrelated texts give about 0, with a
    standard error of 0.13 before negative values are cut off.
    """
    def centred(f: Column) -> Column:
        half = F.element_at(f, EXACT + 1) / 2
        used = F.filter(F.slice(f, EXACT + 2, COUNTS), lambda _, i: ~i.isin(UNUSED))
        return F.transform(used, lambda x: x - half)

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, z: total + z)

    def cosine(both: Column) -> Column:
        size = F.sqrt(product(both[0], both[0]) * product(both[1], both[1]))
        return F.coalesce(F.try_divide(product(both[0], both[1]), size), F.lit(0.0))

    near = _let(F.array(centred(a), centred(b)), cosine)
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), near)))
