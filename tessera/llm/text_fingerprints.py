"""Fingerprints of texts as sums over their paragraphs.

Every paragraph is hashed to a wide vector, and the vectors of a text are added lane by lane, each
lane modulo a power of two. So the order of paragraphs doesn't matter, and a paragraph can be added
to a fingerprint or taken out of it without the rest of the text.

A vector has two parts. Its identity lanes come from the paragraph's SHA-256 and tell different texts
apart. Its likeness lanes count word triples: a triple adds one to a lane or takes one away, by a bit
of its hash. The more triples only one of two texts has, the further apart their likeness lanes are.
Such sums can be forged by someone who tries; don't rely on them for texts from an adversary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.spans import bound

WHITE = " \t\r\f\v"

IDENTITY_LANES = 4
IDENTITY_RANGE = 1 << 62

# A triple counts in one of eight groups of sixteen likeness lanes. A number holds four lanes, 16 bits
# apart, each modulo 2^13, so that the sum of two such numbers fits.
GROUPS = 8
NUMBERS = 4
LANE_RANGE = 1 << 13
ONES = sum(1 << 16 * lane for lane in range(4))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers. Blank paragraphs add nothing, so null and
    blank texts have only zeros."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: F.trim(p, F.lit(WHITE)) != "")
    return bound(paragraphs, lambda found: F.concat(
        identity_lanes(found), bound(F.flatten(F.transform(found, triples)), likeness_lanes)))


def upto(size: int) -> Column:
    """The numbers from 0. Going through them keeps expressions short, which Spark's optimizer rewrites many times."""
    return F.array(*[F.lit(i) for i in range(size)])


def identity_lanes(paragraphs: Column) -> Column:
    keep = F.lit(IDENTITY_RANGE - 1)
    return bound(F.transform(paragraphs, lambda p: F.sha2(p, 256)), lambda digests: F.transform(
        upto(IDENTITY_LANES), lambda lane: F.aggregate(digests, F.lit(0).cast("long"), lambda total, digest: (
            total + F.xxhash64(lane, digest).bitwiseAND(keep)).bitwiseAND(keep))))


def triples(paragraph: Column) -> Column:
    """Hashes of each word of a paragraph with the two words after it, as far as there are any."""
    return bound(F.split(F.trim(paragraph, F.lit(WHITE)), r"\s+"), lambda words: F.transform(
        words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))


def likeness_lanes(hashes: Column) -> Column:
    def total(own: Column, number: Column) -> Column:
        # Starting at minus one for each triple and adding two for a set bit makes the bits count plus or minus one.
        start = F.pmod(-F.size(own), F.lit(LANE_RANGE)) * F.lit(ONES)
        return F.aggregate(own, start, lambda sum_, h: (
            sum_ + F.call_function("shiftright", h, number).bitwiseAND(F.lit(2 * ONES))).bitwiseAND(F.lit((LANE_RANGE - 1) * ONES)))

    def group(number: Column) -> Column:
        # The group is taken from the highest bits, which the lanes don't use.
        own = F.filter(hashes, lambda h: F.shiftrightunsigned(h, 61) == number)
        return bound(own, lambda found: F.transform(upto(NUMBERS), lambda i: total(found, i)))

    return F.flatten(F.transform(upto(GROUPS), group))


def _ranges(i: Column) -> Column:
    """What the lanes of the number at a position of a fingerprint count modulo, at their places."""
    return F.when(i < IDENTITY_LANES, F.lit(IDENTITY_RANGE)).otherwise(F.lit(LANE_RANGE * ONES))


def _lanes_kept(i: Column) -> Column:
    return F.when(i < IDENTITY_LANES, F.lit(IDENTITY_RANGE - 1)).otherwise(F.lit((LANE_RANGE - 1) * ONES))


def added(one: Column, other: Column) -> Column:
    """The fingerprint of the paragraphs of two texts together."""
    return bound(other, lambda known: F.transform(one, lambda a, i: (a + F.get(known, i)).bitwiseAND(_lanes_kept(i))))


def removed(whole: Column, part: Column) -> Column:
    """The fingerprint of a text without some of its paragraphs."""
    return bound(part, lambda known: F.transform(whole, lambda a, i: (
        a + (_ranges(i) - F.get(known, i))).bitwiseAND(_lanes_kept(i))))


def likeness(one: Column, other: Column) -> Column:
    """About the share of word triples that two texts have in common, from 0 to 1, told by their
    fingerprints alone and off by about a tenth. 1 for equal texts, also for two blank ones."""
    def square(fingerprint: Column) -> Column:
        numbers = F.slice(fingerprint, IDENTITY_LANES + 1, GROUPS * NUMBERS)
        lanes = F.flatten(F.transform(numbers, lambda x: F.array(*[F.shiftright(x, 16 * lane).bitwiseAND(
            F.lit(LANE_RANGE - 1)) for lane in range(4)])))
        # The upper half of a lane's range stands for negative totals.
        return F.aggregate(lanes, F.lit(0.0), lambda sum_, lane: sum_ + F.pow(
            F.when(lane < LANE_RANGE // 2, lane).otherwise(lane - LANE_RANGE), F.lit(2)))

    def share(x: Column) -> Column:
        return F.when(x["apart"] == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - x["apart"] / F.nullif(x["both"], F.lit(0.0))))

    return bound(F.struct(one.alias("one"), other.alias("other")), lambda x: bound(F.struct(
        square(removed(x["one"], x["other"])).alias("apart"), (square(x["one"]) + square(x["other"])).alias("both")), share))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
