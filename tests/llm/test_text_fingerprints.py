"""Fingerprints of texts: order, changes and likeness, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.text_fingerprints import added, fingerprint, likeness, removed


def fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprint(F.col("text")).alias("f"))
    return [r.f for r in sorted(rows.collect(), key=lambda r: r.i)]


def made_up_text(rng, words):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(5000)) + rng.choice(["", "", "\n"]) for _ in range(words))


def test_order_of_paragraphs_does_not_matter(spark):
    one, other, repeated, changed, null, blank = fingerprints(
        spark, ["a b c\nd e\n\nf", "f\na b c\nd e", "f\na b c\nd e\nf", "a b c\nd f\ne", None, " \n\t\r\n"])
    assert one == other and one != repeated and one != changed
    assert null == blank == [0] * len(one)


def test_paragraphs_can_be_added_and_taken_out(spark):
    rng = random.Random(1)
    rows = [(t := made_up_text(rng, 40_000), u := made_up_text(rng, 300), f"{t}\n{u}"), ("", "x", "\nx")]
    df = spark.createDataFrame(rows, "a string, b string, both string").select(
        *[fingerprint(F.col(c)).alias(c) for c in ("a", "b", "both")])
    for r in df.select((added(F.col("a"), F.col("b")) == F.col("both")).alias("plus"),
                       (removed(F.col("both"), F.col("b")) == F.col("a")).alias("minus")).collect():
        assert r.plus and r.minus


@pytest.mark.parametrize("shared", [0.0, 0.3, 0.7, 1.0])
def test_likeness_is_near_the_shared_part(spark, shared):
    rng = random.Random(7)
    pairs = []
    for size in (50, 400, 20_000):
        lines = lambda n: [f"{rng.random()} {rng.random()} {rng.random()}" for _ in range(n)]
        common = lines(int(size * shared))
        pairs.append(tuple("\n".join(common + lines(size - len(common))) for _ in range(2)))
    df = spark.createDataFrame(pairs, "a string, b string").select(
        likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    assert all(abs(r.near - shared) < 0.3 and (shared < 1 or r.near == 1) for r in df.collect())
