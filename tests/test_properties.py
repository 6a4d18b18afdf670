"""Property tests: column functions agree with plain-Python definitions on generated input.

Each example is a batch of generated values checked in one Spark job. The alphabet mixes
ASCII, Turkish letters, tabs, repeated spaces and characters outside the Basic Multilingual
Plane; all values are made up by the generator.
"""

from __future__ import annotations

import decimal
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import capitalize_words, characters, decimal_comma, key_unit, space_tokens, title_words

ALPHABET = st.sampled_from(list("abcXYZ  iIıİşŞğĞçÇöÖüÜ\t.,;'!") + ["\U0001F600", "é"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None)


def column(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@SETTINGS
@given(values=TEXTS)
def test_tokens_and_characters_match_python(spark, values):
    got = column(spark, values).select(space_tokens("s").alias("t"), characters("s").alias("c")).collect()
    assert [r.t for r in got] == [v.split(" ") for v in values]
    assert [r.c for r in got] == [list(v) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_word_capitalisation_matches_python(spark, values):
    got = column(spark, values).select(capitalize_words("s").alias("c"), title_words("s").alias("t")).collect()
    assert [r.c for r in got] == [" ".join(w[:1].upper() + w[1:] for w in v.split(" ")) for v in values]
    assert [r.t for r in got] == [" ".join(w[:1].upper() + w[1:].lower() for w in v.split(" ")) for v in values]


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 9999)), min_size=1, max_size=40))
def test_decimal_comma_rounds_half_up(spark, values):
    texts = [f"{whole},{frac:04d}" for whole, frac in values]
    got = [r[0] for r in column(spark, texts).select(decimal_comma("s")).collect()]
    want = [decimal.Decimal(t.replace(",", ".")).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            for t in texts]
    assert got == want


@SETTINGS
@given(keys=st.lists(st.integers(-(2**62), 2**62), min_size=1, max_size=40))
def test_key_unit_matches_md5(spark, keys):
    got = [r[0] for r in column(spark, keys, "k long").select(key_unit(142, "k")).collect()]
    assert got == [int(hashlib.md5(f"142:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in keys]
