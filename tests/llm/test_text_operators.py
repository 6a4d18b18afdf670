"""Operators on texts against plain Python versions, on small rows with odd ones among them."""

import itertools
import os
import pickle
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import chunk_dedup, decontamination, language_id, license_scan, pii, secret_scan, simhash_dedup
from tessera.llm.components import connected_components
from tessera.llm.pieces import default_model_path, read_model
from tessera.llm.sentencepiece_codec import encode_texts
from tessera.llm.token_counts import Transducer, count_tokens

ODD = [None, "", " ", "  two  blanks ", "a\n\tb", "▁x ▁", "日本語 текст 🎉", "z" * 5000, "word " * 3000, "</s> <unk>", "same", "same"]


def frame(spark, texts):
    """Documents with a column whose name clashes with those of results, and nulls in it."""
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_ids_counts_and_decoded_texts_equal_the_library(spark):
    path = default_model_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab e\n▁éth.1日") for _ in range(40)) for _ in range(200)]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in encode_texts(docs, read_model(path)).collect()}
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs, read_model(path), keep=["doc_id"]).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert got[i].ids == ids and got[i].decoded == library.decode(ids) and counts[i] == len(ids) - 1
    assert encode_texts(docs.limit(0), read_model(path)).count() == 0


def test_transitions_stop_at_the_first_piece_that_stays():
    path = default_model_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    machine, answers = Transducer(read_model(path)), []
    stays, transition = machine.stays, machine.compile

    def asked(left, right):
        answers.append(stays(left, right))
        return answers[-1]

    def compiled(state, char):
        answers.clear()
        step = transition(state, char)
        assert True not in answers[:-1]
        return step

    machine.stays, machine.compile = asked, compiled
    texts = ODD + ["unbelievable misunderstandings of internationalisation", "Wortzusammensetzungen überall"]
    assert machine.count(texts).tolist() == [len(library.encode(t or "")) for t in texts]
    assert machine.count([]).tolist() == []


def test_benchmark_windows_equal_a_direct_search():
    rng = random.Random(2)
    words = lambda n: " ".join(rng.choice(["a", "B", "é1", "zz"]) for _ in range(rng.randint(0, n)))
    for _ in range(100):
        items, texts, size = [(i, words(7)) for i in range(3)], [words(30) for _ in range(3)] + [None], rng.choice([3, 10])
        windows = decontamination.Windows(items, size)
        for text, (n, spans, found) in zip(texts, decontamination.search_shard(texts, windows)):
            own, hit, expected = (text or "").lower().split(), set(), set()
            for item, other in items:
                other = other.lower().split()
                k = min(size, len(other))
                for a, b in itertools.product(range(len(other) - k + 1 if k else 0), range(len(own) - k + 1)):
                    if own[b:b + k] == other[a:a + k]:
                        hit.update(range(b, b + k))
                        expected.add(item)
            assert (n, found) == (len(own), sorted(expected))
            assert {i for s in spans for i in range(s["start"], s["end"])} == hit


def test_benchmark_blocks_join_up(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 40)
    items = spark.createDataFrame([(1, "one two three four"), (2, "three four five six"), (3, None), (None, "x")], "item_id long, text string")
    docs = frame(spark, ["zero one two three four five six seven", None, ""])
    found = decontamination.find_passages(docs, items, size=4, keep=["doc_id"])
    got = found.select("doc_id", "n_words", decontamination.covered_words("spans"), F.array_sort("items")).collect()
    assert sorted(map(tuple, got)) == [(0, 8, 6, [1, 2]), (1, 0, 0, []), (2, 0, 0, [])]


def test_windows_take_little_more_room_than_their_texts():
    rng = random.Random(12)
    items = [(i, " ".join(f"w{rng.randrange(2000)}" for _ in range(80))) for i in range(2000)]
    size = sum(len(text) for _, text in items)
    assert len(pickle.dumps(decontamination.Windows(items, 10))) < 6 * size


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for _ in range(100):
        scores, penalty = rng.normal(0, 3, (rng.integers(1, 6), rng.integers(1, 4))), float(rng.uniform(0, 6))
        value = lambda path: sum(scores[i, c] for i, c in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
        path = [c for a, b, c in language_id.best_path(scores, penalty) for _ in range(b - a)]
        assert value(path) == pytest.approx(max(map(value, itertools.product(range(scores.shape[1]), repeat=len(scores)))))


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count() > 0


def test_mixed_and_odd_texts_get_spans(spark):
    rows = [(i, "the cat and the dog went out " * 9, "en") for i in range(5)] + [(9 + i, "кот и собака вышли на улицу " * 9, "ru") for i in range(5)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = "the dog went out and the cat " * 3 + "собака и кот вышли " * 3
    got = {r.doc_id: r for r in language_id.label_languages(frame(spark, [mixed, None, "12 %", ""]), model).collect()}
    assert [s.lang for s in got[0].lang_spans] == ["en", "ru"]
    assert {got[i].lang_pred for i in (1, 2, 3)} == {"und"}


def test_fingerprints_link_like_all_pairs(spark):
    rng = random.Random(3)
    codes = {rng.getrandbits(63) for _ in range(40)}
    codes |= {c ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for c in codes for _ in range(4)}
    group = {c: c for c in codes}
    for _ in range(8):
        for a, b in itertools.combinations(sorted(codes), 2):
            if (a ^ b).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame([(c,) for c in codes], "code long")
    for cell_rows in (20_000, 3):  # 3: crowded anchors are cut into cells
        got = {r.node: r.component for r in connected_components(simhash_dedup.link_codes(df, cell_rows=cell_rows)).collect()}
        assert got == {c: g for c, g in group.items() if list(group.values()).count(g) > 1}


def test_near_copies_of_odd_rows(spark):
    docs = frame(spark, ["one two three four five", "ONE two  three four five", None, "", "other words here"])
    got = {r.doc_id: (r.fingerprint == 0, r.component_id) for r in simhash_dedup.group_near_copies(docs).collect()}
    assert got == {0: (False, 0), 1: (False, 0), 2: (True, 2), 3: (True, 2), 4: (False, 4)}
    assert simhash_dedup.group_near_copies(docs.limit(0)).count() == 0


def test_shared_passages_resist_shifts(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))
    passage = text(80)
    texts = [f"{text(50)} {passage} {text(50)}", f"x {text(31)} {passage} {text(9)}", text(200), None, ""]
    got = {r.doc_id: r for r in chunk_dedup.shared_passages(frame(spark, texts)).collect()}
    assert set(got) == {0, 1} and got[0].n_later == 0 and got[1].n_later == got[1].n_words >= 40
    assert all(texts[i][r.start:r.end].strip() in passage for i, r in got.items())


def test_passages_really_stand_elsewhere(spark):
    # Few different words, so that short phrases repeat all the time, and some longer copies.
    rng = random.Random(9)
    words = lambda n: [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n)]
    passages = [words(n) for n in (15, 30, 60, 90)]
    texts = [" ".join(words(rng.randrange(60)) + rng.choice([[], *passages])[rng.randrange(9):] + words(40)) for _ in range(300)]
    stretches = Counter(" ".join(own[i:i + 20]) for own in map(str.split, texts) for i in range(len(own) - 19))
    covered = {i: set() for i in range(len(texts))}
    for r in chunk_dedup.shared_passages(frame(spark, texts)).collect():
        first = texts[r.doc_id][:r.start].count(" ")
        assert len(texts[r.doc_id][r.start:r.end].split()) == r.n_words >= 20 and 0 <= r.n_later <= r.n_words
        covered[r.doc_id].update(range(first, first + r.n_words))
    for i, own in enumerate(map(str.split, texts)):
        shared = {k for j in range(len(own) - 19) if stretches[" ".join(own[j:j + 20])] > 1 for k in range(j, j + 20)}
        assert covered[i] <= shared and (len(shared) < 55 or covered[i])
    assert any(covered.values())


def test_shared_passages_without_blanks(spark):
    # Random characters, made up for the test.
    rng = random.Random(8)
    text = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    han = [chr(c) for c in range(0x4E00, 0x5200)]
    texts, passages = [], []
    for letters in (han, [chr(c) for c in range(0xE01, 0xE2F)], "abcdefghij0123456789"):
        passage = text(letters, 400)
        texts += [text(letters, 150) + passage + text(letters, 90), text(letters, 31) + passage]
        passages += [passage] * 2
    lines = "\n".join(text(han, 12) for _ in range(12))
    texts += [lines, lines, "z" * 5000, text(han, 500)]
    got = {r.doc_id: r for r in chunk_dedup.shared_passages(frame(spark, texts)).collect()}
    assert set(got) == set(range(8))
    for i, passage in enumerate(passages):
        assert texts[i][got[i].start:got[i].end] in passage and got[i].end - got[i].start >= 300
        assert got[i].n_later == (got[i].n_words if i % 2 else 0)
    assert all((got[i].start, got[i].end) == (0, len(lines)) for i in (6, 7))


def test_repeated_chunks_do_not_depend_on_batch_borders():
    # Equal keys from several tasks; those marked later are known repeats with keys of their own.
    keys = [1, 1, 1, 1, 2, 3, 3, 4, 5, 5, 5]
    later = [k == 4 for k in keys]
    n = len(keys)
    whole = pa.RecordBatch.from_arrays([pa.array(x).cast(t) for x, t in zip(
        (keys, range(n), [0] * n, [9] * n, [0] * n, [2] * n, later, later), chunk_dedup.RUNS.types)], schema=chunk_dedup.RUNS)
    expected = [(i, later[i] or keys[i] in keys[:i]) for i in range(n) if later[i] or keys.count(keys[i]) > 1]
    for size in range(1, n + 1):
        found = chunk_dedup.match(whole.slice(i, size) for i in range(0, n, size))
        assert [(r["doc_id"], r["later"]) for b in found for r in b.to_pylist()] == expected


def test_personal_data_forms_equal_python_patterns(spark):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda v: True, "ip": lambda v: all(int(p) < 256 for p in v.split(".")),
             "phone": lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15}
    rng = random.Random(5)
    texts = ODD + ["x@" + "a." * 9000 + "b", "1" * 9000] + ["".join(rng.choice(rng.choice(["a@.b-c ", "12.0 5", "+1 (23)4-5é"])) for _ in range(50)) for _ in range(400)]
    got = pii.find_personal_data(frame(spark, texts), {("", ""): 0.0}).select("doc_id", "pii").collect()
    for doc_id, spans in map(tuple, got):
        for kind, form in forms.items():
            expected = [(m.start(), m.end()) for m in re.finditer(form, texts[doc_id] or "") if valid[kind](m[0])]
            assert [(s.start, s.end) for s in spans if s.kind == kind] == expected


def test_cards_contexts_and_masks(spark):
    # Invented data; the card number is a well-known test number.
    texts = ["pay 4111 1111 1111 1111 now", "pay 4111 1111 1111 1112 now", "phone (415) 555-2671", "order 123-45-6789", "a@b.org and a@b.org"]
    docs = frame(spark, texts)
    found = pii.find_personal_data(docs, pii.train_classifier(docs))
    got = [r[0] for r in found.orderBy("doc_id").select(pii.masked(F.col("text"), F.col("pii"))).collect()]
    assert got == ["pay <CARD> now", texts[1], "phone <LOCAL_PHONE>", texts[3], "<EMAIL> and <EMAIL>"]


def test_texts_with_very_many_addresses(spark):
    # Invented addresses and numbers, with characters of two UTF-16 units between them.
    rng = random.Random(7)
    gap = lambda: "".join(rng.choice("é🎉 x") for _ in range(rng.randint(0, 90)))
    text = "".join(f"{gap()} u{i}@mail.example phone (415) 555-{i % 10000:04d} " for i in range(5_000))
    docs = frame(spark, [text])
    found = pii.find_personal_data(docs, pii.train_classifier(docs))
    (spans, mask), = found.select("pii", pii.masked(F.col("text"), F.col("pii"))).collect()
    forms = r"(u[0-9]+@mail\.example)|\(415\) 555-[0-9]{4}"
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(forms, text)]
    assert mask == re.sub(forms, lambda m: "<EMAIL>" if m[1] else "<LOCAL_PHONE>", text)


def test_secrets_of_known_and_unknown_form(spark):
    # Invented secrets.
    rng = random.Random(6)
    key = lambda n: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(n))
    train = frame(spark, [f"some_ordinary_identifier readable_function_name password={key(24)}" for _ in range(200)])
    ratio = secret_scan.learn_ratio(train)
    text = f"é Token: 'abcd1234' {key(40)} another_ordinary_readable_identifier AKIA{'A1' * 8}"
    spans = [(s["kind"], text[s["start"]:s["end"]][:5]) for s in secret_scan.find_secrets(text, ratio)]
    assert [k for k, _ in spans] == ["assign", "random", "access"] and spans[0][1] == "Token"
    assert [r.secrets for r in secret_scan.scan_secrets(frame(spark, [None, ""]), ratio).collect()] == [[], []]


def test_secrets_equal_plain_patterns():
    # Invented strings.
    forms = {"assign": (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, re.I | re.A),
             "access": ("(AKIA[A-Z0-9]+)", 16, 0), "hex": ("([0-9a-f]+)", 32, 0)}
    rng = random.Random(10)
    parts = ["password", "Token", "api_key", "apikey", "API-KEY", "secret", "ſecret", "\"", "'", " ", "  ", ":", "=", "AKIA", "AKIAX", "0123456789abcdef", "ABCDEFGHIJKL",
             "deadbeef", "é", "x/y.z", "\n", "0"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        expected = [(kind, m.start(), m.end()) for kind, (form, least, flags) in forms.items()
                    for m in re.finditer(form, text, flags) if len(m[1]) >= least]
        assert [x[:3] for x in secret_scan.known_forms(text)] == expected


def test_secrets_of_long_texts_and_ordinary_strings(spark):
    # Invented secrets and names.
    rng = random.Random(11)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rng.choice(letters) for _ in range(n))
    words = ["share", "local", "applications", "default", "reader", "user", "table", "index", "result", "value", "number"]
    name = lambda: rng.choice("/_-").join(rng.choice(words) for _ in range(5))
    ratio = secret_scan.learn_ratio(frame(spark, [f"{name()} {name()} {name()} password={key(30)} token: {key(24)}" for _ in range(500)]))
    ordinary = ["/usr/local/share/applications/defaults", "A" * 24, "=" * 60, "-" * 80, "_" * 30, "table_index_result_value_number"]
    assert [secret_scan.find_secrets(x, ratio) for x in ordinary] == [[]] * len(ordinary)
    assert sum(bool(secret_scan.find_secrets(key(32), ratio)) for _ in range(200)) >= 190
    begin = time.monotonic()
    found = secret_scan.find_secrets(" ".join(f"token={key(20)} {key(40)}" for _ in range(40_000)), ratio)
    assert sum(s["kind"] == "assign" for s in found) == 40_000 and time.monotonic() - begin < 20


def test_licences_by_canonical_text(spark):
    mit = dict(license_scan.known_licenses()[:1])["MIT"]
    texts = ["Copyright (c) 2020 Someone Invented\n" + mit.upper().replace(",", " ,"), "intro\nlicenced under the MIT Licence!\nend", mit + "more", None, ""]
    got = {(r.doc_id, r.line, r.license) for r in license_scan.find_licenses(frame(spark, texts)).collect()}
    assert got == {(0, 0, "MIT"), (1, 2, "MIT")}


@pytest.mark.parametrize("sign", ["Copyright (c) 2020 A", "(c) 2020 A", "© 2020 A", " * (C) 2020 A", "# Copyright 2020 A"])
def test_copyright_lines_of_any_form(spark, sign):
    mit = dict(license_scan.known_licenses()[:1])["MIT"]
    found = license_scan.find_licenses(frame(spark, [f"{sign}\n\n{mit}", f"{mit.strip()} {sign}"])).collect()
    assert [(r.doc_id, r.line, r.license) for r in found] == [(0, 0, "MIT")]


def test_no_licence_is_sorted_out_early(spark):
    known = license_scan.known_licenses()
    other = {usual: other for other, usual in license_scan.SPELLINGS.items()}
    texts = [text for _, text in known] + [re.sub("license|acknowledgment|authorization|organization|favor", lambda m: other[m[0]], text) for _, text in known]
    found = license_scan.find_licenses(frame(spark, texts)).where("line = 0").select("doc_id").distinct().count()
    assert found == len(texts)


def test_full_texts_of_long_licences(spark):
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licenses")
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    texts = [open(os.path.join(folder, f"{n}.txt"), encoding="utf-8").read() for n in names]
    texts.append(texts[0].split("APPENDIX")[0])
    texts.append(texts[2].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"))
    found = license_scan.find_licenses(frame(spark, texts)).where("line = 0").collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate([*names, "Apache-2.0", "GPL-2.0-only"]))


def test_other_numbers_count_without_a_cue_word(spark):
    # Invented data.
    texts = {
        "Phone numbers:\n(415) 555-2671\n(212) 555-0148\n646-555-0199\n": 3, "Staff\nAnn 123-45-6789\nBob 234-56-7891\n": 2,
        "DE89 3704 0044 0532 0130 00 and GB82 WEST 1234 5698 7654 32": 2, "order 123-45-6789": 0, "part 415-555-2671": 0,
        "section 000-12-3456": 0, "see 123-456-7890 there": 0, "serial AB12 CDEF GHIJ KLMN": 0, "isbn 978-555-2671": 0,
    }
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = pii.find_personal_data(frame(spark, list(texts)), pii.train_classifier(documents))
    assert {r.text: len(r.pii) for r in found.collect()} == texts


def test_doubtful_spans_of_texts_that_set_no_threshold(spark):
    # Invented people; numbers kept for fiction and advertisements, and examples of account formats.
    personal = [
        "You can ring (213) 555-0161 after six", "fax 404-555-0138", "\n515.555.0109\n", "new number: 602-555-0153", "Tim, (702) 555-0127",
        "her tax number is 987-65-4325", "987-65-4326 (Kim)", "SSN 987-65-4327", "\n987-65-4328", "id 987-65-4329 on file",
        "GB29 NWBK 6016 1331 9268 19", "account DE89370400440532013000", "konto AT61 1904 3002 3457 3201", "CH93 0076 2011 6238 5295 7 is mine",
        "Yesterday Michael Probe called", "regards\nSarah Placeholder", "Frau Petra Vorlage", "escribe a Juan Modelo hoy", "avec Mme et M. puis Hélène Modèle",
        "patient Dr. Nobody",
    ]
    other = [
        "invoice 213-555-0161", "between 104-555-0138 and", "page 515.555.0109", "size 602-055-0153", "sku 702-555-0127",
        "order 987-65-4325", "item 000-65-4326", "model 987-65-4327", "row 912-34-5678", "part 123-45-0000",
        "GB28 NWBK 6016 1331 9268 19 XX00", "serial XX89370400440532013000", "build QZ61 1904 3002 3457 3201", "code AB12 CDEF GHIJ KLMN",
        "on Thomas Road", "near George Square", "the Louis Prize", "in William Street", "table Dr. School", "Peter and the others",
    ]
    texts = personal + other
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = pii.find_personal_data(frame(spark, texts), pii.train_classifier(documents)).where(F.size("pii") > 0)
    found = {r.text for r in found.select("text").collect()}
    missed, wrong = set(personal) - found, found & set(other)
    assert len(missed) <= 2 and len(wrong) <= 2, (missed, wrong)
