"""Finding personal data by weak supervision, with built-in functions alone.

Emails, IP addresses, payment cards and international phone numbers have exact forms and always
count. Other forms (local phone numbers, tax and social security numbers, bank accounts, names of
people) may be something else. Three labelers vote on each candidate of either sort: a strict regular expression,
a gazetteer of known codes, and the words before it. Expectation-maximisation estimates how
reliable each labeler is from how they agree, and the resulting probabilities train a classifier
over the votes and the looks of a span. It decides which of the other candidates count.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import between, blocks_of, bound, counted, listed, runs_of, running
from tessera.sources.tables import read_table

# Exact forms, in the order in which spans that start together are listed. A run of characters is
# taken whole and tried at its start only, so that no text takes more than linear time.
LOCAL = "A-Za-z0-9._%+-"
BASE_FORMS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame"
# Common given names of English, German, Spanish and French speakers.
GIVEN_NAMES = (
    "Alice|Amy|Andrew|Ann|Anna|Anthony|Barbara|Brian|Carol|Charles|Daniel|David|Deborah|Donald|Dorothy|Edward|Elizabeth|"
    "Emily|Emma|George|Helen|James|Jane|Jason|Jennifer|Jessica|John|Joseph|Karen|Kenneth|Kevin|Laura|Linda|Margaret|Maria|"
    "Mary|Matthew|Michael|Nancy|Patricia|Paul|Peter|Rebecca|Richard|Robert|Ronald|Sandra|Sarah|Steven|Susan|Thomas|William|"
    "Andreas|Birgit|Claudia|Dieter|Franziska|Friedrich|Hans|Heike|Heinrich|Ingrid|Jürgen|Karl|Katharina|Klaus|Matthias|"
    "Monika|Petra|Sabine|Stefan|Ursula|Uwe|Wolfgang|Alejandro|Ana|Antonio|Carlos|Carmen|Diego|Fernando|Francisco|Isabel|"
    "Javier|José|Juan|Lucía|Luis|Manuel|Miguel|Pablo|Pedro|Pilar|Rafael|Rosa|Sofía|Antoine|Camille|Catherine|Céline|Chloé|"
    "François|Françoise|Hélène|Isabelle|Jacques|Jean|Julien|Louis|Luc|Mathieu|Nathalie|Nicolas|Philippe|Pierre|Sylvie|Thierry"
)
OTHER_FORMS = {
    "local_phone": r"(?<![\w+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    "name": rf"(?=[A-Z])(?<![\p{{L}}\p{{N}}])(?:(?:{TITLES})\.?\x20(?:\p{{Lu}}(?:\p{{Ll}}+|\.)\x20)?|(?:{GIVEN_NAMES})\x20(?:\p{{Lu}}\.\x20)?)"
            r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?![\p{L}\p{N}])",
}
FORMS = BASE_FORMS | OTHER_FORMS
KINDS = list(FORMS)

# What the strict form of each kind looks like.
STRICT = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.)++[A-Za-z]{2,24}$",
    "ip": r"^(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}$",
    "card": r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}$|^[0-9]{4}([\x20-])[0-9]{6}\2[0-9]{5}$",
    "phone": r"^\+[1-9][0-9]{0,2}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[\x20.-]?[0-9]{2,4}){1,4}$",
    "local_phone": r"^\([2-9][0-9]{2}\)\x20?[2-9][0-9]{2}-[0-9]{4}$|^[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1[0-9]{4}$",
    # Social security numbers, and the tax numbers that start with 9.
    "ssn": r"^(?:(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}|9[0-9]{2}-(?:5[0-9]|6[0-5]|7[0-9]|8[0-8]|9[0-24-9]))-(?!0000)[0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,4})?)$",
    # A surname is none of the words that make a name one of a place, a building or a firm.
    "name": r"^(?!.*\x20(?:Street|Road|Avenue|Square|Park|Bridge|Hall|Hospital|Airport|Station|University|College|School|Museum|"
            r"Island|River|Bay|Prize|Award|Inc|Ltd|Corp|Company|Bank|Day|Straße|Platz|Brücke|Schule)$)",
}
# Codes that real data of a kind begins or ends with; kinds without a list get no vote.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|co|de|fr|es|it|nl|uk|us|eu|ch|at|be|pl|pt|se|no|dk|fi|tr|ru|jp|cn|in|br|mx|ca|au)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "iban": r"^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|HU|IE|IT|LU|NL|NO|PL|PT|RO|SE|TR)",
    "name": rf"(?:^|\x20)(?:{GIVEN_NAMES})\x20",
}
# Words before a span that speak for personal data, and words that speak against it.
CONTEXT_CHARS = 40
FOR_WORDS = r"(?i)\b(?:e-?mail|mail|phone|tel|mobile|cell|call|fax|contact|name|dear|regards|sincerely|signed|attn|patient|employee|born|ssn|social security|iban|account|card|visa|telefon|handy|konto|teléfono|correo|tarjeta|téléphone|courriel|carte|compte)\b"
AGAINST_WORDS = r"(?i)\b(?:version|isbn|issn|order|invoice|part|serial|model|page|figure|table|section|chapter|build|sku)\b"
LABELERS = ("form", "gazetteer", "context")
# A labeler's vote weighs as if it had been right on so many spans before.
VOTE_SPANS = 4

# Invented spans, each in its text, and whether they are personal data. No classifier learns from
# them; they set how likely a span must be to count. The phone numbers are kept for fiction, the tax
# numbers for advertisements, and the accounts are the examples of their countries' formats.
LABELLED = [
    ("Ann Example (303) 555-0142", True), ("Bob Example\n720-555-0117\n", True), ("reach me at 503.555.0163", True),
    ("mobile 206-555-0188", True), ("\n(617) 555-0125\n", True), ("my number, 312-555-0170, is new", True),
    ("Lee Example 987-65-4320", True), ("social security 987-65-4321", True), ("\n987-65-4322\n", True),
    ("filed under 987-65-4323 last year", True), ("ssn: 987-65-4324", True),
    ("pay to FR14 2004 1010 0505 0001 3M02 606", True), ("IBAN NL91ABNA0417164300", True), ("\nES91 2100 0418 4502 0005 1332", True),
    ("transfer it to BE68 5390 0754 7034 today", True),
    ("Dear Mrs. Linda Sample,", True), ("signed, Peter Muster", True), ("we met Carmen Ejemplo there", True),
    ("\nJean Exemple\n", True), ("Herr Klaus Beispiel wohnt hier", True),
    ("order 303-555-0142", False), ("model 720-555-0117", False), ("range 103-155-0163", False), ("sum 020 155 0163", False),
    ("part 206-555-0188", False), ("from 117-020-4411 up", False),
    ("invoice 987-65-4320", False), ("serial 987-65-4321", False), ("code 000-54-9876", False), ("code 950-00-1234", False),
    ("lot 666-12-3456 sold", False),
    ("key ZX14 2004 1010 0505 0001", False), ("part FR14 2004 1010 0505 0001", False), ("build QQ91ABNA0417164300", False),
    ("along Charles Street to", False), ("the Robert Company", False), ("at John Park in", False), ("section James Hall", False),
    ("over Victoria and Dr. Bridge", False),
]


def value_is_valid(kind: str, value: Column) -> Column:
    """The checks that a match of an exact form must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        # Luhn: from the right, every second digit counts double, less nine if above nine.
        places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
        return F.when(F.length(digits).between(14, 19), F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def checks_out(iban: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97: its first four characters move to the
    end, and letters count from 10 for A."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97) == 1


def matches(text: Column, kind: str) -> Column:
    """Leftmost matches of a form that don't overlap, as spans with their values.

    Each piece of the text runs from the end of the last match to the end of the next, so the
    lengths of the pieces add up to the positions.
    """
    pattern = rf"(?s)\G.*?({FORMS[kind]})"
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("piece"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))

    def span(start: Column, piece: Column) -> Column:
        end = start + F.length(piece["piece"])
        found = F.struct((end - F.length(piece["value"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                         F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.when(value_is_valid(kind, piece["value"]), F.array(found)).otherwise(none)

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    needs = {"email": "@", "phone": "+"}.get(kind)
    # Most texts lack the character that a form needs.
    likely = text.contains(needs) if needs else text.rlike(OTHER_FORMS["name"] if kind == "name" else "[0-9]")
    return F.when(likely, running(pieces, lambda end, p: end + F.length(p["piece"]), span, none)).otherwise(none)


def candidates(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``found`` (spans of exact form) and ``doubtful`` (the others, less those that overlap)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = df.withColumn("found", F.array_sort(F.concat(*[matches(text, k) for k in BASE_FORMS])))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])

    def apart(found: Column, run: Column) -> Column:
        whole = F.struct(F.get(run, F.lit(0))["start"].alias("start"), F.get(run, F.size(run) - 1)["end"].alias("end"))
        return bound(F.struct(run.alias("run"), F.filter(found, lambda b: overlap(b, whole)).alias("near")), lambda x: F.filter(
            x["run"], lambda s: ~F.exists(x["near"], lambda b: overlap(b, s))))

    # Bound, since the optimizer may put what a column stands for in its place, and so into a loop.
    return df.withColumn("doubtful", bound(F.col("found"), lambda found: F.concat(*[
        F.flatten(F.transform(runs_of(matches(text, k)), lambda run: apart(found, run))) for k in OTHER_FORMS])))


def signs(blocks: Column, span: Column) -> dict[str, Column]:
    """The labelers' votes on a span of a text in blocks (1 for, 0 against, -1 none) and what the
    span looks like."""
    by_kind = lambda patterns: F.coalesce(*[
        F.when(span["kind"] == k, span["value"].rlike(p).cast("int")) for k, p in patterns.items()], F.lit(-1))
    strict = by_kind(STRICT)
    before = between(blocks, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
    return {
        "form": F.when((span["kind"] == "iban") & ~checks_out(span["value"]), 0).otherwise(strict), "gazetteer": by_kind(GAZETTEER),
        "context": F.when(before.rlike(FOR_WORDS), 1).when(before.rlike(AGAINST_WORDS), 0).otherwise(-1),
        "separators": F.least(F.length(F.regexp_replace(span["value"], r"[\p{L}\p{N}]", "")), F.lit(8)),
        "length": F.least(F.length(span["value"]), F.lit(40)),
        "left": F.regexp_replace(F.regexp_replace(F.right(before, F.lit(1)), r"[\p{L}\p{N}]", "a"), r"[^a\x20\n]", "."),
    }


def estimate_reliability(patterns: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Expectation-maximisation over counted vote patterns (kind, votes...): the probability that
    a span with each pattern is personal data."""
    share = {p: (sum(v == 1 for v in p[1:]) + 1) / (sum(v >= 0 for v in p[1:]) + 1.5) for p in patterns}
    for _ in range(rounds):
        totals: dict[tuple, float] = defaultdict(lambda: 1.0)
        for pattern, n in patterns.items():
            for truth, weight in ((1, share[pattern] * n), (0, (1 - share[pattern]) * n)):
                totals[pattern[0], truth] += weight
                for labeler, vote in enumerate(pattern[1:]):
                    if vote >= 0:
                        # Labelers are taken to be right more often than wrong, as if seen so before.
                        totals[labeler, truth, vote] += weight
        for pattern in patterns:
            odds = math.log(totals[pattern[0], 1] / totals[pattern[0], 0])
            for labeler, vote in enumerate(pattern[1:]):
                if vote >= 0:
                    chance = [(totals[labeler, t, vote] + 2 * (t == vote)) / (totals[labeler, t, 0] + totals[labeler, t, 1] + 2) for t in (0, 1)]
                    odds += math.log(chance[1] / chance[0])
            share[pattern] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return share


def signed_spans(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per candidate in column ``text``: its kind and signs, after the columns ``keep``."""
    spans = F.concat("found", "doubtful")
    signed_span = lambda blocks: lambda span: F.struct(
        span["kind"].alias("kind"), *[v.cast("string").alias(k) for k, v in signs(blocks, span).items()])
    return candidates(df, "text").select(*keep, F.explode(F.when(F.size(spans) > 0, bound(
        blocks_of(F.col("text")), lambda blocks: F.transform(spans, signed_span(blocks))))).alias("span")).select(*keep, "span.*")


def best_threshold(scores: list[tuple[float, bool]]) -> float:
    """The score that parts labelled spans with the fewest errors, in the widest gap that does."""
    ranked = sorted(scores)
    errors = lambda cut: sum((score > cut) != personal for score, personal in ranked)
    gaps = [(a, b) for (a, _), (b, _) in zip(ranked, ranked[1:]) if a < b]
    return min(((errors((a + b) / 2), a - b, (a + b) / 2) for a, b in gaps), default=(0, 0, 0.0))[2]


def train_classifier(df: DataFrame, text_col: str = "text") -> dict[tuple[str, str], float]:
    """Log-odds of each sign of a span, learned from all candidates in the texts, and shifted so that
    zero parts the labelled spans best: most candidates are of exact form and say little about how
    common personal data is among the others.

    The number of distinct signs is bounded, so only small tables of counts reach the driver.
    """
    signed = signed_spans(df.select(F.col(text_col).alias("text")), [])
    counts = [tuple(r) for r in signed.groupBy(*signed.columns).count().collect()]
    patterns: dict[tuple, int] = defaultdict(int)
    for kind, form, gazetteer, context, *_, n in counts:
        patterns[kind, int(form), int(gazetteer), int(context)] += n
    share = estimate_reliability(patterns)
    weights: dict[tuple[str, str], list[float]] = defaultdict(lambda: [0.0, 0.0])
    for name in LABELERS:
        weights[name, "0"][0] = weights[name, "1"][1] = VOTE_SPANS
    total = [1.0, 1.0]
    for row in counts:
        likely = share[row[0], int(row[1]), int(row[2]), int(row[3])] * row[-1]
        total = [total[0] + row[-1] - likely, total[1] + likely]
        for name, value in zip(signed.columns[1:], row[1:-1]):
            weights[name, value][1] += likely
            weights[name, value][0] += row[-1] - likely
    bias = math.log(total[1] / total[0])
    # Every sign starts from two spans that say nothing, so that a rare sign weighs little.
    no, yes = (2 * t / sum(total) for t in total)
    odds = {k: math.log((w[1] + yes) / (w[0] + no)) - bias for k, w in weights.items()}
    labelled = signed_spans(df.sparkSession.createDataFrame(LABELLED, "text string, personal boolean").coalesce(1), ["personal"])
    threshold = best_threshold([(sum(odds.get(sign, 0.0) for sign in zip(signed.columns[1:], values)), personal)
                                for personal, _, *values in labelled.collect()])
    return {("", ""): -threshold} | odds


def find_personal_data(df: DataFrame, weights: dict[tuple[str, str], float], text_col: str = "text") -> DataFrame:
    """Add ``pii``: spans (start, rank, kind, end, value) of personal data in order of start and
    kind, in characters, end exclusive. Spans of exact form always count; of the others, those to
    which the classifier gives odds above its threshold.

    Null texts count as empty. Rows are handled one by one, so repeated rows and keys and an empty
    table need no special care; an input column named ``pii`` is replaced.
    """
    table = F.create_map(*[F.lit(x) for (name, value), w in weights.items() for x in (f"{name}={value}", w)])

    def likely(blocks: Column, span: Column) -> Column:
        found = signs(blocks, span)
        score = F.lit(weights["", ""])
        for name, value in found.items():
            score = score + F.coalesce(F.element_at(table, F.concat(F.lit(f"{name}="), value.cast("string"))), F.lit(0.0))
        return score > 0

    columns = [c for c in df.columns if c != "pii"]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    found = candidates(packed, "text")
    others = F.when(F.size("doubtful") > 0, bound(blocks_of(F.col("text")), lambda blocks: F.filter(
        "doubtful", lambda span: likely(blocks, span)))).otherwise(F.col("doubtful"))
    return found.withColumn("pii", F.array_sort(F.concat("found", others))).select("row.*", "pii")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans merge."""
    none = F.array().cast("array<string>")

    def part(blocks: Column, end: Column, span: Column) -> Column:
        mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(span["start"] >= end, F.array(between(blocks, end, span["start"]), mark)).otherwise(none)

    parts = bound(blocks_of(text), lambda blocks: running(
        spans, lambda end, span: F.greatest(end, span["end"]), lambda end, span: part(blocks, end, span), none))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text)


def document_personal_data(spark, folder: str) -> DataFrame:
    """Per document: how many spans of each exact form it has, a digest of their places, and the
    places of all personal data."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    found = find_personal_data(docs, train_classifier(docs)).select("doc_id", "pii")
    exact = F.filter("pii", lambda s: s["kind"].isin(list(BASE_FORMS)))
    return found.select("doc_id", *[counted(F.col("pii"), k).alias(f"n_{k}") for k in BASE_FORMS],
                        F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))
