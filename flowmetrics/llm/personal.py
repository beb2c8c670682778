"""Personal data in texts: known formats, and identifiers found by the company they keep.

Mail addresses, IP addresses, card and phone numbers are found by their format.
They are the seeds of a bootstrap: the words in front of them and the shapes of
their tokens make patterns. A pattern is worth the share of its occurrences that
are known. Trusted patterns make further occurrences known, which count for other
patterns where the same long value occurs. Tokens that a trusted pattern brings up
are reported too, such as a card number that runs on from a phone number and so
has no known format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.spans import all_located, found, replaced, with_reach
from flowmetrics.llm.storage import saved

# Each search begins where a run of its first characters begins or where the last
# match ended, and runs are not given back, so long runs are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
# Tokens with a digit may be identifiers.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

ROUNDS = 3
TRUSTED = 0.9
SUPPORT = 5  # different known values that a pattern needs
TELLING = 9  # characters from which on two equal values are hardly equal by chance


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _byte(part: Column) -> Column:
    number = F.ltrim(part, F.lit("0"))
    return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))


def _checks(kind: str) -> Callable[[Column], Column]:
    """Whether a match of a known format is one by its numbers."""
    return {
        "email": lambda match: F.lit(True),
        "ip": lambda match: F.forall(F.split(match, r"\."), _byte),
        "card": lambda match: F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match)),
        "phone": lambda match: F.length(_digits(match)).between(9, 15),
    }[kind]


def _known(kind: str, spans: Column) -> Column:
    valid = _checks(kind)
    return F.filter(spans, lambda s: valid(s["text"])).alias(kind)


def _last_word(gap: Column) -> Column:
    return F.lower(F.right(F.substring_index(F.rtrim(gap), " ", -1), F.lit(32)))


def _gap(gap: Column, place: Column) -> Column:
    """How long the text before a token is, its last word, and whether only space parts the token from the one before."""
    return F.struct(F.length(gap).alias("length"), F.struct(_last_word(gap).alias("word"), ((place > 0) & ~gap.rlike(r"\S")).alias("behind")).alias("context"))


def _shape(value: Column) -> Column:
    return F.left(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), r"\p{L}+", "a"), F.lit(64))


def _trusted(tokens: DataFrame) -> DataFrame:
    """Patterns worth trusting, from tokens with their patterns and whether they are known."""
    # A group of digits in a longer number says nothing about such numbers elsewhere, only about those behind a number.
    shown = F.when(F.col("group"), F.filter("patterns", lambda p: p["behind"])).otherwise(F.col("patterns"))
    edges = saved(
        tokens.select(F.explode(shown).alias("p"), F.xxhash64("text").alias("value"), (F.length("text") >= TELLING).alias("telling"), F.col("known").cast("int").alias("known"))
        .groupBy(F.col("p.name").alias("pattern"), F.col("p.anywhere").alias("anywhere"), "value", "telling")
        .agg(F.count("*").alias("times"), F.sum("known").alias("known")),
        "pattern-values",
    )
    believed = edges.withColumn("believed", F.col("known"))
    for _ in range(ROUNDS):
        spread = believed.where("telling and not anywhere")
        values = spread.groupBy("value").agg(F.sum("times").alias("all_times"), F.sum("believed").alias("all_believed"))
        # A value counts by its occurrences in other patterns.
        elsewhere = (F.col("all_believed") - F.col("believed")) / F.nullif(F.col("all_times") - F.col("times"), F.lit(0))
        trust = F.when(F.col("telling") & ~F.col("anywhere"), elsewhere)
        scored = believed.join(values, "value", "left").withColumn("trust", F.coalesce(trust, F.lit(0.0)))
        worth = F.sum(F.col("known") + (F.col("times") - F.col("known")) * F.col("trust")) / F.sum("times")
        patterns = scored.groupBy("pattern").agg(worth.alias("worth"), F.count_if(F.col("known") > 0).alias("support"))
        trusted = saved(patterns.where((F.col("support") >= SUPPORT) & (F.col("worth") >= TRUSTED)).select("pattern"), "patterns")
        found_ones = edges.join(trusted.withColumn("trusted", F.lit(True)), "pattern", "left")
        believed = found_ones.withColumn("believed", F.when(F.col("trusted"), F.col("times")).otherwise(F.col("known"))).drop("trusted")
    return trusted


def _trimmed(token: Column, context: Column) -> Column:
    """A token without the punctuation at its end."""
    text = F.regexp_replace(token["text"], r"[^\p{L}0-9)]++$", "")
    return F.struct(token["start"].alias("start"), (token["start"] + F.length(text)).alias("end"), text.alias("text"), context.alias("context"))


def _judged(token: Column, from_before: Column, from_within: Column) -> Column:
    """A token with whether it is ``known``, as a known span touches it, and ``part`` of a span that goes beyond it.

    The numbers say how far known spans reach that start before the token and before its end.
    """
    beyond = (from_before > token["start"]) | (from_within > token["end"])
    return F.struct(token.alias("token"), (from_within > token["start"]).alias("known"), beyond.alias("part"))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Args:
        docs: documents with a unique ``key`` and ``text``; other columns are ignored.

    Returns ``key`` and, for each known format, an array of ``start``, ``end``
    and ``text`` in order: ``email``, ``ip``, ``card``, ``phone``; and ``other``,
    the tokens found by trusted patterns only. Null and empty texts have none.
    """
    content = F.coalesce(docs[text], F.lit(""))
    # Texts without a sign that a format needs are not searched for it.
    needed = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    searched = {k: F.when(content.contains(sign), content).otherwise("") for k, sign in needed.items()}
    tokens = F.struct(
        F.regexp_extract_all(content, F.lit(TOKEN), F.lit(0)).alias("texts"),
        F.transform(F.split(content, TOKEN, -1), _gap).alias("gaps"),
    )
    matches = docs.select(docs[key].alias("key"), *[found(searched[k], p).alias(k) for k, p in KINDS.items()], tokens.alias("token"))
    token = F.struct(F.col("token.texts").alias("texts"), F.col("token.gaps.length").alias("gaps"))
    places = matches.select("key", all_located([*map(F.col, KINDS), token]).alias("places"), F.col("token.gaps.context").alias("contexts"))
    spans = places.select("key", *[_known(k, F.col("places")[i]) for i, k in enumerate(KINDS)], F.col("places")[len(KINDS)].alias("tokens"), "contexts")
    spans = saved(spans, "personal-spans")

    trimmed = F.filter(F.zip_with("tokens", "contexts", _trimmed), lambda t: t["text"].isNotNull())
    tokens = spans.where(F.size("tokens") > 0).withColumn("tokens", trimmed)
    tokens = with_reach(tokens, F.concat(*KINDS), F.flatten(F.transform("tokens", lambda t: F.array(t["start"], t["end"]))))
    judged = F.transform("tokens", lambda t, i: _judged(t, F.get("reach", 2 * i), F.get("reach", 2 * i + 1)))
    tokens = tokens.select("key", F.explode(judged).alias("t")).select("key", "t.token.*", "t.known", "t.part")
    tokens = tokens.withColumn("group", F.col("part") & F.col("text").rlike(r"^[^\p{L}0-9+(]*+[0-9]++$")).drop("part")
    shape, behind = _shape(F.col("text")), F.col("context.behind")
    before = F.concat(F.when(behind, F.lit("9")).otherwise(_shape(F.col("context.word"))), F.when(behind, F.lit("  ")).otherwise(F.lit(" ")), shape)
    patterns = [(before, behind, False), (shape, F.lit(False), True)]
    tokens = saved(tokens.withColumn("patterns", F.array(*[F.struct(n.alias("name"), b.alias("behind"), F.lit(a).alias("anywhere")) for n, b, a in patterns])), "tokens")

    trusted = _trusted(tokens)
    unseen = tokens.where("not known").select("key", "start", "end", "text", F.explode("patterns.name").alias("pattern"))
    other = unseen.join(trusted, "pattern").groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end", "text"))).alias("other"))
    every = spans.select("key", *KINDS).join(other, "key", "left")
    empty = F.array().cast("array<struct<start:int,end:int,text:string>>")
    return every.select(F.col("key").alias(key), *KINDS, F.coalesce("other", empty).alias("other"))


def redacted(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by the name of its kind, such as ``<EMAIL>``.

    All other columns and all rows are kept; null texts stay null.
    """
    spans = personal_data(docs, key, text)
    names = {**{kind: f"<{kind.upper()}>" for kind in KINDS}, "other": "<ID>"}
    marks = [F.transform(kind, _marked(name)) for kind, name in names.items()]
    spans = spans.select(F.col(key).alias("key"), F.array_sort(F.concat(*marks)).alias("marks")).where(F.size("marks") > 0)
    # The columns of ``docs`` stay apart in a struct, whatever their names.
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(spans, F.col(f"doc.{key}") == F.col("key"), "left")
    whole = F.col("doc")[text]
    hidden = F.when(F.col("marks").isNull(), whole).otherwise(replaced(whole, F.col("marks")))
    return joined.select(*[hidden.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])


def _marked(name: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(name).alias("mark"))
