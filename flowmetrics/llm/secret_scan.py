"""Secrets in texts: known formats, and random strings told from names by their letters.

Assigned passwords and tokens, access keys and long hexadecimal numbers are found
by their format. Markov models of how characters follow one another find further
secrets: one of ordinary identifiers, trained on tokens that are words and numbers
joined together, and one of random keys for each set of characters that keys are
written in. A long token is reported when it is much likelier as a random key of
some set. How much is set by keys and names that the models have not seen.
"""

from __future__ import annotations

import math
import random
import string
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.spans import all_located, found, with_reach
from flowmetrics.llm.storage import saved

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"(?:(?<![0-9a-f])|\G)[0-9a-f]++"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX}
# Long runs of the characters that keys consist of.
TOKEN = r"(?:(?<![A-Za-z0-9+/_=-])|\G)[A-Za-z0-9+/_=-]{16,}+"

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
LETTERS_OF_KEYS = {
    "hex": string.digits + "abcdef",
    "upper-case hex": string.digits + "ABCDEF",
    "lower case": string.ascii_lowercase + string.digits,
    "upper case": string.ascii_uppercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}
KEYS = 2000  # generated for each set of characters, half of them to learn from
# Parts that names rarely have: single letters, and letters between digits.
UNUSUAL = r"(?<![a-z])[a-z](?![a-z])|(?<![A-Z])[A-Z]{1,2}(?![A-Za-z])|[0-9][A-Za-z]++[0-9]"
# Names with numbers and separators, for texts that hold few; every third is kept for setting the limit.
NAMES = """
customer_order_2023_v3 report-2024-01-15-final getElementsByTagName2 /usr/local/lib/python3/site-packages
report_2021-11-30_final HTTP_STATUS_CODE_404 images/2018/03/photo_0042 MAX_LINE_LENGTH_120 /usr/lib/python3/dist-packages
HTTP_ERROR_500_INTERNAL page=12/size=50/sort=name wp-content/uploads/2019/07/image001 ISO_8601_DATE_FORMAT
2023-06-17T08-45-00 MAX_BUFFER_SIZE_1024 application/x-www-form-urlencoded base64_encoded_string utf8mb4_general_ci_index
utf16_little_endian test_case_17_expected_output version=1/page=22/size=100 user_profile_image_64x64
backup-2020-02-29-full AbstractSingletonProxyFactoryBean release-notes-version-10 /home/user/projects/2022/archive
2024-01-15T10-30-00 DEFAULT_TIMEOUT_SECONDS_30 x86_64-linux-gnu ISO_8859_1_ENCODING AbstractHttpConnectionManager
StringBuilderFactoryTest customer_order_2024_v2 README_FIRST_BEFORE_INSTALL content-security-policy sha256sum_of_file_part3
include/linux/netfilter_ipv4 windows-1252-encoding background-color-primary-500
""".split()


def _value(assignment: Column) -> Column:
    return F.regexp_extract(assignment, r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?(.*)$""", 1)


def _steps(value: Column) -> Column:
    """Each pair of neighbouring characters as one number below ``len(ALPHABET) ** 2``."""
    place = F.transform(F.regexp_extract_all(value, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.transform(F.array(place), lambda p: F.transform(p, lambda after, i: F.get(p, i - 1) * len(ALPHABET) + after))[0]
    return F.slice(pairs, 2, F.length(value))


def _spelled(value: str) -> list[int]:
    """The same as ``_steps`` for one string."""
    place = [ALPHABET.index(c) for c in value]
    return [a * len(ALPHABET) + b for a, b in zip(place, place[1:], strict=False)]


def _shares(counts: list[float]) -> list[float]:
    """How often each step follows its first character; unseen steps keep a small share however much is counted."""
    size = len(ALPHABET)
    totals = [sum(counts[i * size : (i + 1) * size]) + 0.5 * size for i in range(size)]
    return [0.95 * (count + 0.5) / totals[i // size] + 0.05 / size for i, count in enumerate(counts)]


def _counts(values: list[str]) -> list[float]:
    counts = [0.0] * len(ALPHABET) ** 2
    for value in values:
        for step in _spelled(value):
            counts[step] += 1
    return counts


def _keys() -> list[list[str]]:
    """Random keys of 16 to 48 characters for each of ``LETTERS_OF_KEYS``, the same in every run."""
    rng = random.Random(0)
    return [["".join(rng.choices(letters, k=rng.randint(16, 48))) for _ in range(KEYS)] for letters in LETTERS_OF_KEYS.values()]


def _score(token: Column, tables: list[Column]) -> Column:
    """The mean log-likelihood ratio of a token's steps, by the model of random keys that fits it best."""

    def total(steps: Column, table: Column) -> Column:
        return F.aggregate(steps, F.lit(0.0), lambda sum_, step: sum_ + F.get(table, step))

    return F.transform(F.array(_steps(token)), lambda steps: F.greatest(*[total(steps, t) for t in tables]) / F.size(steps))[0]


def _limit(keys: list[list[float]], names: list[list[float]]) -> float:
    """The score from which on a token counts as random.

    It loses least: the share of keys below it in the group where that is largest,
    and the share of names not below it, likewise. Of equal ones the middle is taken.
    """
    keys, names = [sorted(g) for g in keys], [sorted(g) for g in names if g]
    tried = [i / 100 for i in range(-300, 301)]
    lost = [max(bisect_left(g, x) / len(g) for g in keys) + max(1 - bisect_left(g, x) / len(g) for g in names) for x in tried]
    least = [x for x, loss in zip(tried, lost, strict=True) if loss == min(lost)]
    return least[len(least) // 2]


def _models(ordinary: DataFrame) -> tuple[list[Column], float]:
    """For each set of characters and step, how much likelier the step is in random keys, as a logarithm; and the limit.

    Args:
        ordinary: ``value``, tokens that are names. They count in upper case as
            well. A fifth of them is kept for setting the limit.
    """
    ordinary = ordinary.distinct().select(F.explode(F.array("value", F.upper("value"))).alias("value"), (F.xxhash64("value") % 5 == 0).alias("kept"))
    learned, kept = [n for i, n in enumerate(NAMES) if i % 3], NAMES[::3]
    counts = _counts(learned + [n.upper() for n in learned])
    steps = ordinary.where("not kept").select(F.explode(_steps(F.col("value"))).alias("step"))
    for row in steps.groupBy("step").count().collect():  # at most one row for each step
        counts[row["step"]] += row["count"]
    names = _shares(counts)
    keys = _keys()
    ratios = [[math.log(a / b) for a, b in zip(_shares(_counts(group[::2])), names, strict=True)] for group in keys]
    tables = [F.split(F.lit(",".join(f"{r:.3f}" for r in model)), ",").cast("array<double>") for model in ratios]

    def score(value: str) -> float:
        steps = _spelled(value)
        return max(sum(model[s] for s in steps) for model in ratios) / len(steps)

    # Scores of two decimals between -300 and 300 hundredths, so the driver gets few rows.
    rounded = F.round(F.greatest(F.lit(-3.0), F.least(F.lit(3.0), _score(F.col("value"), tables))), 2)
    spread = ordinary.where("kept").groupBy(rounded.alias("score")).count().collect()
    total = sum(row["count"] for row in spread)
    found_names = [row["score"] for row in spread for _ in range(math.ceil(10000 * row["count"] / total))]
    return tables, _limit([[score(k) for k in group[1::2]] for group in keys], [found_names, [score(n) for n in kept]])


def secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Args:
        docs: documents with a unique ``key`` and ``text``; other columns are ignored.

    Returns ``key`` and, for each kind, an array of ``start``, ``end`` and
    ``text`` in order: ``assign``, ``access``, ``hex``; and ``random``, the long
    tokens that only the character models find. Null and empty texts have none.
    """
    content = F.coalesce(docs[text], F.lit(""))
    searches = [found(content, p) for p in (*KINDS.values(), TOKEN)]
    matches = docs.select(docs[key].alias("key"), F.array(*searches).alias("found"))
    places = matches.select("key", all_located([F.col("found")[i] for i in range(len(searches))]).alias("p"))
    spans = places.select(
        "key",
        F.filter(F.col("p")[0], lambda s: F.length(_value(s["text"])) >= 6).alias("assign"),
        F.filter(F.col("p")[1], lambda s: F.length(s["text"]) >= 20).alias("access"),
        F.filter(F.col("p")[2], lambda s: F.length(s["text"]) >= 24).alias("hex"),
        F.col("p")[3].alias("tokens"),
    )
    # Tokens that no known span touches: none that starts before their end reaches beyond their start.
    spans = with_reach(spans, F.concat(*KINDS), F.col("tokens")["end"])
    free = F.zip_with("tokens", "reach", lambda t, reach: F.when(reach <= t["start"], t))
    spans = saved(spans.withColumn("tokens", F.array_compact(free)).drop("reach"), "secret-spans")

    plain = F.filter(F.transform("tokens", lambda s: s["text"]), lambda t: ~t.rlike(UNUSUAL))
    tables, limit = _models(spans.select(F.explode(plain).alias("value")))
    random_ones = F.filter("tokens", lambda t: t["text"].rlike("[A-Za-z]") & (_score(t["text"], tables) >= limit))
    return spans.select(F.col("key").alias(key), *KINDS, random_ones.alias("random"))
