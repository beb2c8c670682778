"""Similar documents, toxicity, personal data, secrets and addresses on small built tables."""

from __future__ import annotations

import random
import re

import pytest

from flowmetrics.llm import personal, secret_scan, similarity, toxicity, urls
from flowmetrics.llm.components import connected_components


def test_components(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 420)] + [(7, 7), (None, 3)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {x: root(x) for x in parent}
    assert len(got) == len(parent)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SETS", 20)  # large groups are then compared in blocks
    rng = random.Random(2)
    texts, passage = [None, "", " \n", "One two", "one TWO", "a b c d e"], " ".join(f"p{i}" for i in range(40))
    for size in (8, 60, 300, 900):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(30):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.03, 0.06]) else "x" for w in base]
            texts += [" ".join(copy), passage + " " + " ".join(f"v{rng.randrange(9999)}" for _ in range(size))]
    docs = list(enumerate(texts, 10))
    sets, parent = {i: _shingles(t) for i, t in docs}, {i: i for i, _ in docs}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, _ in docs:
        for j, _ in docs:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, size int").repartition(5)
    got = similarity.similar_documents(frame).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), root(i)) for i, _ in docs]
    assert similarity.similar_documents(frame.limit(0)).count() == 0


def test_toxicity_learns_insults(spark):
    rng = random.Random(3)
    # Made-up words; "grubber" and "snarkle" are the insults of this test.
    words = ["".join(rng.choices("aeiounrst", k=rng.randrange(2, 9))) for _ in range(400)]
    rows = []
    for i in range(1200):
        text = rng.choices(words, k=rng.randrange(5, 200))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["Grubber", "snarkle"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    test = spark.createDataFrame([*[r[:2] for r in rows if r[0] % 5 == 0], (5000, None), (5001, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(test, model).collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 5 == 0]
    assert sum(right) / len(right) > 0.97
    assert scores[5000] == scores[5001] < 0.5
    kept = {r.doc_id for r in toxicity.without_toxic(test, model).collect()}
    assert kept == {i for i, s in scores.items() if s < 0.5}


# Made-up personal data.
PRIVATE = [
    (1, None), (2, ""), (3, "\U0001f642 write bo.b@mail.example.com, or 10.0.0.255 not 10.0.0.256"),
    (4, "call +1 (555) 010-9999 now"), (5, "card 4111 1111 1111 1111 and 4111111111111112"), (6, "1 " * 4000), (7, "a@b.cd_x@y.org"),
]


def test_personal_data_by_format(spark):
    docs = spark.createDataFrame([(i, t, "k") for i, t in PRIVATE], "doc_id long, text string, key string")
    got = {r.doc_id: r for r in personal.personal_data(docs).collect()}
    found = {(i, kind): [(s.start, s.end) for s in got[i][kind]] for i, _ in PRIVATE for kind in personal.KINDS if got[i][kind]}
    assert found == {
        (3, "email"): [(8, 29)], (3, "ip"): [(34, 44)], (4, "phone"): [(5, 22)], (5, "card"): [(5, 24)], (7, "email"): [(0, 6), (6, 14)],
    }
    hidden = {r.doc_id: r.text for r in personal.redacted(docs).collect()}
    assert hidden[1] is None and hidden[4] == "call <PHONE> now" and hidden[6] == "1 " * 4000


def test_trusted_patterns_find_more_numbers(spark):
    rows = [(i, f"acct {4000000000000000 + i * 10} end") for i in range(3000)]  # about a tenth pass the checksum
    known = [r for r in rows if personal_checksum(r[1].split()[1])]
    odd = (9999, "acct 1234567890123456 end")
    got = {r.doc_id: r.other for r in personal.personal_data(spark.createDataFrame([*known, odd], "doc_id long, text string")).collect()}
    assert [(s.start, s.end) for s in got[9999]] == [(5, 21)]


@pytest.mark.parametrize("cards", [60, 1500])
def test_years_stay_clean_beside_cards_in_groups(spark, cards):
    rng = random.Random(6)
    rows = [(i, f"in {1900 + i} it rained") for i in range(131)]
    while len(rows) < 131 + cards:  # made-up card numbers
        number = str(rng.randrange(4 * 10**15, 5 * 10**15))
        if personal_checksum(number):
            rows.append((len(rows), "card " + " ".join(number[i : i + 4] for i in range(0, 16, 4)) + " end"))
    got = personal.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not [r for r in got if r.other]
    assert sum(len(r.card) for r in got) == cards


def test_only_the_found_places_are_hidden(spark, monkeypatch):
    # Made-up numbers; the first is part of the two others.
    text = "\U0001f642 1234 and 512345 and 12345678 " + "x " * 300 + "1234"
    found = [(1, [], [(2, 6), (22, 30)]), (2, [(0, 8)], [(4, 12), (630, 635)]), (3, [], [])]
    spans = "array<struct<start:int,end:int,text:string>>"
    rows = [(i, [], [], [(*s, "") for s in card], [], [(*s, text[slice(*s)]) for s in other]) for i, card, other in found]
    frame = spark.createDataFrame(rows, f"doc_id long, email {spans}, ip {spans}, card {spans}, phone {spans}, other {spans}")
    monkeypatch.setattr(personal, "personal_data", lambda *_: frame)
    got = {r.doc_id: r.text for r in personal.redacted(spark.createDataFrame([(i, text) for i in (1, 2, 3)], "doc_id long, text string")).collect()}
    assert got == {1: text[:2] + "<ID>" + text[6:22] + "<ID>" + text[30:], 2: "<CARD>" + text[12:630] + "<ID>" + text[635:], 3: text}


def personal_checksum(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_secrets(spark):
    rng = random.Random(4)
    # Made-up keys and names.
    keys = ["".join(rng.choices("abcdefghjkmnpqrstuvwxyzABCDEFGH0123456789", k=32)) for _ in range(300)]
    names = ["_".join(rng.choices(["customer", "order", "total", "report", "daily", "version"], k=4)) for _ in range(300)]
    rows = [(i, f'api_key = "{k}" and {n}') for i, (k, n) in enumerate(zip(keys, names, strict=True))]
    rows += [(900, f"see {keys[0][::-1]} here"), (901, f"see {names[0]} here"), (902, None), (903, "token: abc"), (904, "AKIA" + "A" * 16 + " " + "ab" * 12)]
    got = {r.doc_id: r for r in secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([(s.start, s.end) for s in got[i].assign] == [(0, 43)] for i in range(300))
    assert [(s.start, s.end) for s in got[900].random] == [(4, 36)]
    assert not got[901].random and not got[902].assign and not got[903].assign
    assert [(s.start, s.end) for s in got[904].access] == [(0, 20)] and [(s.start, s.end) for s in got[904].hex] == [(21, 45)]


@pytest.mark.parametrize("learned", [0, 3000])
def test_random_keys_are_found_in_every_alphabet(spark, learned):
    rng = random.Random(5)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [lower + upper + digits, lower + upper + digits + "+/", upper + digits, lower + digits, digits + "ABCDEF"]
    # Made-up keys and names; the texts also hold many hexadecimal tokens and ordinary words.
    keys = [(i * 1000 + j, "".join(rng.choices(a, k=rng.randint(24, 40)))) for i, a in enumerate(alphabets) for j in range(200)]
    words = ["customer", "order", "total", "report", "daily", "version", "Account", "index", "2024", "17"]
    names = [(9000 + i, "_".join(rng.choices(words, k=5)) + "_name") for i in range(300)]
    other = [(10000 + i, f"token = {rng.getrandbits(160):040x} {''.join(rng.choices(words[:6], k=4))}") for i in range(learned)]
    rows = [(i, f"see {t} here") for i, t in keys + names] + other
    got = {r.doc_id: r.random for r in secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(len(alphabets)):
        assert sum([s.text for s in got[n]] == [k] for n, k in keys if n // 1000 == i) >= 190
    assert sum(len(got[n]) for n, _ in names) <= 3


RULES = [urls.Rule("bad.test", "/", allow=False), urls.Rule("good.bad.test", "/ok/", allow=True)]


@pytest.mark.parametrize("given", [True, False])
def test_block_decisions_reach_aliases(spark, given):
    link = '<link rel="canonical" href="https://bad.test/page">'
    pages = [
        (1, "http://Bad.test/page", None), (2, "https://copy.test/a?utm_source=x", "" if given else link), (3, "https://m.copy.test/a/#top", None),
        (4, "https://good.bad.test/ok/x", None), (5, "https://other.test/", None), (6, None, None), (7, "bad.test/x", None),
    ]
    redirects = spark.createDataFrame([("https://copy.test/a", "https://bad.test/page")], "from_url string, to_url string") if given else None
    got = urls.url_verdicts(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES, redirects).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: ("bad.test/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("good.bad.test/ok/", "allow"),
        5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
    }


def test_relative_links_stay_on_their_site(spark):
    def link(target):
        return f'<link rel="canonical" href="{target}">'

    pages = [
        (1, "https://bad.test/a/x", link("index.html")), (2, "https://one.test/a/x", link("index.html")), (3, "https://two.test/", link("?p=2")),
        (4, "https://three.test/b", link("#top")), (5, "https://four.test/b", link("mailto:me")), (6, "https://five.test/c", link("//bad.test/q")),
    ]
    got = urls.url_verdicts(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {1, 6}
    cases = {
        "d.html": "http://h.test/a/b/d.html", "../d?x=../y": "http://h.test/a/d?x=../y", "./": "http://h.test/a/b/", "../../../d": "http://h.test/d",
        "?p=2": "http://h.test/a/b/c?p=2", "#top": "http://h.test/a/b/c?q=1#top", "/d": "http://h.test/d", "//i.test/d": "http://i.test/d", "https://i.test": "https://i.test",
    }
    targets = spark.createDataFrame([(t, "http://h.test/a/b/c?q=1#z") for t in cases], "target string, page string")
    assert {r.target: r.full for r in targets.select("target", urls.resolved(targets.target, targets.page).alias("full")).collect()} == cases
