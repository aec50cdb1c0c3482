"""Personal data, languages, duplicates, benchmarks, fingerprints, scores and shards on small rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from talkframe.llm import backoff_lm, decontamination, fingerprints, language, near_duplicates, pii, sharding

SYLLABLES = {"en": "the and ing er on th st ly", "de": "und der ein sch ung keit ß ch", "fr": "les eau que oi é è ç ux"}


def prose(pick, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(pick.choice(parts) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: originals, copies, edits, repeats, and rows with nulls or without words."""
    pick, rows = random.Random(2), []
    for k in range(150):
        lang = pick.choice(list(SYLLABLES))
        rows.append((k, prose(pick, lang, pick.choice([1, 4, 5, 60, 200])), lang))
    for k in range(60):
        words = rows[k][1].split(" ")
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = "changed"
        rows.append((200 + k, " ".join(words), rows[k][2]))
    rows += [(300, None, "en"), (301, "", None), (302, " \t\n", "de"), (303, "12 !?", "en"), (None, "the end", None)]
    rows += [rows[5], rows[5], (304, rows[5][1].upper(), None)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string, lang string").repartition(4)


# Made-up personal data, none of it of real people.
PARTS = [*"ab@..-_%+ 12 ()", "1.2.3.4", "255", "4111 1111 1111 1111", "+41 79 ", "a@b.c", "é🙂", "378282246310005"]


def base_spans(text):
    """The four base kinds by plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(d[::-1])) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, p, holds in kinds for m in re.finditer(p, text) if holds(m)]


def test_personal_data_spans(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 16))) for _ in range(3000)]
    texts += ["a@b.cd " * 2000, "1 " * 50_000, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.find_personal_data(rows).collect():
        found = [(s.kind, s.start, s.end) for s in r.personal_data if s.kind in pii.BASE]
        assert found == base_spans(r.text or ""), (r.text or "")[:80]


def test_checksums_context_and_masking(spark):
    text = "Pay to GB82 WEST 1234 5698 7654 32, ssn 123-45-6789; order 123-45-6780 from the very far away city of the north. " * 2
    rows = spark.createDataFrame([(1, text), (2, None), (3, "clean")], "n int, text string")
    found = {r.n: r.text for r in pii.mask_personal_data(rows).collect()}
    assert found[1].startswith("Pay to <IBAN>, ssn <SSN>;")
    assert found[2] is None and found[3] == "clean"


def test_words_after_a_number_and_above_a_list_count(spark):
    # Made-up numbers, none of them of real people.
    numbers = [f"{100 + k % 800}-45-{1000 + k % 9000}" for k in range(3000)]
    listed = "SSN:\n" + "\n".join(f"{k}. {x}" for k, x in enumerate(numbers))
    texts = ["123-45-6789 is my SSN", listed, "Order 123-45-6789 has left.", f"{numbers[0]}, {'far ' * 20} ssn"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = {r.n: [r.text[s.start : s.end] for s in r.personal_data if s.kind == "ssn"] for r in pii.find_personal_data(rows).collect()}
    assert found == {0: ["123-45-6789"], 1: numbers, 2: [], 3: []}


def test_language_of_unseen_texts(documents, spark):
    model = language.train(documents.select("text", "lang"))
    pick = random.Random(9)
    rows = [(lang, prose(pick, lang, 30)) for lang in SYLLABLES for _ in range(30)]
    unseen = spark.createDataFrame(rows, "lang string, text string")
    found = unseen.select("lang", language.language(F.col("text"), model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.95 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)
    kept = {r.doc_id for r in language.with_known_language(documents).collect()}
    assert not kept & {300, 301, 302, 303} and {0, 1, 2} <= kept
    assert language.train(documents.select("text", F.lit(None).cast("string").alias("lang"))) is None


def test_every_language_is_learned_from_distinct_texts(spark, monkeypatch):
    pick, fitted = random.Random(3), []
    monkeypatch.setattr(language, "fit", lambda packed, labels: fitted.append(Counter(labels)))
    rows = [("copies", "the same text")] * 3000 + [("copies", prose(pick, "de", 20)) for _ in range(20)]
    rows += [("many", f"{prose(pick, 'en', 8)} {k}") for k in range(900)] + [(f"rare {k}", "ein text") for k in range(210)]
    language.train(spark.createDataFrame(rows, "lang string, text string"))
    assert fitted == [Counter({"copies": 21, "many": 8000 // 212} | {f"rare {k}": 1 for k in range(210)})]


def test_near_duplicates_match_all_pairs(documents, corpus):
    sets = {}
    for key, text, _ in corpus:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets if k is not None}
    for _ in range(len(group)):
        before = dict(group)
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    rows = near_duplicates.near_duplicates(documents).collect()
    assert len(rows) == len(corpus)
    for r in rows:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == group.get(r.doc_id) and r.kept == (r.doc_id is None or r.component_id == r.doc_id)
    kept = [r.doc_id for r in near_duplicates.deduplicated(documents).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(k for k in group if group[k] == k)


def test_near_duplicates_of_an_empty_table(documents):
    assert near_duplicates.near_duplicates(documents.limit(0)).count() == 0


def passages_of(documents, benchmark):
    """(text, item_id, first_word, n_words, n_equal) of each passage found."""
    keys = documents.select("text", decontamination.text_key(F.col("text")).alias("text_key")).distinct()
    found = decontamination.passages(documents, benchmark).join(keys, "text_key")
    return sorted(tuple(r) for r in found.select("text", "item_id", "first_word", "n_words", "n_equal").collect())


def passages_by_comparing(texts, items):
    """The same from every window of every text and every item."""
    out, items = set(), [(k, x.lower().split()) for k, x in items if x and x.split()]
    for text in {x for x in texts if x}:
        found, runs = text.lower().split(), {}
        for at in range(len(found)):
            best = []
            for k, item in items:
                width = min(13, len(item))
                if at + width <= len(found):
                    for start in range(len(item) - width + 1):
                        equal = sum(map(str.__eq__, found[at : at + width], item[start : start + width]))
                        if equal >= 0.75 * width:
                            best.append((-equal, k, width))
            if best:
                equal, k, width = min(best)
                own = runs.setdefault(k, [])
                if own and at <= own[-1][1]:
                    own[-1] = (own[-1][0], max(own[-1][1], at + width), max(own[-1][2], -equal))
                else:
                    own.append((at, at + width, -equal))
        out |= {(text, k, a, b - a, n) for k, own in runs.items() for a, b, n in own}
    return sorted(out)


def test_benchmark_passages(spark):
    pick = random.Random(4)
    items = [(k, prose(pick, "en", 30)) for k in range(20)] + [(20, "six words are a short item"), (21, None), (22, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = items[3][1].split(" ")
    for k in range(4, 30, 9):
        changed[k] = "other"
    own = [prose(pick, "de", 100) for _ in range(4)]
    docs = [
        (0, own[0]),
        (1, f"{own[1]} {items[2][1].upper()}! {own[1]}"),
        (2, f"{own[2]} {' '.join(changed)} {own[2]}"),
        (3, f"{own[3]} six words, are a short item."),
        (4, None),
        (5, ""),
        (None, items[0][1]),
    ]
    documents = spark.createDataFrame(docs, "doc_id long, text string")
    ids = {text: doc_id for doc_id, text in docs}
    assert sorted((ids[t] or -1, k) for t, k, *_ in passages_of(documents, benchmark)) == [(-1, 0), (1, 2), (2, 3), (3, 20)]
    clean = decontamination.decontaminated(documents.withColumn("text_key", F.lit("own")), benchmark)
    assert clean.columns == ["doc_id", "text", "text_key"]
    assert {r.doc_id for r in clean.collect()} == {0, 4, 5}


def test_benchmark_passages_match_comparing_all_windows(spark):
    pick = random.Random(9)
    some = lambda n, of: " ".join(pick.choice(of) for _ in range(n))
    items = [(k, some(pick.choice([1, 3, 5, 9, 11, 12, 13, 20, 40]), "abcdefgh"[: pick.randint(1, 8)])) for k in range(25)]
    items += [(90, items[7][1]), (7, items[3][1]), (91, None), (92, " ")]
    texts = [some(pick.randint(0, 60), "abcdefgh"[: pick.randint(1, 8)]) for _ in range(60)]
    texts += [f"x y {items[k][1]} z {items[k + 1][1].upper()}" for k in range(20)] + [None, texts[0]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(x,) for x in texts], "text string")
    expected = passages_by_comparing(texts, items)
    assert len(expected) > 50 and passages_of(documents, benchmark) == expected


def test_benchmark_passages_with_words_replaced_anywhere(spark):
    items, texts = [], {}
    for item_words, shared in [*((n, n) for n in range(1, 14)), (40, 13)]:
        item = [f"w{item_words}x{k}" for k in range(item_words)]
        items.append((item_words, " ".join(item)))
        first = (item_words - shared) // 2
        for n in range(min(5, shared + 1)):
            for replaced in itertools.combinations(range(shared), n):
                part = ["other" if k in replaced else x for k, x in enumerate(item[first : first + shared])]
                text = " ".join(["before"] * 10 + part + [f"after{item_words}"] * 10 + [str(replaced).translate({32: 95, 44: 95})])
                texts[text] = shared - n >= 0.75 * shared
    documents = spark.createDataFrame([(x,) for x in texts], "text string")
    found = {text for text, *_ in passages_of(documents, spark.createDataFrame(items, "item_id long, text string"))}
    assert found == {text for text, expected in texts.items() if expected}


def test_benchmark_passages_in_long_repeated_texts(spark):
    benchmark = spark.createDataFrame([(1, "no " * 1000), (2, "yes no " * 50)], "item_id long, text string")
    texts = ["no " * 100_000, "no " * 13 + "so " * 200 + "no " * 13, "no " * 9 + "so " * 9]
    found = passages_of(spark.createDataFrame([(x,) for x in texts], "text string"), benchmark)
    # A window at the edge may hold up to three other words.
    assert [(t[:60] == texts[0][:60] and len(t) > 9999, *r) for t, *r in found] == [
        (True, 1, 0, 100_000, 13), (False, 1, 0, 16, 13), (False, 1, 210, 16, 13),
    ]


def test_short_answers_drop_no_documents(spark):
    benchmark = spark.createDataFrame([(1, "yes"), (2, "the red house"), (3, "which river runs through it")], "item_id long, text string")
    texts = ["Yes, it is the red house.", "Say which river runs through it now.", "Which river runs past it?"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(texts.index(text), item) for text, item, *_ in passages_of(documents, benchmark)]
    assert sorted(found) == [(0, 1), (0, 2), (1, 3), (2, 3)]
    assert {r.doc_id for r in decontamination.decontaminated(documents, benchmark).collect()} == {0, 2}


def test_fingerprints(spark):
    pick = random.Random(6)
    a, b = prose(pick, "en", 900), prose(pick, "en", 300)
    rows = spark.createDataFrame([(a, f"{a} {b}", None)], "a string, b string, c string")
    of = {c: fingerprints.fingerprint(F.col(c), 256) for c in "abc"}
    r = rows.select(
        fingerprints.resemblance(of["a"], of["b"], 256).alias("alike"),
        fingerprints.containment(of["a"], of["b"], 256).alias("inside"),
        fingerprints.distinct_shingles(of["a"], 256).alias("n"),
        fingerprints.resemblance(of["a"], of["c"], 256).alias("none"),
        (fingerprints.merge(of["a"], of["b"], 256) == of["b"]).alias("merged"),
    ).first()
    assert abs(r.alike - 0.75) < 0.12 and r.inside > 0.85 and abs(r.n - 896) < 200
    assert r.none == 0 and r.merged


def test_backoff_scores_match_counting(documents, corpus):
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for _, t, _ in corpus]
    grams = lambda x: Counter(tuple(x[k : k + n]) for n in (1, 2, 3) for k in range(len(x) - n + 1))
    every, n_words, expected = sum(map(grams, words), Counter()), sum(map(len, words)), []
    for (key, _, _), x in zip(corpus, words, strict=True):
        others, total = every - grams(x), 0.0
        for k in range(len(x)):
            tried = [tuple(x[a : k + 1]) for a in range(max(0, k - 2), k + 1)]
            steps = next((s for s, g in enumerate(tried) if others[g]), len(tried) - 1)
            g = tried[steps]
            total += math.log(0.4**steps * (others[g] or 0.5) / (others[g[:-1]] if g[:-1] else n_words - len(x)))
        expected.append((key or -1, len(x), pytest.approx(total) if x else None))
    found = [(r.doc_id or -1, r.n_words, r.log_score) for r in backoff_lm.scores(documents, 20_000).collect()]
    order = lambda r: (r[0], r[1])
    assert sorted(found, key=order) == sorted(((a if a else -1, b, c) for a, b, c in expected), key=order)


def test_shards_are_contiguous_and_balanced(documents, corpus):
    rows = documents.select("doc_id", sharding.text_size(F.col("text")).alias("size"))
    found = sharding.balanced_shards(rows, ["doc_id", "size"], "size", 6).collect()
    assert len(found) == len(corpus)
    found.sort(key=lambda r: (r.doc_id is not None, r.doc_id, r.size))
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    for shard in range(6):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r.size for r in found) / 6) <= max(r.size for r in found)


def test_long_words_built_alike_are_different(spark):
    first, second = ("".join("ab"[k.bit_count() % 2 ^ turn] for k in range(2048)) for turn in (0, 1))
    rows = [(1, first), (2, second), (3, f" {first.upper()}\n")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 1}


def test_deduplication_keeps_columns_with_odd_names(spark):
    rows = [("x", 1, "one two three"), ("y", 2, "one two three"), ("z", 3, "other"), ("z", 3, "other")]
    documents = spark.createDataFrame(rows, ["meta.url", "doc_id", "text"]).withColumn("a`b", F.lit(1))
    found = near_duplicates.deduplicated(documents)
    assert found.columns == documents.columns
    assert sorted(map(tuple, found.collect())) == [("x", 1, "one two three", 1), ("z", 3, "other", 1)]
