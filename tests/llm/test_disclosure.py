"""Personal data: the same spans as by plain patterns, and words that give entities away."""

from __future__ import annotations

import random
import re

import pytest

from quayside.llm.disclosure import sanitised, sums_before

KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: luhn(re.sub("[^0-9]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
    return 14 <= len(digits) <= 19 and total % 10 == 0


def expected(text):
    return {kind: [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, text or "") if valid(m[0])]
            for kind, (pattern, valid) in KINDS.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet")
    texts = sorted((str(r.doc_id), r.text or "") for r in df.collect())
    got = sanitised(df).collect()
    found = sorted((str(r.doc_id), [[tuple(m) for m in r[kind]] for kind in KINDS]) for r in got)
    assert found == sorted((i, list(expected(t).values())) for i, t in texts)


def test_odd_characters_and_long_runs(spark):
    # Made up for the test: no address, card or number here belongs to anyone.
    rng = random.Random(2)
    parts = ["a", "b.c", "@", ".", "-", "_", " ", "+1", "(", ")", "1", "0", "255", "256", ".1", "4111 1111 1111 1111",
             "4111111111111111", "x@y.zz", "10.0.0.1", "+49 (30) 123-4567", "é", "🙂", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "1" * 3000, "a" * 3000, "a@" + "b." * 3000, "+1" * 3000, "a@b.c_x@d.e", "1.2.3.4.5.6.7.8 " * 2000]
    df = spark.createDataFrame([(i // 2 or None, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, email string")
    got = sorted(str([[tuple(m) for m in r[kind]] for kind in KINDS]) for r in sanitised(df).collect())
    assert got == sorted(str(list(expected(t).values())) for t in texts)
    assert sanitised(df.limit(0)).count() == 0


def test_very_long_texts(spark):
    # Made up for the test: endless digits and letters, on which the plain patterns take quadratic time.
    texts = ["1" * 2_000_000, "a" * 2_000_000, "a@" + "b." * 500_000, "+1" * 500_000, "10.0.0.1 " * 100_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    found = {r.doc_id: (r.n, r.last) for r in sanitised(df).selectExpr("doc_id", "size(ip) n", "try_element_at(ip, -1).start last").collect()}
    assert found[4] == (100_000, 899_991) and found[0] == (0, None)


def test_words_that_reveal_an_entity_are_removed(spark):
    # Made up for the test: a nickname that stands beside one address only, and other words that stand anywhere.
    rng, plain = random.Random(4), [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(plain, k=300)) for _ in range(60)]
    texts += [" ".join([*rng.choices(plain, k=30), "Quickfox", "quick@example.com", *rng.choices(plain, k=30)]) for _ in range(6)]
    texts += ["we met quickfox, again"] + ["Onceword one@example.com " + texts[0]] * 5
    got = {r.doc_id: r for r in sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert [tuple(m) for m in got[66].term] == [(7, 15, "quickfox")] and got[66].clean_text in ("we met , again", "we met <word>, again")
    assert all([m.value for m in got[i].term] == ["Quickfox"] and "quick@" not in got[i].clean_text for i in range(60, 66))
    # Copies of one text show one surrounding only.
    assert not got[67].term and got[67].clean_text == "Onceword <email> " + texts[0]
    assert not any(got[i].term for i in range(60)) and got[3].clean_text == texts[3]


def test_sums_before(spark):
    numbers = [random.Random(1).randint(0, 9) for _ in range(2000)]
    for n in (0, 1, 256, 257, 2000):
        row = spark.createDataFrame([(numbers[:n],)], "x array<int>").select(sums_before("x").alias("s")).first()
        assert row.s == [sum(numbers[:i]) for i in range(n)]
