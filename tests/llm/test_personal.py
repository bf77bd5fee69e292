"""Personal data spans against plain searches.  All addresses and numbers here are made up for the test."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from gammamap.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def counts(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PATTERNS.items())
                  for m in re.finditer(pattern, text or "", re.ASCII) if counts(kind, m.group()))


def card(rng: random.Random, good: bool) -> str:
    body = "4" + "".join(rng.choices("0123456789", k=14))
    return body + next(d for d in "0123456789" if luhn(body + d) == good)


def rows() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghé🙂", k=rng.randint(2, 8)))
    octets = lambda top: ".".join(str(rng.randint(0, top)) for _ in range(4))
    phone = lambda: f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    make = [phone, lambda: octets(255), lambda: octets(700), lambda: card(rng, True), lambda: card(rng, False),
            lambda: f"{word()}.x@mail{rng.randint(1, 9)}.example.com", lambda: "v1.2.3", lambda: f"{rng.randint(10, 99)}-{rng.randint(10, 99)}-{rng.randint(10, 99)}"]
    made = [" ".join(part for _ in range(rng.randint(1, 20)) for part in (word(), rng.choice(make)(), word())) for _ in range(300)]
    odd = [None, "", "a@b@c.d", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0001.2.3.256", "+1" * 50, "a" * 50_000, "1 " * 20_000, "a@" + "b." * 9000 + "b",
           "+1.2.3.4.5.6.7.8.9.0 end", "--@-.-", "1234", "+", "é@x.y", "\n+1 234 567 8901\n", "x" * 9 + "@y", "9" * 30_000, "1." * 9000]
    return made + odd


def test_strict_spans_equal_plain_search_and_stay(spark, tmp_path):
    texts = rows()
    glued = [f"call {'+1 (555) 010-4477'} {card(random.Random(i), True)} now" for i in range(5)]
    texts += glued
    spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, start int").repartition(
        5).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal.personal_data(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text)
        names = [f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in want]
        r = got[i]
        assert r.base_sha256 == sha256(",".join(names).encode()).hexdigest(), (i, text[:80], names[:5], r.spans[:200])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == j for _, k, _ in want) for j in range(4)]
        listed = r.spans.split(",") if r.spans else []
        assert set(names) <= set(listed)
    # A phone number right before a card number is one strict match that fails; the trees find the number.
    for i in range(len(texts) - len(glued), len(texts)):
        assert "phone:5:22" in got[i].spans.split(",")
    # Numbers that break the rules of their kind are left alone.
    added = [s.split(":") + [i] for i, r in got.items() for s in r.spans.split(",") if s]
    wrong = [texts[i][int(a):int(b)] for kind, a, b, i in added if kind == "card" and not counts("card", texts[i][int(a):int(b)])]
    assert len(wrong) <= 0.05 * len(added)


def test_no_rows_and_no_findings(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal.personal_spans(docs).count() == 0
    docs = spark.createDataFrame([(1, "plain words"), (1, "plain words"), (None, None)], "doc_id long, text string")
    assert [r.spans for r in personal.personal_spans(docs).collect()] == [[], [], []]


def test_every_labelled_proposal_counts(spark):
    # All IP addresses come last in the order of the training rows, behind 55,000 numbers.
    made = spark.range(70_000).select(
        F.col("id").alias("row"), F.explode(F.array(F.lit(1), F.lit(3))).alias("kind"), F.lit(5).alias("start"), F.lit(15).alias("end"))
    late = F.xxhash64("row", "start", "end", "kind") > 8 * 10**18
    real = (F.col("row") % 2).cast("int")
    proposals = made.where((F.col("kind") == 1) == late).withColumns({
        "real": real, "value": F.when(real == 1, "10.20.30.4").otherwise("10.20.3000"), "before": F.lit("at "), "after": F.lit(" now")})
    assert proposals.where("kind = 3").count() > 55_000
    assert set(personal.train_spans(proposals).thresholds) == {1, 3}
