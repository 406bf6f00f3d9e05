"""Personal data spans equal plain regular expressions; context reveals the rest.

All names, numbers and addresses below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from strata.llm import queries
from strata.llm.pii import find_personal_data, listed, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def expected(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(k, m.group())]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(6)
    parts = ["a@b.co", "x.y_z@m-1.example.org", "@", ".", "..", " ", "-", "+1 (017) 555-7713", "1.2.3.4", "256.1.1.1", "007.08.0255.1",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+", "(", "9", "12", "é", "𝒳", "\n", "text", "a@b", "_d@e.f"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(600)]
    texts += [None, "", "7" * 50_000, "a" * 50_000, "word " * 20_000 + "me@here.example", "1.2.3.4" * 50, "a@b.c " * 2000]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, value int")
    got = {r.doc_id: r.s for r in find_personal_data(frame).select("doc_id", listed("base").alias("s")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_context_reveals_unseen_identifiers(spark):
    rows = [(i, f"Please call me at +1 (20{i}) 555-010{i} today") for i in range(8)]
    rows += [(20, "so call me at 555 0100 447 tonight"), (21, "part number is 555 0100 999 here"), (22, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.s for r in find_personal_data(frame).select("doc_id", listed("spans").alias("s")).collect()}
    assert got[20] == "phone:14:26" and got[21] == "" and got[22] == ""
    assert got[3] == expected(rows[3][1])
    masked = {r.doc_id: r.text for r in redact(frame).collect()}
    assert masked[20] == "so call me at [phone] tonight" and masked[21] == rows[9][1] and masked[22] is None
    assert masked[0] == "Please call me at [phone] today"


def test_context_is_followed_to_the_end(spark):
    # Made-up numbers; each one after the first is introduced like the one before it.
    numbers = ["+1 (201) 555-0100"] + [f"555 0100 {i}" for i in range(401, 406)]
    rows = [(i, f"so pattern{chr(97 + i // 2)} {numbers[(i + 1) // 2]} here") for i in range(2 * len(numbers) - 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = find_personal_data(frame, support=1, confidence=0.5).select("doc_id", listed("spans").alias("s")).collect()
    assert len(got) == len(rows) and all(r.s.startswith("phone:12:") for r in got)


def test_long_words_are_context_too(spark):
    # Made-up numbers after a word that is longer than most lines.
    word = "reference" * 20
    rows = [(i, f"see {word} +1 (20{i}) 555-010{i}") for i in range(6)] + [(7, f"see {word} 555 0100 447"), (8, f"other {word} 555 0100 448")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.s for r in find_personal_data(frame).select("doc_id", listed("spans").alias("s")).collect()}
    assert got[7] == f"phone:{len(word) + 5}:{len(word) + 17}" and got[8] == ""


def test_texts_with_very_many_matches(spark):
    # Made-up addresses and numbers; card numbers with a country code are phone numbers as well.
    parts = ["é a%d@b.example", "+4222222222222", "ring 10.0.0.%d", "nr. 5550100%03d"]
    text = " ".join(p % (i % 200) if "%" in p else p for i in range(10_000) for p in parts)
    frame = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    found = find_personal_data(frame).select(listed("base").alias("base"), listed("spans").alias("spans")).first()
    assert found.base == found.spans == expected(text)
    masked = re.sub(r"a\d+@b\.example", "[email]", text).replace("+4222222222222", "[phone]")
    assert redact(frame).first().text == re.sub(r"10\.0\.0\.\d+", "[ip]", masked)


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "mail a@b.co or +1234567890123 4", "x"), (1, "mail a@b.co or +1234567890123 4", "x"), (1, "other", None), (None, "é c@d.org!", "y")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, _spans2 string")
    got = redact(frame)
    assert got.columns == frame.columns
    assert sorted(r.text for r in got.collect()) == ["mail [email] or [phone]", "mail [email] or [phone]", "other", "é [email]!"]
    assert redact(frame.limit(0)).count() == 0


def test_job_counts_each_kind(spark, scratch_dir):
    # Made-up contact data.
    text = "Mail a.b@example.org or c@example.org, host 10.0.0.1, call +49 30 1234567."
    rows = [(1, text), (2, None), (3, "nothing here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in queries.personal_data(spark, scratch_dir).collect()}
    assert tuple(got[1])[1:5] == (2, 1, 0, 1)
    listed = ",".join(
        f"{kind}:{text.index(value)}:{text.index(value) + len(value)}"
        for kind, value in [("email", "a.b@example.org"), ("email", "c@example.org"), ("ip", "10.0.0.1"), ("phone", "+49 30 1234567")]
    )
    assert got[1].spans == listed and got[1].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert all(tuple(got[i])[1:5] == (0, 0, 0, 0) and got[i].spans == "" for i in (2, 3))
