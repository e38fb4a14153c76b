"""Operators on single texts: token trees, secrets, pseudonyms, quality and
toxicity. All texts, credentials and personal data here are made up."""

from __future__ import annotations

import base64
import json
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from crawlframe.llm import jobs, pseudonyms, quality, secret_scan, token_counts, toxicity

ODD_TEXTS = [None, "", "   ", "x", "word " * 3000, "\n\n\t", "no-spaces" * 2000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "a", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "x", "a", 1), (None, "x", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, label int")


def test_token_trees_match_a_full_count_after_random_edits():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        count = token_counts.counter(f.read())
    rng = random.Random(5)
    parts = ["the", "Überall", "don't", " ", "  ", "\n", "42", "x9", "!!", "é", "a b", "日本", "\x1c", "'s", "'", "-", "7.5"]
    make = lambda n: "".join(rng.choice(parts) + rng.choice([" ", " ", "", "\n"]) for _ in range(n))
    for size in (0, 1, 5, 100, 900) * 8:
        text = make(size)
        tree = token_counts.TokenTree.of(text, count)
        assert tree.counts[1] == count([text])[0]
        for _ in range(5):
            edits, expected, at = [], "", 0
            for _ in range(rng.choice([0, 1, 1, 2, 30])):
                start = rng.randint(at, min(len(text), at + 900))
                end, new = min(len(text), start + rng.choice([0, 1, 3, 40, 600])), make(rng.choice([0, 1, 4, 80]))
                edits.append((start, end, new))
                expected += text[at:start] + new
                at = end
            expected += text[at:]
            text, _ = tree.edit(text, edits, count)
            assert text == expected and tree.counts[1] == count([text])[0]


def test_many_edits_of_a_log_encode_it_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        count = token_counts.counter(f.read())
    rng = random.Random(6)
    # Made-up log lines without a space between letters.
    lines = [f"192.0.2.{rng.randrange(255)} {rng.randrange(10**6)} {rng.randrange(1000)}" for _ in range(2000)]
    text = "\n".join(lines)
    replaced = [{"value": line.split()[0], "pseudonym": f"198.51.100.{i % 250}"} for i, line in enumerate(lines)]
    new = "\n".join(r["pseudonym"] + line[line.index(" ") :] for r, line in zip(replaced, lines))
    tree = token_counts.TokenTree.of(text, count)
    assert len(tree.chars) > 100
    edited, encoded = tree.edit(text, token_counts.edits_between(text, new, replaced), count)
    assert edited == new and tree.counts[1] == count([new])[0] and encoded == len(new)
    _, encoded = tree.edit(new, [(20_000, 20_003, "x")], count)
    assert encoded < 1500


def test_recounts_equal_full_counts(spark):
    ranks = token_counts.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    count, rng = token_counts.counter(ranks), random.Random(9)
    words = ["call", "+1 202-555-0143", "a.b@mail.test", "4111 1111 1111 1111", "on", "1984-12-25", "don't", "\n", "99"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(20)] + [None, "call " * 4_000]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, old string")
    docs = pseudonyms.pseudonymise(docs, "key", values="replaced")
    rows = docs.select("old", "text", token_counts.recounted(F.col("old"), F.col("text"), F.col("replaced"), ranks).alias("n")).collect()
    assert any(r.old != r.text for r in rows)
    assert all((r.n.tokens, r.n.tokens_after) == tuple(count([r.old or "", r.text or ""])) for r in rows)


def test_stored_trees_follow_edits(spark, odd_docs):
    ranks = token_counts.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    edits = F.expr("array(named_struct('start', 0, 'end', 0, 'new', 'More of it, '))")
    rows = odd_docs.withColumn("tree", token_counts.token_tree(F.col("text"), ranks))
    rows = rows.withColumn("after", token_counts.edited_tree(F.col("text"), F.col("tree"), edits, ranks)).collect()
    count = token_counts.counter(ranks)
    for r in rows:
        assert r.tree.tokens == count([r.text or ""])[0]
        assert r.after.tokens == count(["More of it, " + (r.text or "")])[0]
    longest = next(r for r in rows if r.doc_id == 4)
    assert longest.after.encoded < 1000 < len(longest.text)


def test_secrets_match_the_plain_patterns():
    rng = random.Random(7)
    parts = ["password", "API_KEY", "token", "ſecret", "=", ":", " ", '"', "'", "abcdef0123456789", "AKIA", "ABCDEFGH12345678", "x" * 12, "é", "ab", "\n"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        expected = []
        for m in re.finditer(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
            expected += [("assign", *m.span())] if len(m[2]) >= 12 else []
        expected += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
        assert secret_scan.pattern_spans(text) == expected


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def rsa_key(n, size=32):
    """The fields of an RSA private key with made-up numbers."""
    return der(0x30, der(2, b"\0"), *[der(2, bytes([n]) * size)] * 8)


ALGORITHM = der(0x30, der(6, bytes.fromhex("2a8648ce3d0201")), der(6, bytes.fromhex("2a8648ce3d030107")))
EC_KEY = der(0x30, der(2, b"\1"), der(4, b"\7" * 32), der(0xA1, der(3, b"\0" + b"\5" * 64)))
LOCKED = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d01050d")), der(0x30, b"")), der(4, b"\7" * 64))


def test_only_structures_that_decode_are_confirmed():
    encode = lambda b: base64.b64encode(b).decode()
    token = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=") + ".eyJhIjoxfQ.c2ln"
    found = lambda t: [s[0] for s in secret_scan.confirmed_spans(t)]
    pkcs8 = der(0x30, der(2, b"\0"), ALGORITHM, der(4, EC_KEY))
    dsa = der(0x30, der(2, b"\0"), *[der(2, b"\7" * 20)] * 5)
    for key in (rsa_key(1), EC_KEY, pkcs8, dsa, LOCKED):
        assert found(f"x {encode(key)} y") == found(key.hex()) == ["der_key"]
        assert found(encode(key + b"\x00\x00")) == []
    assert found(f"Bearer {token}") == ["signed_token"]
    assert found("eyJub3QiOiJvbmUifQ.eyJhIjoxfQ.c2ln") == []
    assert found(encode(b"openssh-key-v1\0" + bytes(40))) == ["ssh_key"]
    assert found(encode(random.Random(1).randbytes(90))) == []


def test_signatures_and_public_keys_are_no_secrets():
    signature = der(0x30, der(2, b"\7" * 32), der(2, b"\5" * 32))
    public = der(0x30, ALGORITHM, der(3, b"\0\4" + b"\5" * 64))
    rsa_public = der(0x30, der(2, b"\7" * 64), der(2, b"\1\0\1"))
    ssh = b"\0\0\0\7ssh-rsa" + b"\5" * 80
    for data in (signature, public, rsa_public, ssh):
        assert secret_scan.confirmed_spans(base64.b64encode(data).decode()) == []


def test_keys_are_found_whatever_the_length_of_their_last_line():
    for size in range(20, 70):
        body = base64.b64encode(rsa_key(7, size)).decode()
        body = "\n".join(body[i : i + 64] for i in range(0, len(body), 64))
        for before, after in (("-----BEGIN PRIVATE KEY-----\n", "\n-----END PRIVATE KEY-----\n"), ("", "\n\nand more"), ("", "")):
            assert secret_scan.confirmed_spans(before + body + after) == [("der_key", len(before), len(before + body))]


def test_long_runs_are_read_once():
    for text in ("eyJ" * 350_000, "eyJ." * 250_000, "token " * 200_000):
        begin = time.process_time()
        assert secret_scan.confirmed_spans(text) == []
        assert time.process_time() - begin < 2


def test_secret_scan_of_odd_rows(odd_docs):
    rows = secret_scan.scan_secrets(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.spans == "" and r.n_hex == 0 for r in rows)
    assert secret_scan.scan_secrets(odd_docs.limit(0)).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    texts = [
        "4111111111111111 and 4111 1111 1111 1111, not 4111111111111112.",
        "+1 (017) 555-7713; a.b-7@mail.example.com; 10.0.0.1; 2024-02-29; 31/12/2001; 2024-02-30; v1.2.",
        "Again +1 (017) 555-7713!",
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    a, b, c = pseudonyms.pseudonymise(docs, "k", "replaced").orderBy("doc_id").collect()
    card, spaced = a.replaced[0].pseudonym, a.replaced[1].pseudonym
    assert len(a.replaced) == 2 and spaced.replace(" ", "") == card != "4111111111111111" and "4111111111111112." in a.text
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card)) % 10 == 0
    assert [re.sub("[a-z]", "a", re.sub("[0-9]", "9", x.pseudonym)) for x in b.replaced[:2]] == ["+9 (999) 999-9999", "a.a-9@aaaa.aaaaaaa.aaa"]
    assert [x.value for x in b.replaced] == ["+1 (017) 555-7713", "a.b-7@mail.example.com", "10.0.0.1", "2024-02-29", "31/12/2001"]
    assert "2024-02-30; v1.2." in b.text and c.replaced[0] == b.replaced[0] and a.value == "kept"
    assert pseudonyms.pseudonymise(docs, "other", "replaced").where("doc_id = 2").first().replaced != c.replaced


def test_pseudonyms_are_permutations(spark):
    numbers = spark.range(65536).select(F.concat(F.lit("10.0."), (F.col("id") / 256).cast("int"), F.lit("."), F.col("id") % 256).alias("text"))
    assert pseudonyms.pseudonymise(numbers, "k").distinct().count() == 65536


def test_dates_with_the_month_first_get_their_own_pseudonyms(spark):
    day = F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int"))
    dates = spark.range(12000).select(F.explode(F.array(F.date_format(day, "dd/MM/yyyy"), F.date_format(day, "MM/dd/yyyy"))).alias("text")).distinct()
    rows = pseudonyms.pseudonymise(dates, "k", "replaced").collect()
    assert len({r.text for r in rows}) == len(rows) and sum(not r.replaced for r in rows) < 5
    month_first = [r.text for r in rows if r.replaced and int(r.replaced[0].value[3:5]) > 12]
    assert len(month_first) > 7000 and all(int(t[:2]) <= 12 < int(t[3:5]) for t in month_first)


def test_pseudonyms_of_odd_rows(odd_docs):
    changed = pseudonyms.pseudonymise(odd_docs, "k")
    assert changed.columns == odd_docs.columns and sorted(map(str, changed.collect())) == sorted(map(str, odd_docs.collect()))


def test_quality_of_unseen_documents(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").select("doc_id", "quality")
    rows = jobs.quality_scores_job(spark, table_dir).where("held_out").join(labels, "doc_id").where("quality is not null")
    assert rows.select(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.98


def test_quality_of_odd_rows(odd_docs):
    labels = odd_docs.select("doc_id", "label")
    model = quality.fit_rules(odd_docs, labels)
    scored = quality.with_quality(odd_docs, model, "score").collect()
    assert len(scored) == odd_docs.count() and all(r.score > 0.99 for r in scored)
    assert quality.fit_rules(odd_docs, labels.limit(0)).weights == ()


def test_toxicity_of_unseen_documents(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").where(jobs.held_out()).select("doc_id", F.col("toxic").alias("label"))
    rows = jobs.toxicity_job(spark, table_dir).join(labels, "doc_id").where("label is not null")
    counts = {(r.label, r.toxic): r["count"] for r in rows.groupBy("label", "toxic").count().collect()}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts[1, 0])
    assert counts.get((0, 1), 0) < 0.005 * counts[0, 0]


def test_toxicity_of_odd_rows(odd_docs):
    model = toxicity.fit_severity(odd_docs, odd_docs.select("doc_id", F.lit(1).alias("toxic")))
    rows = toxicity.score_severity(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and not any(r.toxic for r in rows)
