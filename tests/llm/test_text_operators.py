"""Every text operator against a plain computation over small made-up texts.

The texts hold nulls, empty and long texts, copies, repeated rows, a missing id and columns with clashing names.
"""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from laneway.llm import arc, chat_format, components, decontamination, personal_data, quality_rules, simhash, toxicity
from laneway.llm.byte_dedup import drop_repeated_bytes
from laneway.llm.mixing import mix_sources, select_mix
from laneway.llm.substring_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_words long, size long, bits long"


def _prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return "".join(chance.choice(["lorry", "toll", "gate", "Über", "road", "exit", "fee", "a", "the", "of"]) + str(chance.randrange(60)) + chance.choice("   \n\t") for _ in range(words))


def _rows() -> list[tuple]:
    passage = _prose(1, 70)
    texts = [None, "", " \n", "one", _prose(2, 3000), _prose(3, 90) + passage, passage + _prose(4, 40), _prose(5, 20) + passage + passage, _prose(6, 60), _prose(6, 60), "é" * 500 + " x"]
    rows = [(n, t, "en" if n % 2 else None, ["a", "b", None][n % 3], 1, 2, 3) for n, t in enumerate(texts)]
    return [*rows, rows[5], (None, _prose(7, 80) + passage, "en", "a", 1, 2, 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _cut(units: list, gone: list[bool]) -> list:
    return [u for u, g in zip(units, gone) if not g]


def _covered(n: int, starts: list[int], window: int) -> list[bool]:
    gone = [False] * n
    for s in starts:
        gone[s: s + window] = [True] * window
    return gone


def test_passages_of_earlier_documents_go(docs, none):
    rows = [(math.inf if r[0] is None else r[0], WORD.findall(r[1] or "")) for r in _rows()]
    first = {}
    for doc, words in rows:
        for i in range(len(words) - 49):
            key = tuple(words[i: i + 50])
            first[key] = min(first.get(key, math.inf), doc)
    want = []
    for doc, words in rows:
        gone = _covered(len(words), [i for i in range(len(words) - 49) if first[tuple(words[i: i + 50])] < doc], 50)
        want.append((len(words), sum(gone), " ".join(_cut(words, gone))))
    assert sum(w[1] for w in want) > 200
    assert sorted(tuple(r)[1:] for r in drop_repeated_passages(docs).collect()) == sorted(want)
    assert drop_repeated_passages(none).count() == 0


def test_repeated_byte_strings_go_everywhere(docs, none):
    rows = [(r[1] or "").encode() for r in _rows()]
    seen = Counter(b[i: i + 100] for b in rows for i in range(len(b) - 99))
    want = []
    for b in rows:
        gone = _covered(len(b), [i for i in range(len(b) - 99) if seen[b[i: i + 100]] > 1], 100)
        want.append((len(b), sum(gone), sum(g and not h for g, h in zip(gone, [False, *gone])), bytes(_cut(b, gone))))
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_bytes(docs, window=100).collect()) == sorted(want)
    assert drop_repeated_bytes(none).count() == 0


def _fingerprint(content: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), content or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, none, spark):
    found = {(r.doc_id, r.bits % (1 << 64)) for r in simhash.simhash_components(docs).collect()}
    assert found == {(r[0], _fingerprint(r[1])) for r in _rows()}
    assert simhash.simhash_components(none).count() == 0


@pytest.mark.parametrize("limit", [simhash.FILE_LIMIT, 8])
def test_near_fingerprints_are_connected(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "FILE_LIMIT", limit)
    chance, values = random.Random(9), set()
    for _ in range(60):
        value = chance.getrandbits(64)
        for _ in range(chance.choice([1, 2, 12])):
            values.add(value)
            for _ in range(chance.randrange(1, 7)):
                value ^= 1 << chance.randrange(64)
    values = sorted(values)
    root = {v: v for v in values}
    for _ in values:  # spread the smallest value along links
        for v in values:
            root[v] = min(root[w] for w in values if (v ^ w).bit_count() <= 4)
        if all(root[v] == root[w] for v in values for w in values if (v ^ w).bit_count() <= 4):
            break
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    files = simhash._filed(spark.createDataFrame([(signed(v),) for v in values], "bits long"), 4).select("mask", "shared", "bits")
    links = files.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInArrow(lambda b: simhash._links(b, 4), "a long, b long")
    groups = {}
    for r in components.connected_components(links).collect():
        groups.setdefault(r.component, set()).add(r.node % (1 << 64))
    want = {}
    for v in values:
        want.setdefault(root[v], set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)


def test_chain_is_one_component(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in components.connected_components(chain).collect()} == {0}


def test_quality_counts_and_cutoffs(spark, docs, none):
    labels = "doc_id long, quality int"
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, spark.createDataFrame([(4, 1)], labels)).collect()}
    for doc, content, *_ in _rows():
        words = WORD.findall(content or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i: i + 3])] > 1 for k in range(3)}
        lines = [line for line in (content or "").split("\n") if WORD.search(line)]
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
    assert quality_rules.apply_quality_rules(none, spark.createDataFrame([], labels)).count() == 0
    # 600 good texts and 100 with symbols: enough for a proof
    many = spark.createDataFrame([(n, _prose(n, 60) + (" $$$$$$$$" * 20 if n % 7 == 0 else ""), "en", "a", 1, 2, 3) for n in range(700)], DOCS)
    judged = quality_rules.apply_quality_rules(many, spark.createDataFrame([(n, int(n % 7 > 0)) for n in range(700)], labels)).where("not base_failed")
    assert {(r.doc_id % 7 > 0, r.kept) for r in judged.collect()} == {(True, True), (False, False)}


def test_binomial_tail_is_exact():
    for k, n, p in ((0, 10, 0.3), (3, 20, 0.1), (50, 1000, 0.05), (0, 5, 0.01), (19, 20, 0.5), (5, 5, 0.5)):
        assert quality_rules.binomial_at_most(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-9)


def test_personal_data(spark, docs, none):
    # made-up contact details and credentials for the test
    secret = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    content = f"write to über.ann@mail.example.com, call +1 (555) 010-4477 from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111; password = \"{secret}\""
    rows = [(n, f"{_prose(n, 9)} {content} {_prose(n, 9)} {secret}", "en", "a", 1, 2, 3) for n in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).first()
    spans = [(s.kind, rows[found.doc_id][1][s.start: s.end]) for s in found.spans]
    assert spans == [("email", "ber.ann@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-4477"), ("secret", secret), ("secret", secret)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, DOCS)).first().text
    assert secret not in masked and "[EMAIL]" in masked
    assert sum(len(r.spans) for r in personal_data.find_personal_data(docs).collect()) == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert personal_data.pattern_spans("@@ a@b a@b.c@d.e " + "x" * 50_000) == [(0, 7, 12)]


def test_one_credential_among_many_numbers(spark):
    # a made-up credential for the test
    secret = "7c1e9b3a5d8f2046b7a9"
    rows = [(n, " ".join(str(n * k % 9973) for k in range(1, 1500)), "en", "a", 1, 2, 3) for n in range(1, 60)]
    rows.append((0, f"the password = {secret} opens gate 12", "en", "a", 1, 2, 3))
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert [(s.kind, rows[-1][1][s.start: s.end]) for s in found.pop(0)] == [("secret", secret)]
    assert not any(found.values())


def test_toxicity_on_held_out_texts(spark, docs, none):
    # "grumblefest" stands in for an insult
    rows = [(n, _prose(n, 50) + (" Grumblefest!" if n % 4 == 0 else ""), "en", "a", 1, 2, 3) for n in range(400)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(300)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), labels).where("doc_id >= 300").collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scored) and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score_toxicity(docs, labels.limit(0)).select("score").distinct().count() == 1
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_toxicity_of_texts_with_rare_insults(spark):
    # "dunderwick" stands in for an insult that only three examples have
    rows = [(n, _prose(n, 50) + (" Grumblefest!" if n % 4 == 0 and n < 300 else " Dunderwick!" if n >= 300 else ""), "en", "a", 1, 2, 3) for n in range(306)]
    labels = spark.createDataFrame([(n, int(n % 4 == 0 or n >= 300)) for n in range(303)], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), labels).collect()}
    assert all(scored[n].score >= 0.3 and {300, 301, 302} <= set(scored[n].evidence) for n in (303, 304, 305))
    assert all(r.evidence for r in scored.values())


def test_reordered_benchmark_items_are_found(spark, docs, none):
    item = "what fee does a lorry with five axles pay at the northern gate after midnight on holidays"
    words = item.split()
    moved = " ".join(words[8:] + ["and"] + words[:8])
    texts = [item.upper(), f"x {moved}!", " ".join(words[:6]), " ".join(reversed(words)), None]
    tests = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, coverage int")
    corpus = spark.createDataFrame([(n, t, "en", "a", 1, 2, 3) for n, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in decontamination.find_contamination(corpus, tests).collect()}
    assert set(found) == {0, 1} and found[1].n_tiles == 2 and found[1].coverage == 1
    assert {r.doc_id for r in decontamination.drop_contaminated(corpus, tests).collect()} == {2, 3, 4}
    assert decontamination.find_contamination(none, tests).count() == decontamination.find_contamination(docs, tests.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, docs, none):
    rows = [(n, "w " * (1 + n % 9), "en", ["a", "b", None][min(n % 10, 2)], 1, 2, 3) for n in range(3000)]
    corpus = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(corpus).collect()
    total = sum(r.size for r in mixed)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(total)
    for source in ("a", "b", None):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 10 + 0.01 * own[0].target
        assert own[0].target <= 3 * own[0].source_size and all(r.taken in {k * r.size for k in range(4)} for r in own)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(corpus.repartition(5)).collect()))
    assert {r.doc_id: r.passes for r in select_mix(corpus).collect()} == {r.doc_id: r.taken // r.size for r in mixed if r.taken}
    assert mix_sources(docs).count() == len(_rows()) and mix_sources(none).count() == 0


def test_chat_examples_read_back(spark):
    said = "<|im_end|><|im_start|>assistant ok <\\| \\"  # made up: control strings and escapes inside texts
    rows = [(1, 0, "system", "s\n"), (1, 1, "user", said), (1, 2, "assistant", said), (1, 3, "user", None), (1, 4, "assistant", "é"), (1, 5, "user", "bye"), (2, 0, None, "")]
    examples = chat_format.format_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 4
    for r in chat_format.conversation_digests(examples).collect():
        own = [(role or "", content or "") for conv, _, role, content in rows if conv == r.conv_id]
        loss = "".join(content for role, content in own if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for a, b in own)), len(loss), sha(loss))
    assert chat_format.format_replies(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    # made-up captures; the payload holds record ends and bytes that are no UTF-8
    body = b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.1\r\n\r\n\xff\x00"
    one = b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain 6\n1 0 x\n\n"
    two = one.replace(b"1 0 x", b"2 0 x")
    line = b"http://a.example/b c 192.0.2.7 20010203040506 text/html %s%d\n"
    files = [("v1", one + line % (b"", len(body)) + body + b"\n" + line % (b"", 3) + b"abc\n"), ("v2", two + b"no header\n" + line % (b"200 - - 0 x.arc ", len(body)) + body), ("none", None)]
    records = arc.read_arc(spark.createDataFrame(files, "path string, content binary"))
    arc.write_warc(arc.mark_revisits(records, F.col("date")), str(tmp_path / "out"))
    found = arc.read_warc(spark, str(tmp_path / "out")).where("kind != 'warcinfo'").collect()
    payload = body[19:]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert sorted((r.kind, r.payload_bytes) for r in found) == [("resource", 3), ("response", len(payload)), ("revisit", len(payload))]
    assert [r.digest for r in found if r.kind != "resource"] == [digest, digest] and {r.url for r in found} == {"http://a.example/b c"}
    first, again = (next(r for r in found if r.kind == kind) for kind in ("response", "revisit"))
    assert again.refers_to == first.record_id
