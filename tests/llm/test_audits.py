"""Secret scans, conversation repair and source audits against brute-force versions.

All texts, chat turns and credentials are made up for the tests.
"""

import collections
import functools
import hashlib
import random
import re

import duckdb
import pytest

from tenantcast.llm.conversation_repair import audit_conversations, cheapest_edits, repair_conversations
from tenantcast.llm.secret_scan import find_secrets, learn_formats
from tenantcast.llm.source_divergence import AUDIT_SQL, audit_sources, term_counts

ODD = [None, "", " ", "\n", "a", "İKſ Straße\x85É", "日本語", "x" * 3000, "\x00 \x1c"]


def hex_text(rng, n):
    return "".join(rng.choices("0123456789abcdef", k=n))


def brute_spans(text):
    found = []
    word, value = r"(password|passwd|secret|token|api_?key)", "[A-Za-z0-9+/_.=-]+"
    for m in re.finditer(f"(?ai){word}[\"']?\\x20*[:=]\\x20*[\"']?({value})", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_by_pattern_and_by_format(spark):
    rng = random.Random(1)
    known = [f'ordinary words 😀 {rng.choice(["password=", "Token : ", "API_KEY:", "apikey = "])}{hex_text(rng, 18)} and internationalisation'
             for _ in range(200)]
    cards = [f"card {rng.randint(10 ** 15, 10 ** 16 - 1)} of mail{i % 9}.example.com" for i in range(200)]
    edge = ["token=abc", 'secret"="abcdef"', "PASSWORD:  x.y.z=", "toKen=abcdefg", "AKIA" + "B2" * 8, "AKIA" + "B" * 15, "xAKIAAKIA" + "C" * 16,
            "0" * 24, "f" * 23 + "g", "secret=" + "a1" * 15, "token:token=abcdef", "pass\nword=abcdef", "passwd=\nabcdef"]
    bare = [f"é {hex_text(rng, 18)} alone" for _ in range(50)]
    texts = ODD + known + cards + edge + bare
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    formats = learn_formats(docs.filter(f"doc_id < {len(texts) - len(bare)}"))
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs, formats).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in rows[i] if s[0] != "format"] == brute_spans(text or "")
    learned = [[s for s in rows[i] if s[0] == "format"] for i in range(len(texts))]
    assert not any(spans for text, spans in zip(texts, learned) if text in known + cards)
    assert sum(spans == [("format", 2, 20)] for spans in learned[-len(bare):]) >= 0.9 * len(bare)
    none = docs.limit(0)
    assert find_secrets(none, learn_formats(none)).count() == 0


def brute_edits(codes):
    """Cheapest edits by trying all, with at most two inserts in a row."""
    @functools.cache
    def best(i, role, inserts):
        options = [(0, "")] if i == len(codes) and role in "-a" else []
        following = "a" if role == "u" else "u"
        if inserts < 2:
            options.append((5, "I", i, following, inserts + 1))
        if i < len(codes):
            kind, fault = "-sua"[codes[i] & 3], codes[i] & 12
            options.append((2, "D", i + 1, role, 0))
            extra = 5 if fault == 8 else 0
            if fault != 4:
                options.append((1 + extra, "R", i + 1, following, 0))
                if kind == following or (kind == "s" and role == "-"):
                    options.append((extra, "K", i + 1, kind, 0))
        done = [o for o in options if len(o) == 2]
        for cost, edit, *state in (o for o in options if len(o) > 2):
            rest = best(*state)
            if rest:
                done.append((cost + rest[0], edit + rest[1]))
        return min(done, default=None)

    return best(0, "-", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(2)
    kinds = [1, 2, 3, 2, 3, 2, 3, 0, 6, 7, 9, 10, 11]
    for length in [*range(8)] * 60 + [40, 90]:
        codes = bytes(rng.choices(kinds, k=length))
        assert cheapest_edits(codes) == brute_edits(codes)


def test_conversations_are_repaired(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
            (2, None, "user", "Hm?"), (2, 3, "user", "Hm?"), (2, 7, "assistant", "Cut off"), (2, 7, "tool", "\t\n"),
            (3, 5, None, None), (4, 1, "assistant", "Yes.\x85"), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me! ")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string").repartition(4)
    found = {r.conv_id: tuple(r)[1:] for r in audit_conversations(turns).collect()}
    digest = lambda lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest(["system:Be kind.", "user:Hi.", "assistant:Hello."])),
        2: (3, 1, 1, 1, 2, 8, "DDDD", digest([])),
        3: (0, 1, 0, 0, 0, 2, "D", digest([])),
        4: (0, 0, 0, 1, 0, 2, "D", digest([])),
        None: (0, 0, 0, 0, 0, 0, "KK", digest(["user:Who?", "assistant:Me! "]))}
    repaired = repair_conversations(turns)
    assert [tuple(r) for r in repaired.filter("conv_id = 1").orderBy("place").collect()] == [
        (1, i, i, role, text, "K") for i, (_, _, role, text) in enumerate(rows[:3])]
    assert audit_conversations(turns.limit(0)).count() == 0


def test_terms_are_letters():
    assert term_counts("Straße STRASSE don't É1é".encode()) == collections.Counter(
        t.encode() for t in ["straße", "strasse", "don", "t", "É", "é"])


@pytest.mark.parametrize("sources", [3, 300])
def test_source_audit_equals_sql(spark, sources):
    rng, words = random.Random(sources), ["Alpha", "beta", "GAMMA", "délta", "ε", "rare-one", "two2three"]
    rows = [(rng.choice(["en", "en", None]), f"s{i % sources}", " ".join(rng.choices(words, range(1, 8), k=rng.randint(0, 6)))) for i in range(900)]
    rows += [("xx", "alone", "word"), ("xx", None, None), ("xx", "", "É"), ("yy", "s", "")] + [("en", "s1", t) for t in ODD] + rows[:3]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, value int").repartition(5)
    table, con = docs.toArrow(), duckdb.connect()
    con.register("documents", table)
    want = con.execute(AUDIT_SQL).fetchall()
    assert collections.Counter(tuple(r) for r in audit_sources(docs).collect()) == collections.Counter(want)
    assert audit_sources(docs.limit(0)).count() == 0
