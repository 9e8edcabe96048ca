"""Corpus operators against brute-force versions, the tokenizer libraries and held-out rows.

All texts are made up for the tests.
"""

import glob
import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenantcast.llm import decontamination, language_id, line_dedup, page_text, quality_rules, similarity_join, span_dedup, toxicity
from tenantcast.llm.ngrams import balanced_sample
from tenantcast.llm.piece_encoding import PieceCoder
from tenantcast.llm.token_counts import TokenCounter, count_tokens

ODD = [None, "", " ", "\n\n", "a", "  two  spaces ", "tab\tand\x0bmore", "▁ marked▁", "日本語 テキスト", "é é", "<s> <|endoftext|>",
       "x" * 5000, " " * 70 + "y", "\x00 \x1c", "😀 ok", "Σας"]
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("ra", "lo", "ne", "mi")]


def sentence(rng, words=8):
    return " ".join(rng.choices(WORDS, k=words)).capitalize() + "."


@pytest.fixture(scope="module")
def models():
    return os.environ["TOKENIZER_DIR"]


def documents(spark, texts, first=0):
    rows = [(first + i, t, f"s{i % 4}", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(3)


def test_piece_encoding_equals_the_library(models):
    path = f"{models}/piece_bpe_32k.model"
    coder, library, rng = PieceCoder(path), SentencePieceProcessor(model_file=path), random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("abthe in.,\n▁é漢", k=rng.randint(1, 60))) for _ in range(400)]
    for text in texts:
        ids = np.frombuffer(coder.encode_with_ends(text), "<u4")
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert coder.decode(ids) == library.decode(ids.tolist())
    for ids in ([1, 198, 2], [229, 133, 300], [0, 5, 300, 0], [259, 300], [35, 300]):
        assert coder.decode(np.array(ids)) == library.decode(ids)


def test_token_counts_equal_the_library(spark, models):
    path = f"{models}/word_bpe_49k.json"
    library, rng = Tokenizer.from_file(path), random.Random(4)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("abc'sé1 \n<|.,", k=200)) for _ in range(50)]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    for chunk, overlap in ((20, 2), (7, 5), (64, 1)):
        assert TokenCounter(path, chunk, overlap).count(texts) == want
    rows = count_tokens(documents(spark, [None, *texts]), path).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {0: (0, 0)} | {i + 1: (len(t.encode()), n) for i, (t, n) in enumerate(zip(texts, want))}


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(5)
    texts = ODD + ["\n".join(" ".join(rng.choices(["a", "b", "c#", "dé"], k=rng.randint(0, 9))) for _ in range(6)) for _ in range(60)]

    def brute(text):
        word = r"[^\x20\x09-\x0D]+"
        words, lines = re.findall(word, text), [x for x in text.split("\n") if re.search(word, x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    rows = quality_rules.apply_quality_rules(documents(spark, texts)).collect()
    assert {r[0]: tuple(r[1:6]) for r in rows} == {i: brute(t or "") for i, t in enumerate(texts)}
    clean = " ".join(sentence(rng) for _ in range(20))
    kept = quality_rules.apply_quality_rules(documents(spark, [clean, clean.upper(), "few words"])).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in kept] == [(False, True), (False, False), (True, False)]
    assert quality_rules.apply_quality_rules(documents(spark, ODD).limit(0)).count() == 0


def test_lines_on_many_sites_go_unless_they_are_the_document(spark):
    rows = [(i, f"body {i} with its own words\nshared footer", f"site{i}", 1) for i in range(12)]
    rows += [(20, "rare\nbody", "site1", 1), (21, "rare\nother", "site2", 1), (22, "shared footer", "site3", 1), (23, None, None, 1), (24, "", "a", 1)]
    df = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string, line int")
    got = line_dedup.remove_spread_lines(df, min_sites=10)
    assert got.columns == df.columns and got.count() == len(rows) + 1
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == {i: f"body {i} with its own words" for i in range(12)} | {20: "rare\nbody", 21: "rare\nother", 22: "shared footer", 23: None, 24: ""}


def test_short_texts_lose_their_frame_and_copied_documents_stay(spark):
    footer, copied = "a footer that many sites share", "first line of a copied story\nsecond line of a copied story"
    rows = [(i, f"a body with number {i} and many more words of its own\n{footer}", f"site{i}") for i in range(10)]
    rows += [(20, f"own\n{footer}\n{footer}", "site1"), (21, f"{footer}\n \n{footer}", "site1")]
    rows += [(30 + i, f"{copied}\n{footer}", f"site{i}") for i in range(10)]
    got = line_dedup.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=10)
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts == ({i: rows[i][1].split("\n")[0] for i in range(10)} | {20: "own", 21: rows[11][1]} | {30 + i: copied for i in range(10)})


def test_similar_documents_equal_brute_force(spark):
    rng, texts = random.Random(6), [t for t in ODD if t != "x" * 5000]
    for size in (3, 5, 9, 11, 16, 40, 120, 400):
        base = rng.choices(WORDS, k=size)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, max(size // 40, 1))):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy[:size - rng.randint(0, 1)]))
    def runs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()

    sets = [runs(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    got = similarity_join.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_rows_without_id_link_others(spark):
    words = [f"w{i}" for i in range(100)]
    # The first and third texts share 80 of 100 runs of four words; the one between resembles both.
    rows = [(7, " ".join(words)), (None, " ".join(words[10:])), (5, " ".join(words[20:])), (None, "alone here"), (3, None)]
    got = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.component_id) for r in got), key=str) == sorted([(7, 5), (0, 5), (5, 5), (0, None), (3, 3)], key=str)


def test_repeated_passages_stay_once(spark):
    rng = random.Random(7)
    passage = " ".join(sentence(rng, 12) for _ in range(5))
    own = [" ".join(sentence(rng) for _ in range(6)) for _ in range(4)]
    texts = [own[0], f"{own[1]}\n{passage}\n{own[1][::-1]}.", f"{own[2]}\n{passage}\n", f"{own[3]}\n{passage}\n{passage}", None, "", own[0]]
    got = {r.doc_id: r for r in span_dedup.remove_repeated_spans(documents(spark, texts)).collect()}
    assert [got[i].text for i in (0, 1, 4, 5)] == [texts[i] for i in (0, 1, 4, 5)]
    assert got[2].text.strip() == own[2] and got[3].text.strip() == own[3] and got[6].text == ""
    assert got[2].n_removed >= 5 and got[1].n_removed == 0 and got[2].score == "kept"


def test_repeated_passages_are_found_inside_long_sentences_and_without_spaces(spark):
    rng = random.Random(11)
    passage = rng.choices(WORDS, k=60)
    texts = [" ".join(rng.choices(WORDS, k=k) + passage + rng.choices(WORDS, k=40)) for k in (30, 35, 41, 52)]
    lines = ["".join(rng.choices("山川田中日本東京大学生時分国人年月火水木金土あいうえおかきくけこ", k=60)) for _ in range(3)]
    texts += ["\n".join(lines), "\n".join(lines), "".join(lines[1:]), "日本語。東京。大学。", "日本語。東京。大学。"]
    got = {r.doc_id: r.text for r in span_dedup.remove_repeated_spans(documents(spark, texts)).collect()}
    assert [got[i] for i in (0, 4, 7, 8)] == [texts[i] for i in (0, 4, 7, 8)] and got[5] == ""
    for i in (1, 2, 3):
        left = got[i].split()
        assert len(texts[i].split()) - 60 <= len(left) <= len(texts[i].split()) - 40
        assert left[:20] == texts[i].split()[:20] and left[-30:] == texts[i].split()[-30:]
    assert len(got[6]) < 60


def test_edited_items_are_found(spark):
    def distance(pattern, text):  # plain dynamic programme, free ends in the text
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        return best

    rng = random.Random(8)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(2))
        assert decontamination.least_distance(a, b) == distance(a, b)
    item = " ".join(rng.choices(WORDS, k=30))
    texts = [f"Before, {item.upper()}! after", item.replace("a", "u", 3), item[:60], " ".join(rng.choices(WORDS, k=300)), None, ""]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    for block in (10, 4_000_000):
        rows = decontamination.find_test_items(documents(spark, texts), items, block_chars=block).collect()
        assert {r.doc_id: [(x["item"], x.distance) for x in r.leaks] for r in rows} == {0: [("7", 0)], 1: [("7", 3)], 2: [], 3: [], 4: [], 5: []}


def test_near_copies_join_through_leaders_and_not_in_pairs(spark):
    rng = random.Random(4)
    base, texts = [f"w{i}" for i in range(300)], []
    for n in range(150):
        words = list(base)
        for at in rng.sample(range(300), rng.choice([2, 3, 4])):
            words[at] = f"x{n}-{at}"
        texts.append(" ".join(words))
    found = similarity_join.similar_documents(documents(spark, texts)).collect()
    assert {r.component_id for r in found} == {min(r.doc_id for r in found)}
    work = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/similar-documents-*"), key=os.path.getmtime)
    assert spark.read.parquet(f"{work}/other-pairs").count() < len(texts) / 4


def test_comparing_ends_when_no_candidates_are_left(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(6)]
    texts.append(texts[0] + " end")
    found = similarity_join.similar_documents(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 6 for i in range(7)}
    work = max(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/similar-documents-*"), key=os.path.getmtime)
    assert os.path.exists(f"{work}/round-0-pairs") and not os.path.exists(f"{work}/round-1-apart")


def test_page_text_without_furniture_and_template(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head &amp; more</h1><p>One <b>bo</b>ld<p>two"
            "<script>if (a<b) x()</script></article><footer>end</footer>")
    frame = "<body><div>site frame</div><div>story {}</div></body>"
    rows = [(0, "http://a.example/x", page), (1, None, None), (2, "bad", "a < b &lt; c <br> d <i"), (3, "http://a.example/", "")]
    rows += [(10 + i, "http://b.example/p", frame.format(i)) for i in range(12)]
    got = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "Head & more One bold two" and got[1].text == "" and got[3].text == "" and got[2].text == "a < b < c d"
    assert [got[10 + i].text for i in range(12)] == [f"story {i}" for i in range(12)] and got[0].n_chars == 24


def test_article_text_stays_whatever_its_names_contain():
    def text(html):
        return page_text.main_text(page_text.parse(html), set())

    post = ("<article class='post ad-free'><header class='entry-header'><h1 id='share'>Head</h1></header><section id='related-work'>work</section>"
            "<div class='ad'>buy</div><div class='big share'>send</div><nav>menu</nav><article class='comment'>reply</article><p>end</article>")
    assert text(post) == "Head work end"
    assert text(f"<div class='has-sidebar'>{post}</div><div class='menu'>menu</div>") == "Head work end"
    assert text(f"{post}<div class='related-posts'><article>other</article></div>") == "Head work end"
    assert text("<main><section id='related-work'>work</section><div class='ad'>buy</div></main>") == "work"
    assert text(f"<main>{post}<div class='related-posts'>other</div></main>") == "Head work end"
    assert text("<div class='site-header'>site</div><p>body") == "body"
    assert text(f"<form id='page'><nav>menu</nav>{post}<form>search</form></form>") == "Head work end"
    assert text("<form><h1>Head</h1><p>body</form><form>search</form>") == "Head body"
    assert text("<article><h1>Head</h1><div class='alert alert-info'>notice</div><div class='entry no-comments'>body</div>"
                "<pre><span class='token comment'># code</span></pre><ol class='comment-list'><li>reply</ol><ul class='commentlist'><li>reply</ul>") == "Head body # code"


def test_template_goes_beside_the_article_and_not_inside(spark):
    page = "<main><div>site frame</div><article><p>same words</p><p>story {}</p></article><div>more from us</div><div>about {}</div></main>"
    rows = [(i, "http://a.example/p", page.format(i, i)) for i in range(12)] + [(20 + i, "http://b.example/p", page.format(0, 0)) for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"same words story {i} about {i}" for i in range(12)} | {20 + i: "same words story 0" for i in range(12)}


def test_blocks_that_recur_in_different_articles_are_template(spark):
    page = ("<article><h1>Head {0}</h1><div>Read us <b>every</b> day</div><p>same words</p><section><h2>Sources</h2></section>"
            "<p>a longer story, number {0}</p><div>note {0}</div></article>")
    rows = [(i, "http://a.example/p", page.format(i)) for i in range(12)] + [(20 + i, "http://b.example/p", page.format(0)) for i in range(12)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Head {i} same words Sources a longer story, number {i} note {i}" for i in range(12)} | {
        20 + i: "Head 0 Read us every day same words Sources a longer story, number 0 note 0" for i in range(12)}


def test_models_learn_and_handle_odd_texts(spark):
    rng = random.Random(9)
    words = {"aa": ["the", "thing", "with"], "bb": ["que", "ción", "para"], "cc": ["über", "schön", "nicht"]}
    rows = [(" ".join(rng.choices(words[k], k=rng.randint(3, 40))), k) for k in words for _ in range(60)]
    model = language_id.fit_language_model(rows[::2] + rows[1::4])
    tested = rows[3::4]
    got = {r.doc_id: r for r in language_id.identify_language(documents(spark, [t for t, _ in tested] + ODD), model).collect()}
    assert np.mean([got[i].lang_pred == k for i, (_, k) in enumerate(tested)]) > 0.95
    lettered = [bool(re.search(r"[^\W\d_]", t or "")) for t in ODD]
    assert [got[len(tested) + i].lang_pred != "und" for i in range(len(ODD))] == lettered
    assert all(0 <= r.score <= 1 for r in got.values())
    bad = [(" ".join(rng.choices(WORDS, k=80) + ["rotter"] * (i % 4 == 0) + rng.choices(WORDS, k=9)), int(i % 4 == 0)) for i in range(600)]
    judge = toxicity.learn_toxicity(spark.createDataFrame(bad[:400] + bad[:3] + [(None, 1), ("rotter", None)], "text string, toxic int"))
    texts, labels = [t.encode() for t, _ in bad[:400]], np.array([label for _, label in bad[:400]])
    local = toxicity.choose_ngrams(toxicity.count_ngrams(texts, labels), np.bincount(labels))
    local = toxicity.weigh_ngrams(local, toxicity.held_features(local, texts), labels)
    assert judge.chosen.tolist() == local.chosen.tolist() and np.allclose(judge.weights, local.weights, atol=1e-3)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, [t for t, _ in bad[400:]] + ODD), judge).collect()}
    assert np.mean([(scores[i] >= 0.7) == label for i, (_, label) in enumerate(bad[400:])]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())


def test_rare_languages_are_learned(spark):
    rng = random.Random(12)
    words = {"aa": ["the", "thing", "with"], "bb": ["que", "ción", "para"], "cc": ["über", "schön", "nicht"]}
    rows = [(" ".join(rng.choices(words[k], k=30)), k) for k, n in (("aa", 3000), ("bb", 900), ("cc", 12)) for _ in range(n)]
    df = spark.createDataFrame(rows + rows[-3:] + [(None, "aa"), ("text", None)], "text string, lang string")
    sample = balanced_sample(df, "text", "lang", 200)
    assert collections.Counter(k for _, k in sample) == {"aa": 94, "bb": 94, "cc": 12} and len(set(sample)) == 200
    assert sorted(balanced_sample(df.repartition(5), "text", "lang", 200)) == sorted(sample)
    assert balanced_sample(df.limit(0), "text", "lang", 200) == []
    model = language_id.learn_languages(df, sample_rows=200)
    got = language_id.identify_language(documents(spark, ["über schön nicht schön über nicht nicht über"]), model).first()
    assert got.lang_pred == "cc"


def test_models_without_labelled_rows(spark):
    docs = documents(spark, ["some text", None, "more text here"])
    for rows in (docs, docs.limit(0)):
        labelled = docs.limit(0).withColumns({"lang": F.lit("x"), "toxic": F.lit(1)})
        found = language_id.identify_language(rows, language_id.learn_languages(labelled)).collect()
        scores = toxicity.score_toxicity(rows, toxicity.learn_toxicity(labelled)).collect()
        assert len(found) == len(scores) == rows.count()
        assert all(r.lang_pred == "und" and r.rejected for r in found) and all(r.score == 0.5 for r in scores)
