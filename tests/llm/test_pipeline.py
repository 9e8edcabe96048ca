"""The whole corpus pipeline on small tables. All texts are made up for the tests."""

import os
import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"aa": [f"the{a}{b}" for a in "bdfgklm" for b in "aeiou"], "bb": [f"{a}{b}ción" for a in "bdfgklm" for b in "aeiou"]}


def run(spark, folder, documents, items=()):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return corpus_pipeline.run(spark, folder)


def test_pipeline_on_an_empty_table(spark, scratch):
    got = run(spark, scratch, [])
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and got.count() == 0


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(21)
    item = " ".join(rng.choices(WORDS["aa"], k=30))
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=80)), lang, f"site{i % 15}") for i, lang in enumerate(["aa", "bb"] * 40)]
    footer = "a footer that every site shows"
    texts = {i: text for i, text, *_ in rows}
    rows = [(i, f"{text}\n{footer}", lang, site) for i, text, lang, site in rows]
    rows += [(100, texts[0] + " end", "aa", "copy"), (101, f"{texts[2][:200]} {item} {texts[4][:200]}", "aa", "leak"), (102, None, None, None),
             (103, "12345 67890", None, "digits"), rows[5]]
    got = {r.doc_id: r.n_tokens for r in run(spark, scratch, [(*r, len(r[1] or "")) for r in rows], [(1, item), (2, None)]).collect()}
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert got == {i: len(library.encode(text, add_bos=True, add_eos=True)) for i, text in texts.items()}
