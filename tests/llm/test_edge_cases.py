"""Cases at the edges of the corpus operators.  All texts and names are made up."""

import os
import random

from tokenizers import Tokenizer

from feedmart.llm import benchmark_leaks, chat_format, language_id, quality_rules, secret_scan, stages
from feedmart.session import configure

ALPHABETS = {"zh": range(0x4E00, 0x5200), "ko": range(0xAC00, 0xB000), "ru": range(0x430, 0x450),
             "el": range(0x3B1, 0x3CA), "en": range(97, 123)}


def test_scripts_are_told_apart(spark):
    rng = random.Random(2)
    # Letters are drawn with falling frequency, as in real texts.
    def text(language):
        letters = ALPHABETS[language]
        return "".join(chr(letters[int(len(letters) * rng.random() ** 3)]) if rng.random() > 0.15
                       else " " for _ in range(200)) + "."

    rows = [(i, text(language), language) for i, language in enumerate(sorted(ALPHABETS) * 30)]
    docs = configure(spark).createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.learn(docs.where("doc_id < 100"))).collect()
    assert all(r["lang"] == r["lang_pred"] for r in found if r["doc_id"] >= 100)


def test_scores_do_not_depend_on_shards(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, " ".join(f"word{rng.randrange(60)}" for _ in range(20))) for i in range(30)]
    docs = [(i, f"before {text} after it all") for i, text in items]
    items.append((99, "Yes."))
    docs.append((99, "Yes. " * 10))
    docs = configure(spark).createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, benchmark_leaks.find_leaks(docs, items).collect()))
    assert {r[:2] for r in whole} >= {(i, i) for i in range(30)} and whole[-1][0] != 99
    monkeypatch.setattr(benchmark_leaks, "SHARD_ITEMS", 20)
    parts = sorted(map(tuple, benchmark_leaks.find_leaks(docs, items).collect()))
    assert [r[:2] for r in parts] == [r[:2] for r in whole]
    assert all(abs(a[2] - b[2]) < 1e-6 for a, b in zip(parts, whole))
    assert [r["item_id"] for r in benchmark_leaks.unsearched_items(items).collect()] == [99]


def test_lone_identifier_is_no_secret(spark):
    docs = configure(spark).createDataFrame([(1, "call getUserAccountById2AndName now")],
                                            "doc_id long, text string")
    assert secret_scan.scan(docs).first()["spans"] == []


def test_trained_texts_are_unescaped_one_by_one(spark):
    said = [("user", "a"), ("assistant", "ends in <"), ("user", "b"), ("assistant", "\\| begins")]
    turns = configure(spark).createDataFrame(
        [(c, i, role if c == 1 else "assistant", text) for c in (1, 2) for i, (role, text)
         in enumerate(said)], "conv_id long, turn int, role string, text string")
    rows = {r["conv_id"]: r for r in
            chat_format.read_back(chat_format.format_conversations(turns)).collect()}
    assert rows[1]["trained"] == "ends in <\\| begins"
    assert rows[1]["valid"] and not rows[2]["valid"]


def test_deciding_rule(spark):
    rows = [(1, 1), (2, 3), (3, 0), (4, 8)]
    entries = configure(spark).createDataFrame(rows, "doc_id long, failed long")
    found = dict(entries.select("doc_id", quality_rules.deciding_rule("v1")).collect())
    assert found == {1: "few_words", 2: None, 3: None, 4: "repeated_lines"}


def test_stages_keep_clashing_columns_and_decodable_tokens(spark, tmp_path):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "ba ri so ne tu".split() for b in "lo mi ka re".split()]
    rows = [(i, " ".join(rng.choices(words, k=80)) + "\nA line that all of them repeat.",
             "en", f"s{i}", 0.5, i) for i in range(12)]
    rows += [(20, rows[0][1] + " more", "en", "copy", 0.5, 3), (21, None, None, None, None, None)]
    docs = configure(spark).createDataFrame(
        rows, "doc_id long, text string, lang string, lang_pred string, score double, n_lines long")
    item = " ".join(rows[1][1].split()[10:40])
    spark.createDataFrame([(1, item)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (stages.identify_language, stages.drop_repeated_lines,
                  stages.drop_near_duplicates, stages.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "lang_pred", "score", "n_lines"]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == set(range(12)) - {1}
    assert all(r["lang_pred"] == f"s{i}" and r["n_lines"] == i for i, r in kept.items())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in stages.pack_sequences(spark, docs, str(tmp_path)).collect():
        ids = [int.from_bytes(r["ids"][i:i + 4], "little") for i in range(0, len(r["ids"]), 4)]
        assert ids == [*tokenizer.encode(kept[r["doc_id"]]["text"], add_special_tokens=False).ids, 0]
