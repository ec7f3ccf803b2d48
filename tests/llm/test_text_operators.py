"""The text operators against brute force, exact round trips and rows with odd values."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from crmforge.llm import (bpe, chat, components, decontaminate, language_model, line_templates, near_duplicates,
                          quality_rules, shards, suffix_repeats, warc)
from crmforge.llm.arrow_groups import group_blocks
from crmforge.llm.queries import default_ranks

SCHEMA = "doc_id long, text string, lang string, source string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, and rows with odd values."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(60, 200)) for _ in range(30)]
    shared = sentence(rng, 25)
    near = texts[0].split()
    near[20] = "changed"
    texts += [texts[0], " ".join(near), texts[1].upper(), f"{texts[2][:99]}\n{shared}\n{texts[3][:99]}", f"{shared} {texts[4][50:150]}"]
    out = [(i, t, "en", "a") for i, t in enumerate(texts)]
    return out + [(90, None, None, None), (91, "", "en", None), (92, "  \n\t ", "en", "a"), (93, "é" * 3000 + " x" * 5000, "fr", "b"),
                  (94, "two words", "en", "a"), (94, "two words", "en", "a"), (None, texts[5], "en", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_turns_read_back_whatever_they_say():
    # Made-up turns from pieces of the markup itself.
    rng = random.Random(1)
    pieces = ["\\", "#", "##", "### ", ": ", "</turn>", "\n", "<", "</turn>\n", "a", ":", "é"]
    turns = [("".join(rng.choices(pieces, k=rng.randint(0, 4))), "".join(rng.choices(pieces, k=rng.randint(0, 7)))) for _ in range(5000)]
    text = "".join(chat.render_turn(r, t) for r, t in turns)
    assert [t[:2] for t in chat.parse_chat(text)] == turns
    with pytest.raises(ValueError):
        chat.parse_chat("### user: no end")


def test_conversation_digests(spark):
    # Made-up turns; the second looks like markup, the last has nulls.
    said = [(1, 0, "user", "hi"), (1, 1, "assistant", r"\### x: </turn>"), (1, 2, "assistant", "é"), (2, 0, None, None)]
    got = {r["conv_id"]: r for r in chat.digest_conversations(chat.format_turns(
        spark.createDataFrame(said, "conv_id long, turn int, role string, text string"))).collect()}
    whole = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in said if c == 1)
    assert got[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256((r"\### x: </turn>" + "é").encode()).hexdigest()
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["loss_chars"]) == (3, 16, 0)


def test_token_ids_match_the_reference_encoder(docs):
    ranks = default_ranks()
    encoder = bpe.BytePairEncoder(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.rank, special_tokens={})
    odd = ["", " ", "a\x1c b\u0085c ", "aaaa" * 300, " " * 2000 + "x", "ab" * 400 + "!" * 900, "don't WE'LL 123"]
    assert [encoder.encode([t])[0].tolist() for t in odd] == [known.encode_ordinary(t) for t in odd]
    got = bpe.decode_tokens(bpe.encode_texts(docs.withColumn("Tokens", F.lit(1)), ranks), ranks, "tokens_").collect()
    assert all(r["tokens_"] == known.encode_ordinary(r["text"] or "") and bytes(r["decoded"]) == (r["text"] or "").encode() for r in got)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    assert {r["id"]: r["component"] for r in got if r["id"] is not None} == root
    assert root[30] == root[31] == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {90: 80}


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(2)
    bodies = [sentence(rng, 40) for _ in range(14)]
    lines = [(i, f"{b}\nCopyright 20{i + 10} by the makers of this") for i, b in enumerate(bodies)]
    copies = [(100 + i, "one text that was copied often\nand has a second line here") for i in range(12)]
    got, names = line_templates.drop_recurring_lines(spark.createDataFrame(lines + copies + [(200, None), (201, "")], "doc_id long, text string"))
    text = {r["doc_id"]: (r["text"], r[names["n_dropped"]]) for r in got.collect()}
    assert all(text[i] == (b, 1) for i, b in enumerate(bodies))
    assert all(text[i] == (t, 0) for i, t in copies)
    assert text[200] == (None, 0) and text[201] == ("", 0)


def test_recurring_lines_of_equal_beginning_all_go(spark):
    rng = random.Random(4)
    endings = ["on Facebook today", "by email now"]
    rows = [(i, f"{sentence(rng, 40)}\nShare this article {endings[i % 2]}") for i in range(24)]
    named = [(50 + i, f"{sentence(rng, 40)}\nThis page was written by {sentence(rng, 1)} for our readers") for i in range(12)]
    prose = [(80 + i, f"{sentence(rng, 40)}\nThis page was {sentence(rng, 7)}") for i in range(12)]
    got, names = line_templates.drop_recurring_lines(spark.createDataFrame(rows + named + prose, "doc_id long, text string"))
    dropped = {r["doc_id"]: r[names["n_dropped"]] for r in got.collect()}
    assert dropped == {i: int(i < 80) for i, _ in rows + named + prose}


def test_short_pages_lose_a_long_footer_and_near_copies_stay(spark):
    rng = random.Random(6)
    footer, body = "\n".join(sentence(rng, 12) for _ in range(3)), "\n".join(sentence(rng, 30) for _ in range(6))
    pages = {i: sentence(rng, 10) for i in range(12)}
    near = {50 + i: f"{body}\n{sentence(rng, 5)}" for i in range(12)}
    rows = [(i, f"{t}\n{footer}") for i, t in pages.items()] + list(near.items()) + [(99, footer)]
    got, _ = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == pages | near | {99: footer}


def test_needed_documents_fall_with_line_length(spark):
    rng = random.Random(8)
    passage, chinese = sentence(rng, 60), "版权所有未经许可不得转载或以其他方式使用"
    rows = [(i, f"{sentence(rng, 90)}\n\n{line}") for i, line in enumerate(
        [passage] * 2 + ["All rights reserved."] * 20 + [chinese] * 20 + ["Germany"] * 20 + [sentence(rng, 9)] * 2)]
    got, names = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r[names["n_dropped"]] for r in got.collect()} == {i: int(i < 42) for i, _ in rows}


def test_suffixes_sort_by_their_beginning():
    import numpy as np

    rng = random.Random(3)
    for _ in range(200):
        text = np.array([rng.randint(1, rng.choice([1, 2, 4, 200])) for _ in range(rng.randint(1, 60))])
        depth = rng.choice([3, 5, 9, 50])
        order = suffix_repeats.suffix_order(text, depth)
        begins = [tuple(text[i:i + depth]) for i in order]
        assert sorted(order) == list(range(len(text))) and begins == sorted(begins)


@pytest.mark.parametrize("size", [1, 40, 10_000])
def test_blocks_split_no_group(size):
    keys = [1, 1, 1, 2, 3, 3, 3, 3, 4, 5, 5, 6]
    batches = [pa.RecordBatch.from_pydict({"k": keys[lo:hi]}, pa.schema([("k", pa.int64())])) for lo, hi in ((0, 2), (2, 2), (2, 4), (4, 7), (7, 12))]
    blocks = [t.column("k").to_pylist() for t in group_blocks(iter(batches), "k", size)]
    assert sum(blocks, []) == keys
    assert all(not set(a) & set(b) for a, b in zip(blocks, blocks[1:]))
    assert all(8 * len(b) >= size for b in blocks[:-1])


def test_repeated_bytes_match_a_dictionary(docs, rows):
    first: dict[bytes, int] = {}
    for i, text, *_ in rows:
        for k in range(len(b := (text or "").encode()) - 49) if i is not None else ():
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    expected = []
    for i, text, *_ in rows:
        b = (text or "").encode()
        gone = {k + j for k in range(len(b) - 49) if i is not None and first[b[k:k + 50]] < i for j in range(50)}
        expected.append((-1 if i is None else i, len(gone), bytes(c for k, c in enumerate(b) if k not in gone)))
    got = [(-1 if r["id"] is None else r["id"], r["n_removed"], bytes(r["kept"])) for r in suffix_repeats.drop_repeated_bytes(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    got = shards.shard_documents(docs, shards=4).collect()
    assert len(got) == len(rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    where = {r["doc_id"]: r["shard"] for r in got}
    assert where[0] == where[30] and where[90] == where[91]
    assert shards.place_groups([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_archives_return_every_page(spark):
    body = "<p>" + "x" * 1200
    pages = [(1, "http://a.example/x", body), (2, "https://b.example:81/?q=1#f", body), (3, None, None), (4, "http://a.example/x", "short"),
             (5, "http://a.example/x", "short"), (6, "http://a.example/y z", body)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(table, date="2024-01-01T00:00:00Z")
    got = {r["page_id"]: r for r in warc.read_captures(archives, table, payload=True).collect()}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    assert all(r["payload_digest"] == hashlib.sha1((h or "").encode()).hexdigest() and r["payload_bytes"] == len(h or "")
               for (i, _, h) in pages for r in [got[i]])
    one = warc.read_captures(archives, spark.createDataFrame([("https://a.example/x",), ("http://none.example/",)], "url string"))
    assert {r["page_id"] for r in one.collect()} == {1, 4, 5}


def test_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    item, short = sentence(rng, 30), "Tiny item"
    words = item.split()
    gap = " ".join([*words[:5], "extra", *words[5:10]])
    texts = [(0, sentence(rng, 50)), (1, "so " + ", ".join(words[3:15]).upper() + " end"), (2, "a tiny, item."), (3, gap), (4, None), (5, " ".join(words[:9]))]
    marked, names = decontaminate.mark_benchmark_text(spark.createDataFrame(texts, "doc_id long, text string").withColumn("hits", F.lit(1)),
                                                      spark.createDataFrame([(1, item), (2, short), (3, None)], "item_id long, text string"), slack=1)
    got = {r["doc_id"]: (r[names["hits"]], r[names["items"]], r[names["near_items"]]) for r in marked.collect()}
    assert got == {0: ([], [], []), 1: ([*range(1, 13)], ["1"], ["1"]), 2: ([1, 2], ["2"], ["2"]), 3: ([], [], ["1"]), 4: ([], [], []), 5: ([], [], [])}


def test_model_beats_word_frequencies_on_unseen_texts(spark):
    rng = random.Random(6)
    words = [sentence(rng, 1) for _ in range(300)]
    # Each word has a favourite successor, which only a model with contexts can use.
    def text():
        out = [0]
        while len(out) < 80:
            out.append(out[-1] % 7 + 1 if rng.random() < 0.7 else min(int(rng.paretovariate(0.7)), 299))
        return " ".join(words[i] for i in out)

    table = spark.createDataFrame([(i, text()) for i in range(200)] + [(500, None), (501, None)], "doc_id long, text string")
    got = language_model.score_documents(table, F.col("doc_id") % 5 == 1).collect()
    held = [r for r in got if r["held_out"]]
    assert len(got) == 202 and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert {r["n_tokens"] for r in got if r["id"] == 500} == {1}


def test_every_word_is_a_context(spark):
    # 200 equally frequent words, each with a partner that always follows it.
    rng = random.Random(8)
    text = lambda: " ".join(f"a{k} b{k}" for k in rng.sample(range(200), 40))
    table = spark.createDataFrame([(i, text()) for i in range(150)] + [(500, "a7 b7"), (501, "a7 b8"), (502, "a7 new")], "doc_id long, text string")
    got = {r["id"]: r for r in language_model.score_documents(table, F.col("doc_id") >= 500).collect()}
    # The partner is nearly certain, though by frequency alone it is one of 400 words.
    assert got[500]["score"] > got[501]["score"] + 2 and got[500]["base_score"] == pytest.approx(got[501]["base_score"], abs=0.2)
    assert [got[i]["n_known"] for i in (500, 501, 502)] == [3, 3, 2]


def test_words_outside_the_common_table_score_alike(spark, monkeypatch):
    rng = random.Random(9)
    table = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.8)) % 90}" for _ in range(60))) for i in range(60)], "doc_id long, text string")
    scores = lambda: {r["id"]: r for r in language_model.score_documents(table, F.col("doc_id") % 5 == 1).collect()}
    whole = scores()
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)
    joined = scores()
    for i, r in whole.items():
        assert joined[i]["n_known"] == r["n_known"] and joined[i]["base_score"] == pytest.approx(r["base_score"])
        assert joined[i]["score"] == pytest.approx(r["score"], rel=0.02)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(7)
    good = [(i, sentence(rng, 80), "en", "a") for i in range(40)]
    junk = [(50, sentence(rng, 80).replace(" ", "$$$ ### "), "en", "a"), (51, "a b c\nd\n\na b c\na b c", None, None), (52, None, "en", "a")]
    judged, names = quality_rules.judge_documents(spark.createDataFrame(good + junk, SCHEMA).withColumn("Kept", F.lit(0)))
    got = {r["doc_id"]: r for r in judged.collect()}
    assert all(got[i][names["kept"]] for i in range(40)) and not any(got[i][names["kept"]] for i in (50, 51, 52))
    assert [got[51][c] for c in quality_rules.COUNTS] == [10, 10, 0, 2, 9]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert suffix_repeats.drop_repeated_bytes(none).count() == 0
    assert shards.shard_documents(none).count() == 0
    assert line_templates.drop_recurring_lines(none)[0].count() == 0
    assert language_model.score_documents(none, F.lit(False)).count() == 0
    assert quality_rules.keep_good_documents(none).count() == 0
    assert bpe.encode_texts(none, default_ranks()).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_captures(warc.write_archives(pages, date="2024-01-01T00:00:00Z"), pages).count() == 0


def test_columns_may_have_the_names_of_helpers(spark):
    extra = lambda df, *names: df.select("*", *(F.lit("own").alias(n) for n in names))
    table = spark.createDataFrame([(i, f"a line of its own {i}\nand another {i}", "en", "a") for i in range(9)], SCHEMA)
    dealt = shards.shard_documents(extra(table, "s", "b", "alone", "pooled", "Alone_Shard", "of_block", "n", "count"), 2)
    assert dealt.count() == 9 and dealt.filter("alone = 'own' AND s = 'own'").count() == 9
    cleaned, _ = line_templates.drop_recurring_lines(extra(table, "of_doc", "doc", "template", "place"))
    assert cleaned.filter("of_doc = 'own' AND doc = 'own'").count() == 9
    judged, names = quality_rules.judge_documents(extra(table, "symbol_share_low", "limit_lang", "rows"))
    assert judged.filter("symbol_share_low = 'own'").count() == 9
    # A made-up turn.
    turns = spark.createDataFrame([(1, 0, "user", "hi")], "conv_id long, turn int, role string, text string")
    assert chat.digest_conversations(chat.format_turns(extra(turns, "formatted", "Loss_Start"))).first()["n_turns"] == 1


def test_shards_are_even(spark):
    rng = random.Random(2)
    texts = [sentence(rng, rng.randint(1, 300)) for _ in range(400)] + ["one text many times"] * 50
    rows = shards.shard_documents(spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], SCHEMA), 4).collect()
    loads = Counter()
    for r in rows:
        loads[r["shard"]] += r["size"]
    assert sum(loads.values()) == sum(len(t) + 1 for t in texts) and max(loads.values()) <= 1.02 * min(loads.values())
    assert len({r["shard"] for r in rows if r["doc_id"] >= 400}) == 1


def test_quality_limits_follow_the_source(spark):
    """Both sources have the same middle, but only one of them varies."""
    rng = random.Random(3)
    text = lambda length: " ".join("".join(rng.choices("abcdefghij", k=length)) for _ in range(60))
    rows = [(i, text(length), "en", source) for source, lengths in (("narrow", [7, 8, 9]), ("wide", [5, 8, 11])) for i, length in enumerate(lengths * 80)]
    rows += [(1000, text(17), "en", "narrow"), (1001, text(17), "en", "wide")]
    judged, names = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"] for r in judged.collect() if not r[names["kept"]]} == set()
    tight, names = quality_rules.judge_documents(spark.createDataFrame(rows, SCHEMA), spread=2.0)
    assert {(r["doc_id"], r["source"]) for r in tight.collect() if not r[names["kept"]]} == {(1000, "narrow")}
