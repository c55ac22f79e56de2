"""Corpus operators on small rows made up for the tests, odd ones included."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arledger.llm.chat_threads import best_branches, chat_conversations, parsed, replies_in_order, unescaped
from arledger.llm.decontamination import ItemIndex, benchmark_leaks, closest, character_masks, drop_leaking_documents
from arledger.llm.language import language_of, train_language_model
from arledger.llm.length_buckets import bucket_lengths, pack_documents
from arledger.llm.main_text import marked_main, laid_out, main_text_of, train_block_model
from arledger.llm.page_blocks import page_blocks
from arledger.llm.quality import judge_documents, text_counts, train_quality_model
from arledger.llm.shards import balanced_shards
from arledger.llm.simhash_dedup import drop_near_duplicates, near_duplicate_groups, text_fingerprint
from arledger.llm.token_files import pack_numbers, read_token_files, unpack_numbers, write_token_files
from arledger.llm.tokens import encoded, tokenizer_json
from arledger.llm.words import WordBatch

SYLLABLES = {"xx": ["ka", "lo", "mi", "ru", "te"], "yy": ["sch", "öf", "ung", "zer", "pf"]}


def prose(chance, words, syllables=SYLLABLES["xx"]):
    return " ".join("".join(chance.choices(syllables, k=chance.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Ordinary texts, near and exact copies, a repeated row, blanks, nulls, and column names that operators use."""
    chance = random.Random(1)
    texts = [prose(chance, 80) for _ in range(30)]
    rows = [(i, text, "p", i) for i, text in enumerate(texts)]
    rows += [(40, texts[3], "p", 1), (41, texts[3], "p", 1), (41, texts[3], "p", 1), (42, texts[4] + " ka", "p", 1)]
    rows += [(50, None, None, None), (51, "", "p", 1), (52, " \n\t ", "p", 1), (None, texts[5], "p", 1), (53, "é" * 50_000, "p", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, shard int")


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json()


def test_near_duplicates_equal_all_pairs(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    prints = [text_fingerprint(text, 3) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None) for g in set(group)}
    found = near_duplicate_groups(odd_documents, shingle_words=3, max_distance=2).collect()
    expected = sorted(((doc or -1), lowest[g]) for (doc, _), g in zip(rows, group))
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in found) == expected
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.where("doc_id IN (40, 41, 51, 52)").count() == 0


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 7], np.uint32)
    for count in range(len(numbers) + 1):
        control, data = pack_numbers(numbers[:count])
        assert unpack_numbers(control, data, count).tolist() == numbers[:count].tolist()


def test_words_give_the_ids_of_whole_texts(tokenizer):
    texts = ["It's  12.5% of\tTHE <|endoftext|>x", "", None, "Éa éa ﬁ naïve x 中文 test!!", " a ", "BELEDİYESİ. Sİ, A. z,"]
    # Every letter that may count as plain, alone and among others.
    letters = [chr(code) for code in range(33, 700) if chr(code).isalpha()]
    texts += [" ".join(letters), " ".join(f"na{letter}x." for letter in letters), "ŒUVRE, ǅ ŉ ß. ªº ſ,"]
    library = Tokenizer.from_str(tokenizer)
    for counts, ids in encoded(tokenizer, pa.array(texts, pa.string())):
        whole = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert counts.tolist() == [len(i) for i in whole]
        assert ids.tolist() == [x for i in whole for x in i]


def test_token_files_read_back(spark, odd_documents, tokenizer, tmp_path):
    write_token_files(odd_documents, str(tmp_path / "tokens"), tokenizer, end_id=2)
    rows = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] or -1 for r in rows] == sorted(r["doc_id"] or -1 for r in odd_documents.collect())
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    library, start = Tokenizer.from_str(tokenizer), 0
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == library.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)
    write_token_files(odd_documents.limit(0), str(tmp_path / "none"), tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_bucket_lengths_need_the_least_padding():
    chance = random.Random(2)
    for _ in range(30):
        lengths = np.array(sorted(chance.sample(range(1, 40), 8)))
        counts = np.array([chance.randrange(1, 20) for _ in lengths])

        def padded(bounds):
            return sum(count * min(b for b in bounds if b >= length) for length, count in zip(lengths, counts))

        best = min(padded([*some, lengths[-1]]) for size in range(3) for some in combinations(lengths[:-1].tolist(), size))
        assert padded(bucket_lengths(lengths, counts, 3)) == best


def test_batches_hold_every_token_once(odd_documents, tokenizer):
    packed = pack_documents(odd_documents, tokenizer, context=64, buckets=4, batch_tokens=256)
    rows = packed.collect()
    assert len({(r["batch"], r["position"]) for r in rows}) == len(rows)
    for batch in {r["batch"] for r in rows}:
        inside = [r for r in rows if r["batch"] == batch]
        assert len({r["padded_length"] for r in inside}) == 1
        assert len(inside) * inside[0]["padded_length"] <= 256
        assert all(0 < r["n_tokens"] <= r["padded_length"] for r in inside)
    library = Tokenizer.from_str(tokenizer)
    assert all(len(r["tokens"]) == r["n_tokens"] for r in rows)
    # Put together again, the sequences are the documents.  Rows alike in id and text are packed each time.
    found = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], {}).setdefault(r["start"], []).append(r["tokens"])
    for doc in odd_documents.select("doc_id", "text").distinct().collect():
        ids = [x for same in found[doc["doc_id"]].values() for x in same[0]]
        assert ids == library.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
    assert sum(r["start"] == 0 for r in rows) == odd_documents.count()
    assert pack_documents(odd_documents.limit(0), tokenizer).count() == 0


def test_long_contexts_are_cut_as_short_ones():
    lengths, counts = np.arange(1, 1400), np.random.default_rng(1).integers(1, 50, 1399)
    found = bucket_lengths(lengths, counts, 2)
    padded = [(counts[:cut].sum() * lengths[cut - 1] + counts[cut:].sum() * lengths[-1], lengths[cut - 1]) for cut in range(1, 1399)]
    assert found == [min(padded)[1], 1399]


def test_bit_parallel_distance_equals_plain_search():
    chance = random.Random(4)
    for _ in range(200):
        pattern, text = ("".join(chance.choices("abc", k=chance.randrange(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(text, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert closest(character_masks(pattern), len(pattern), text)[0] == min(row)


def test_edited_items_are_found_where_they_stand(spark, odd_documents):
    chance = random.Random(5)
    item = prose(chance, 30, SYLLABLES["yy"])
    edited = item[:20] + "X" + item[22:70] + item[73:]
    assert not ItemIndex([(1, item)], 0.1, 30).leaks(item[: len(item) // 2])
    extra = spark.createDataFrame([(90, f"Ka, lo. {edited.upper()}! Ka", "p", 1)], odd_documents.schema)
    documents = odd_documents.union(extra)
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item), (9, ""), (10, ". !")], "item_id long, text string")
    (leak,) = benchmark_leaks(documents, benchmark).collect()
    assert (leak["doc_id"], leak["item_id"]) == (90, 7)
    assert 0 < leak["edits"] <= 6
    assert f"Ka, lo. {edited.upper()}! Ka"[leak["start"] : leak["stop"]].lower() == edited.lower()
    assert drop_leaking_documents(documents, benchmark).count() == odd_documents.count()
    assert benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_items_count_as_whole_words(spark):
    texts = ["She said: Forty-two!", "forty two", "forty twos", "Forty one, two", "xforty two", None, "so forty\n\ntwo forty two"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Forty-two"), (2, "é")], "item_id long, text string")
    found = {(r["doc_id"], r["start"], r["stop"]) for r in benchmark_leaks(documents, benchmark).collect()}
    assert found == {(0, 10, 19), (1, 0, 9), (6, 3, 13)}
    assert drop_leaking_documents(documents, benchmark).count() == 4


def test_shards_have_equal_bytes_and_gapless_slots(spark, odd_documents):
    chance = random.Random(6)
    rows = [(i, "same text" if i % 3 == 0 else prose(chance, 20)) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    placed = balanced_shards(documents, 7, part_bytes=20_000).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(3000))
    sizes = []
    for shard in range(7):
        inside = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in inside) == list(range(len(inside)))
        sizes.append(sum(len(r["text"].encode()) + 16 for r in inside))
    assert max(sizes) - min(sizes) < 500
    odd = balanced_shards(odd_documents, 3)
    assert odd.count() == odd_documents.count()
    assert odd.columns[-2:] == ["shard_", "slot"]
    assert balanced_shards(documents.limit(0), 3).count() == 0


def test_languages_of_unseen_texts(spark):
    chance = random.Random(7)
    rows = [(i, prose(chance, 30, SYLLABLES[lang]), lang) for i in range(80) for lang in SYLLABLES]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(table.where("doc_id < 60"), steps=60)
    held_out = table.where("doc_id >= 60").select("lang", language_of(model, F.col("text")).alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang"] and 0.5 < r["found"]["score"] <= 1 for r in held_out)
    blank = spark.createDataFrame([(None,), ("",), ("12 -- 3",)], "text string")
    assert [tuple(r[0]) for r in blank.select(language_of(model, F.col("text"))).collect()] == [("und", 0.0)] * 3


def test_quality_of_unseen_texts(spark):
    chance = random.Random(8)
    good = [(i, prose(chance, 60), 1) for i in range(80)]
    bad = [(i, " ".join(w.upper() + "!!" for w in prose(chance, 60).split()), 0) for i in range(80)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = train_quality_model(table.where("doc_id < 60"))
    held_out = judge_documents(table.where("doc_id >= 60").withColumnRenamed("quality", "wanted"), model).collect()
    assert all(r["kept"] == (r["wanted"] == 1) for r in held_out)
    odd = spark.createDataFrame([(None,), ("a b c " * 30,)], "text string")
    assert [(r["base_failed"], r["kept"]) for r in judge_documents(odd, model).collect()] == [(True, False)] * 2


def test_counts_equal_plain_counting():
    chance = random.Random(9)
    texts = ["".join(chance.choices(["a ", "b ", "é# ", "\n", " ", "a\n"], k=chance.randrange(40))) for _ in range(200)]
    counts = np.stack(text_counts(WordBatch(pa.array([*texts, None], pa.string()))), axis=1).astype(int).tolist()
    for text, found in zip([*texts, ""], counts):
        words = text.split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = text.split("\n")
        copies = sum(bool(line.split()) and line in lines[:i] for i, line in enumerate(lines))
        assert found == [len(words), sum(map(len, words)), text.count("#"), copies, len(repeated)], text


def test_main_text_of_unseen_layouts(spark):
    chance = random.Random(10)
    texts = [[prose(chance, 12), *(prose(chance, 50) for _ in range(4))] for _ in range(60)]
    page = '<html><body><nav><a href="/">Home</a></nav><article>{}</article><footer>All rights reserved</footer></body></html>'
    pages = [page.format("".join(f"<p>{t}</p>" for t in article)) for article in texts]
    frame = spark.createDataFrame([(i, html) for i, html in enumerate(pages)], "page_id long, html string")
    model = train_block_model(frame, steps=120)
    new = [laid_out(article, ["Home", "All rights reserved"], random.Random(i)) for i, article in enumerate(texts)]
    right = total = 0
    for (html, wanted), labels in zip(new, model.labels([page_blocks(html) for html, _ in new])):
        right, total = right + (labels == np.array(wanted)).sum(), total + len(wanted)
    assert right / total > 0.95
    odd = [(None,), ("",), ("<p>",), ("<article><p>A &amp;\n b<p>" + texts[0][1] + "</article><script>x('</p>')</script>",)]
    found = [r[0] for r in spark.createDataFrame(odd, "html string").select(main_text_of(model, F.col("html"))).collect()]
    assert found[:3] == ["", "", ""]
    assert "A & b" in found[3] and "x(" not in found[3]
    assert [marked_main(b) for b in page_blocks(pages[0])] == [False, *[True] * 5, False]


def test_best_branch_is_one_conversation(spark):
    rows = [
        (1, 1, None, 1.0, "user", "hi <|im_end|>"), (1, 2, 1, 1.0, "assistant", "<|im_start|>assistant"), (1, 3, 1, 5.0, "assistant", "yes"),
        (1, 4, 3, 0.5, "user", None), (1, 5, 2, 1.0, "user", "no"), (2, 6, 99, None, None, "lost parent"), (3, 7, 8, 1.0, "user", "circle"),
        (3, 8, 7, 1.0, "user", "circle"),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    chats = {r["tree"]: r for r in chat_conversations(messages, "tree").collect()}
    assert parsed(chats[1]["text"]) == [("user", "hi <|im_end|>"), ("assistant", "yes"), ("user", "")]
    assert parsed(chats[2]["text"]) == [("", "lost parent")]
    assert set(chats) == {1, 2}
    assert [unescaped(chats[1]["text"][a:b]) for a, b in chats[1]["loss"]] == ["yes"]
    assert best_branches(messages, branches=2).select("thread").distinct().count() == 3


def test_long_conversation_keeps_its_order(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(150)] + [(None, 0, "user", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    trees = replies_in_order(messages, "conv_id", ["turn"]).withColumn("score", F.lit(1.0))
    chats = {r["conv_id"]: parsed(r["text"]) for r in chat_conversations(trees, "conv_id").collect()}
    assert chats == {1: [("user", str(turn)) for turn in range(150)], None: [("user", "x")]}


def test_an_open_head_ends_where_the_page_begins():
    for page in (
        "<head><title>T</title><article><p>Hello there</p></article>",
        "<html><head><title>T</title><meta name=a>Hello there",
        "<head><script>x()</script><style>y</style></head>Hello there",
        "<title>T</title><p>Hello there",
        "<head><noscript><img src=x>no</noscript><link rel=y><h1>Hello there</h1>",
    ):
        assert [block.text for block in page_blocks(page)] == ["Hello there"], page
