"""The document operators on small made-up tables, against plain versions of the same work."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workforce.llm import line_dedup
from workforce.llm.decontamination import contaminated, drop_contaminated, edit_distance_within
from workforce.llm.line_dedup import drop_repeated_lines
from workforce.llm.ngram_join import drop_near_duplicates
from workforce.llm.packing import TOKENIZER_FILE, sequence_layout
from workforce.llm.storage import stored
from workforce.llm.toxicity import LETTERS, CharacterModel, _Reader, drop_toxic, toxicity_scores
from workforce.llm.training_order import permuted, read_slots, token_sequences, write_shards

DOCS = "doc_id long, text string, lang string, ids long"
PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


def table(spark, texts, schema=DOCS):
    return spark.createDataFrame([(k, t, "en", 1) for k, t in enumerate(texts)], schema)


def words(rng, n, size=400):
    return " ".join(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in (rng.randrange(size) for _ in range(n)))


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    setting, before = spark.conf.get(name), shuffled()
    table = stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "test")
    assert sorted(r["count"] for r in table.collect()) == [100] * 10
    assert shuffled() <= before and spark.conf.get(name) == setting


def test_repeated_lines_go_and_the_first_stays(spark):
    rng = random.Random(1)
    line = words(rng, 60)
    near = line.split()
    near[30] = "other"
    far = [w if k % 7 else "x" for k, w in enumerate(line.split())]
    texts = [f"short\n{line}\nown words of the first text", f"  {line.upper()} \nshort", " ".join(near) + "\n\nshort\n", " ".join(far), line, None, ""]
    df = table(spark, texts)
    kept = drop_repeated_lines(df)
    assert kept.columns == df.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: texts[0], 3: texts[3], 5: None, 6: ""}
    assert drop_repeated_lines(df.limit(0)).collect() == []


def test_many_lines_alike_are_not_paired_with_one_another(spark, monkeypatch):
    rows = []

    def counted(df, purpose, compression=None):
        rows.append(df.count())
        return stored(df, purpose, compression)

    def no_python(*args, **kwargs):
        raise AssertionError("lines are compared by DataFrame functions alone")

    monkeypatch.setattr(line_dedup, "stored", counted)
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", no_python)
    line = " ".join(f"word{i}" for i in range(50))
    kept = drop_repeated_lines(table(spark, [f"{line} ending{i}" for i in range(100)]))
    assert [r.doc_id for r in kept.collect()] == [0]
    # A line of 47 runs is joined by ten of them, while a hundred lines make 4,950 pairs.
    assert max(rows) <= 1000


def test_a_line_is_found_among_others_that_share_its_runs(spark):
    line = [f"word{i}" for i in range(24)]

    def parts(name):
        """Two lines that share all runs of ``line`` between them, neither of which is like it."""
        return [" ".join([*part, *(f"{name}{i}{k}" for i in range(10))]) for k, part in enumerate((line[:14], line[10:]))]

    texts = [*parts("before"), " ".join(line), *parts("between"), " ".join([*line, "more"])]
    assert sorted(r.doc_id for r in drop_repeated_lines(table(spark, texts)).collect()) == [0, 1, 2, 3, 4]


def test_repeated_lines_of_any_length_and_script_go(spark):
    chinese = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏闰余成岁律吕调阳云腾致雨露结为霜金生丽水玉出昆冈"
    texts = ["Read more\none\ttwo\tthree\tfour\tfive\tsix\n" + chinese, "new\nread  more \n\nONE two\tthree four five six", f"other\n{chinese}", f"last\n{chinese[:-1]}剑"]
    kept = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: "new\n", 2: "other", 3: "last"}


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(2)
    items = [(k, words(rng, n)) for k, n in enumerate((8, 15, 30, 60))] + [(8, "too short"), (9, None)]
    texts, expected = [None, "", words(rng, 900)], set()
    for item, text in items[:4]:
        parts = text.split()
        for _ in range(len(parts) // 10):
            parts[rng.randrange(len(parts))] = "changed"
        expected.add((len(texts), item))
        texts.append(f"{words(rng, 80)} {', '.join(parts).upper()}! {words(rng, 40)}")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {r.doc_id for r in drop_contaminated(table(spark, texts), benchmark).collect()} == {0, 1, 2}
    assert contaminated(table(spark, texts), benchmark.limit(0)).collect() == []


def test_short_passages_are_found_unchanged(spark):
    chinese = "人工智能的发展将会改变我们未来的生活方式和工作"
    items = [(k, " ".join(f"s{k}w{j}" for j in range(k))) for k in range(1, 8)] + [(8, "S2w0, s2w1"), (9, chinese), (10, "你好吗"), (11, "!?")]
    texts = [f"before {text} after" for _, text in items[:7]] + ["s3w0 s3w1", "s3w2 s7w0 s7w1", "早上" + chinese.replace("未来", "将来") + "了", "他说你好吗", "你好"]
    found = contaminated(table(spark, texts).coalesce(1), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {*((k - 1, k, 0) for k in range(1, 8)), (1, 8, 0), (9, 9, 1), (10, 10, 0)}


def test_edit_distance_to_the_closest_stretch():
    text = np.array([9, 1, 2, 3, 4, 5, 9], np.uint64)
    assert [edit_distance_within(np.array(p, np.uint64), text) for p in ([1, 2, 3], [1, 7, 3], [1, 3, 4], [7, 7])] == [0, 1, 1, 2]


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the tokenizer files")
def test_packing_and_shards_hold_every_token(spark, scratch):
    rng = random.Random(3)
    texts = [None, "", "It's a <b>, isn't It?..", words(rng, 5000), *(words(rng, rng.randrange(1, 900)) for _ in range(60))]
    tokenizer = Tokenizer.from_file(PATH)
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    df = table(spark, texts).repartition(4)
    rows = sequence_layout(df, PATH).collect()
    places = {}
    for r in rows:
        assert zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(places) <= 1 + -(-sum(map(len, ids.values())) // 4096)

    index = write_shards(token_sequences(df, PATH, 64), f"file://{scratch}/out", key=7, length=64, shard_sequences=50).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    back = read_slots(f"file://{scratch}/out", 0, len(index), 64, 50)
    tokens = np.concatenate([back[r.slot][: r.n_tokens] for r in index])
    assert sorted(tokens.tolist()) == sorted(i for x in ids.values() for i in x)
    assert write_shards(token_sequences(df.limit(0), PATH, 64), f"file://{scratch}/none", length=64).collect() == []
    assert os.listdir(f"{scratch}/none") == []


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000])
def test_keyed_permutation_reaches_every_slot_once(count):
    assert sorted(permuted(np.arange(count), count, 5)) == list(range(count))


def test_disguised_insults_are_found(spark):
    """The insults here are made up for the test."""
    rng = random.Random(5)
    texts, toxic = [], []
    for k in range(400):
        toxic.append(int(k % 4 == 0))
        texts.append(words(rng, 40) + (" blargo " + words(rng, 9) + " snufkit" if toxic[-1] else ""))
    texts += [words(rng, 30) + " bl4rg0 " + words(rng, 9) + " s n u f k i t ok", words(rng, 40), None, ""]
    labels = spark.createDataFrame([(k, t) for k, t in enumerate(toxic)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity_scores(table(spark, texts), labels).collect()}
    held = [k for k in range(400) if scores[k].held_out]
    assert held and all(scores[k].predicted == toxic[k] for k in range(400))
    assert [scores[k].predicted for k in range(400, 404)] == [1, 0, 0, 0]
    kept = drop_toxic(table(spark, texts), labels)
    assert kept.columns == ["doc_id", "text", "lang", "ids"] and kept.count() == 303
    assert toxicity_scores(table(spark, []), labels).collect() == []


def test_disguised_words_are_read_whole():
    """The insults here are made up for the test."""
    words = ["you", "are", "a", "blargo", "snufkit", "and", "the", "tree"] * 50
    code = {c: k for k, c in enumerate(LETTERS, 1)}
    counts = Counter()
    for word in words:
        letters = [0, 0, *(code[c] for c in word), 0]
        counts.update((x * (len(LETTERS) + 1) + y) * (len(LETTERS) + 1) + z for x, y, z in zip(letters, letters[1:], letters[2:], strict=False))
    model = CharacterModel(np.array(list(counts)), np.array(list(counts.values()), float))
    assert model.restore("$nufkit") == model.restore("$nufkit!") == model.restore("(snufkit!!") == ["snufkit"]
    assert model.restore("youareablargo", spaced=True) == ["you", "are", "a", "blargo"]
    assert model.restore("you-are-a-snufkit-and-a-bl4rg0-and-a-tree") == "you are a snufkit and a blargo and a tree".split()
    assert model.restore("snu" + "f" * 60 + "kit") == ["snufkit"]
    # Letters at the start of the next text do not belong to the run.
    hashed, doc, word = _Reader(model).features(pa.array(["y o u b l a r g o", "a tree", "blargo"]))
    blargo = hashed[word[doc == 2][0], 0]
    assert blargo in hashed[word[doc == 0], 0] and blargo not in hashed[word[doc == 1], 0]


def test_toxicity_reads_each_word_of_a_text_once():
    model = CharacterModel(np.zeros(0, np.int64), np.zeros(0))
    _, doc, word = _Reader(model).features(pa.array(["tree house tree tree", "house house"]))
    assert doc.tolist() == [0, 0, 1] and len(set(zip(doc, word, strict=True))) == 3


def test_filters_keep_columns_of_any_name_and_rows_without_id(spark):
    rng = random.Random(6)
    names = ["doc", "key", "line", "removed", "score", "predicted", "toxic", "item_id", "kept", "component_id", "n_links", "held_out"]
    text = words(rng, 50)
    rows = [(k, t, *names) for k, t in ((1, text), (2, words(rng, 50)), (3, None), (None, words(rng, 20)), (None, None))]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(1, 0), (2, 0), (None, 1)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([(5, words(rng, 30))], "item_id long, text string")
    for kept in (drop_toxic(df, labels), drop_repeated_lines(df), drop_near_duplicates(df), drop_contaminated(df, benchmark)):
        assert sorted(map(str, kept.collect())) == sorted(map(str, df.collect()))
