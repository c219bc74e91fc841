"""Text operators against brute force, exact round trips and odd rows. All
texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (bpe, decontamination, language, language_model, quality, sequences, sharding, simhash, urls,
                            warc)
from ledgerlens.llm.components import connected_components
from ledgerlens.session import run_dir

VOCABULARIES = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, code string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 9))) for _ in range(4000)]


def prose(n, seed):
    own = random.Random(seed)
    return " ".join(own.choice(VOCABULARY) for _ in range(n))


BASE = prose(120, 1)
TEXTS = [BASE, BASE, BASE + " tail", None, "", " \n\t ", "one", "one two", "Ünï©ode 　 x\x1cy 漢字 <|endoftext|> it's",
         "same line here\nsame line here\n\nsame line here", "a b a b a b a b", "#*$ %&| <x>", prose(30_000, 2),
         "x" * 5000, *[prose(80, s) for s in range(3, 30)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], "s" if i % 2 else None, "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, BASE, "en", "s", None, None), rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_text_measures_match_brute_force(docs):
    for row in quality.measured(docs).collect():
        words = words_of(row["text"])
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in (row["text"] or "").split("\n") if words_of(x)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_quality_fences_follow_the_group_and_keep_ordinary_texts(spark):
    rows = [(i, prose(60, i) if i % 40 else " ".join(w + "$$" for w in prose(60, i).split()), "en", f"s{i % 2}", "", "")
            for i in range(400)]
    kept = quality.keep_good(spark.createDataFrame(rows, SCHEMA))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 40}


def test_quality_fences_follow_the_upper_tail_of_each_source(spark):
    def text(i, repeated):
        lines = [prose(8, 100 * i + n) for n in range(10)]
        return "\n".join([*lines[:10 - repeated], *lines[:1] * repeated])

    # A fifth of the songs repeat three of ten lines; among the news, one text does.
    songs = [(i, text(i, 3 * (i % 5 == 0)), "en", "songs", "", "") for i in range(200)]
    news = [(i, text(i, 3 * (i == 300)), "en", "news", "", "") for i in range(200, 400)]
    kept = quality.keep_good(spark.createDataFrame(songs + news, SCHEMA))
    assert {r["doc_id"] for r in kept.collect()} == {*range(400)} - {300}


def test_near_duplicate_groups_match_brute_force(docs):
    def brute(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.groups(docs).collect()
    rows = {r["doc_id"]: r for r in docs.collect()}
    codes = {k: brute(r["text"]) for k, r in rows.items()}
    assert len(found) == docs.count()
    assert all(r["code"] % (1 << 64) == codes[r["doc_id"]] for r in found)
    group = {c: c for c in codes.values()}
    for _ in group:
        group = {c: min(group[d] for d in group if (c ^ d).bit_count() <= 2) for c in group}
    least = {g: min(k for k, c in codes.items() if k is not None and group[c] == g) for g in group.values()}
    assert all(r["component_id"] == least[group[codes[r["doc_id"]]]] for r in found)
    assert simhash.keep_one_of_each(docs).count() == len(least)


def test_unrelated_texts_without_an_id_or_with_the_same_one_all_stay(spark):
    rows = [(None if i < 20 else 7, prose(80, 2000 + i), "", "", "", "") for i in range(40)]
    table = spark.createDataFrame([*rows, rows[3], rows[30]], SCHEMA)
    assert sorted(r["text"] for r in simhash.keep_one_of_each(table).collect()) == sorted(r[1] for r in rows)


def test_linked_codes_in_crowded_shards_are_all_found(spark):
    own = random.Random(3)
    codes = {own.getrandbits(20) for _ in range(300)}
    codes |= {c ^ (1 << own.randrange(64)) for c in list(codes)[:50]}
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    frame = spark.createDataFrame([(c,) for c in signed], "c long")

    def groups(links):
        group = {c: c for c in signed}

        def root(c):
            while group[c] != c:
                c = group[c]
            return c
        for a, b in links:
            group[root(a)] = root(b)
        return {frozenset(c for c in signed if root(c) == r) for r in map(root, signed)}

    want = groups((a, b) for a in signed for b in signed if ((a ^ b) % (1 << 64)).bit_count() <= 2)
    for crowded in (5, 50_000):
        assert groups(map(tuple, simhash.near_links(frame, crowded=crowded).collect())) == want


def test_bpe_equals_the_reference_tokenizer(docs):
    path = f"{VOCABULARIES}/word_bpe_49k.json"
    reference = Tokenizer.from_file(path)
    for row in bpe.round_trip(docs.withColumn("again", F.col("text")), path).collect():
        ids = reference.encode(row["again"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_sequence_files_give_back_every_document(spark, docs):
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    reference = Tokenizer.from_file(path)
    listed = sequences.write_sequences(docs, path, f"{run_dir(spark, 'test')}/sequences", end=2, length=64)
    found = sequences.read_documents(listed).orderBy("start").collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert [r["doc_id"] for r in found] == sorted([r["doc_id"] for r in docs.collect()], key=lambda k: -1 if k is None else k)
    start = 0
    for row in found:
        ids = [*reference.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_language_of_held_out_texts(spark):
    endings = {"aa": "ung", "bb": "ción", "cc": "ment"}
    rows = [(i, " ".join(w + endings[lang] for w in prose(40, i).split()), lang, "", "", "")
            for i, lang in enumerate(sorted(endings) * 40)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(table.filter("doc_id < 60"))
    found = language.identify(table.filter("doc_id >= 60"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 and not r["rejected"] for r in found)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0, True)
    assert model.predict("Съешь же ещё этих мягких французских булок, да выпей чаю " * 5)[2]


def test_language_sample_is_bounded_where_a_key_repeats(spark):
    """One key has most of the rows, with texts of a script that no other has."""
    hot = [(7, "жук " * 30 + str(i), "aa", "", "", "") for i in range(3000)]
    rest = [(i, prose(40, i), lang, "", "", "") for i, lang in enumerate(["aa", "bb"] * 60, 100)]
    table = spark.createDataFrame(hot + rest, SCHEMA)
    model = language.fit(table, per_language=50, centroids=2)
    again = language.fit(table.repartition(7), per_language=50, centroids=2)
    assert model.languages == ["aa", "aa", "bb", "bb"]
    assert np.allclose(model.centroids, again.centroids)
    # At most 100 texts: a trigram found in one of them has the highest weight.
    assert model.idf.max() <= np.log(101) + 0.1 + 1e-9


def test_components_match_a_plain_search(spark):
    """A node in the middle of half the links, a long chain, and small groups."""
    own = random.Random(9)
    links = [(500, n) for n in range(501, 800)] + [(n, n + 1) for n in range(1000, 1040)]
    links += [(own.randrange(2000, 2200), own.randrange(2000, 2200)) for _ in range(90)] + [(5, 5), (None, 6)]
    own.shuffle(links)
    near = {}
    for a, b in links:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [] if start in want else [start]
        while todo:
            node = todo.pop()
            if node not in want:
                want[node] = start
                todo += near[node]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in found) == sorted((n, r) for n, r in want.items() if n != r)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [(i, prose(30, 1000 + i).capitalize()) for i in range(40)]
    changed = items[3][1].split()
    changed[2:20:3] = ["otherwise"] * 6  # a paraphrase that keeps the answer
    texts = {0: prose(200, 1) + " " + items[1][1] + " " + prose(90, 2), 1: items[2][1], 2: " ".join(changed), 3: prose(500, 3), 4: None}
    table = spark.createDataFrame([(k, t, "", "", "", "") for k, t in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame([*items, (99, None), (98, "short one")], "item_id long, text string")
    found = decontamination.with_leaks(table, decontamination.index(benchmark, table)).collect()
    assert {r["doc_id"]: [x["item"] for x in r["leaks"]] for r in found} == {0: [1], 1: [2], 2: [3], 3: [], 4: []}
    assert {r["doc_id"] for r in decontamination.keep_clean(table, benchmark).collect()} == {3, 4}


def test_leaks_beside_rare_words_are_found_in_a_large_corpus(spark):
    # Many texts share the item's words, so each of them weighs little.
    common = VOCABULARY[:40]
    item = " ".join(common[:20])
    rows = [(i, " ".join(random.Random(i).sample(common, 40)), "", "", "", "") for i in range(3000)]
    leak = (-1, " ".join(f"rare{i}" for i in range(6)) + f" {item} " + " ".join(f"rare{i}" for i in range(6, 40)), "", "", "", "")
    table = spark.createDataFrame([*rows, leak], SCHEMA)
    found = decontamination.index(spark.createDataFrame([(5, item)], "item_id long, text string"), table)
    leaks = decontamination.with_leaks(table.filter("doc_id = -1"), found).first()["leaks"]
    assert [(x["item"], x["common"]) for x in leaks] == [(5, 1.0)]


def test_short_items_and_scripts_without_blanks_are_found(spark):
    items = [(1, "What is ozone?"), (2, "水在标准大气压下的沸点是多少摄氏度"), (3, "光合作用"), (4, "ประเทศไทยมีกี่จังหวัด"), (5, "ozone is")]
    texts = ["He asked: \"What is ozone?\" and left", "请问水在标准大气压下的沸点是多少摄氏度？答案", "植物的光合作用很重要", "ถามว่าประเทศไทยมีกี่จังหวัดครับ",
             "what was ozone", "水的光和作用"]
    table = spark.createDataFrame([(i, t, "", "", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = decontamination.index(spark.createDataFrame(items, "item_id long, text string"), table)
    leaks = {r["doc_id"]: [x["item"] for x in r["leaks"]] for r in decontamination.with_leaks(table, found).collect()}
    assert leaks == {0: [1], 1: [2], 2: [3], 3: [4], 4: [], 5: []}


def test_common_subsequence_matches_the_textbook_table():
    own = random.Random(1)
    for _ in range(50):
        a, b = ([own.choice("abcd") for _ in range(own.randint(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontamination.common_words(a, b) == table[-1][-1]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    # Two languages, told apart by the last letter of every word.
    rows = [(i, " ".join(w + "ao"[i // 5 % 2] for w in random.Random(i).choices(VOCABULARY[:300], range(300, 0, -1), k=200)),
             "", "", "", "") for i in range(200)]
    table = spark.createDataFrame([*rows, (200, None, "", "", "", "")], SCHEMA).withColumn("held", F.col("doc_id") % 5 == 0)
    found = {r["doc_id"]: r for r in language_model.scored(table, "held").collect()}
    counts = Counter(w for i, t, *_ in rows if i % 5 for w in [*t.split(), "\n"])
    assert found[1]["train_tokens"] == sum(counts.values()) and found[200]["n_tokens"] == 1
    base = sum(np.log10((counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(counts) + 1))) for w in [*rows[5][1].split(), "\n"])
    assert abs(found[5]["base_score"] - base) < 1e-6
    held = [r for r in found.values() if r["held_out"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in held) > 1.02 * sum(r["base_score"] for r in held)
    assert all(r["score"] < 0 for r in found.values())


def test_archives_round_trip_and_repeats_become_revisits(spark):
    html = ["<p>" + "é" * 80, "<p>" + "é" * 80, "short", "short", None, "a\r\n\r\nb" * 40]
    pages = spark.createDataFrame([(i, f"http://h/{i} x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    for version in (1, 2):
        root = f"{run_dir(spark, 'test')}/arc{version}"
        arcs = warc.write_arcs(pages, root, number="page_id", url="url", html="html", version=version)
        found = sorted(warc.read_warcs(warc.convert(arcs, root)).collect(), key=lambda r: r["url"])
        assert [r["payload_bytes"] for r in found] == [len((h or "").encode()) for h in html]
        if version == 2:  # version 1 has no field for the number
            assert [(r["record_type"], r["refers_to"]) for r in found] == [("response", None), ("revisit", 0)] + [("response", None)] * 4


def test_url_rules_and_terms(spark):
    cases = {"http://A.example.com/en/1": ("example.com/en/", "block"), "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
             "https://h.org/free-bets": (None, "block"), "https://h.org/freebets": (None, "allow"), "https://h.org/free": (None, "allow"),
             "https://casino.org?x": (None, "block"), "https://h.com": (None, "allow"), "no address": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in urls.judged(pages).collect()} == cases


def test_shards_are_even_and_mostly_stay(spark):
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 19) < 0.2 * 5003
    rows = sharding.placed(spark.range(1000), ["id"], names, 5003).collect()
    assert all(r["shard"] == names[before[r["slot"]]] for r in rows)


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality.keep_good(nothing).count() == simhash.keep_one_of_each(nothing).count() == 0
    assert language.keep_identified(nothing).count() == decontamination.keep_clean(nothing, benchmark).count() == 0
    assert bpe.tokenized(nothing).count() == 0
    assert language_model.scored(nothing.withColumn("held", F.lit(True)), "held").count() == 0
    listed = sequences.write_sequences(nothing, f"{VOCABULARIES}/byte_bpe_50k.json", f"{run_dir(spark, 'test')}/none", end=2)
    assert sequences.read_documents(listed).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs):
    for keep in (language.keep_identified, quality.keep_good, simhash.keep_one_of_each):
        assert keep(docs).columns == docs.columns
    assert zlib.crc32(b"7") % 4 == docs.filter("doc_id = 7").select(language.hashed_fold("doc_id", 4)).first()[0]


def test_fences_and_verdicts_match_brute_force(spark):
    own = random.Random(8)

    def text(i):
        words = prose(own.randint(60, 90), 3000 + i).split()
        if i % 9 == 0:  # symbols on a share of the words that differs between the sources
            words = [w + "#" * (j % (2 + i % 2 * 8) == 0) for j, w in enumerate(words)]
        lines = [" ".join(words[a:a + 10]) for a in range(0, len(words), 10)]
        return "\n".join(lines + lines[:i % 7 // 3])

    rows = [(i, text(i), "en", f"s{i % 2}", "", "") for i in range(600)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r for r in quality.judged(table).collect()}
    assert len({r["duplicate_line_rate_fence"] for r in found.values()}) > 1 or len({r["word_length_fence"] for r in found.values()}) > 1
    for source in (0, 1):
        group = [r for i, r in found.items() if i % 2 == source]
        for name, margin in quality.MARGIN.items():
            # A sketch is right within about two hundredths of the ranks.
            def fence(shift):
                rates = np.sort([r[name] for r in group])
                middle, upper, tail = (rates[min(len(rates) - 1, max(0, int((q + shift) * len(rates))))]
                                       for q in (0.5, 0.75, quality.TAIL[name]))
                return middle + margin + max(4 * (upper - middle), min(quality.TAIL_GAP[name], 3 * (tail - middle)))
            low, high = fence(-0.02), fence(0.02)
            slack = 0.2 * abs(high) + 1e-9
            assert min(low, high) - slack <= group[0][f"{name}_fence"] <= max(low, high) + slack
    for r in found.values():
        failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        assert r["base_failed"] == failed
        assert r["kept"] == (not failed and all(r[n] <= r[f"{n}_fence"] for n in quality.MARGIN))


def test_sequences_are_reached_by_number(spark, docs):
    path = f"{VOCABULARIES}/byte_bpe_50k.json"
    listed = sequences.write_sequences(docs, path, f"{run_dir(spark, 'test')}/numbered", end=2, length=4)
    for row in listed.collect():
        stored = pa.ipc.open_file(pa.memory_map(row["file"].removeprefix("file:")))
        ids = np.concatenate([b.column("ids").flatten().to_numpy() for b in map(stored.get_batch, range(stored.num_record_batches))])
        count = len(ids) // 4
        assert count == -(-row["tokens"] // 4)
        for number in {0, count // 2, count - 1, min(256, count - 1)}:
            found, mask = sequences.sequence(stored, number)
            assert found.tolist() == ids[4 * number:4 * number + 4].tolist()
            assert mask.sum() == min(4, row["tokens"] - 4 * number)


def test_revisits_name_the_record_they_refer_to(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "<p>" + "x" * 200) for i in (4, 2, 9)] + [(None, None, None), (2, "http://h/2", "y")],
                                  "page_id long, url string, html string")
    root = f"{run_dir(spark, 'test')}/revisits"
    listed = warc.convert(warc.write_arcs(pages, root, number="page_id", url="url", html="html"), root)
    records = [h for r in listed.collect() for h, _ in warc.warc_records(open(r["file"].removeprefix("file:"), "rb"))]
    first = next(h for h in records if h["WARC-Target-URI"] == "http://h/2" and int(h["Content-Length"]) > 100)
    revisits = [h for h in records if h["WARC-Type"] == "revisit"]
    assert len(records) == 5 and len(revisits) == 2
    assert {(h["WARC-Refers-To"], h["WARC-Refers-To-Target-URI"]) for h in revisits} == {(first["WARC-Record-ID"], "http://h/2")}


def test_shards_of_odd_and_empty_tables(spark, docs, nothing, tmp_path):
    docs.unionByName(docs).write.parquet(f"{tmp_path}/a/documents.parquet")
    found = sharding.document_shards(spark, f"{tmp_path}/a").collect()
    assert Counter(r["doc_id"] for r in found) == Counter(2 * [r["doc_id"] for r in docs.collect()])
    assert len({(r["slot"], r["shard"]) for r in found if r["doc_id"] == 0}) == 1
    nothing.write.parquet(f"{tmp_path}/b/documents.parquet")
    assert sharding.document_shards(spark, f"{tmp_path}/b").collect() == []


def test_word_for_word_items_among_others_are_all_found(spark):
    own = random.Random(12)
    items = [(i, prose(own.randint(8, 50), 5000 + i)) for i in range(200)]
    texts = [" ".join(prose(own.randint(0, 30), 7000 + 20 * t + k) + " " + items[i][1] for k, i in enumerate(chosen))
             for t, chosen in enumerate(own.sample(range(200), 10) for _ in range(20))]
    table = spark.createDataFrame([(t, x, "", "", "", "") for t, x in enumerate(texts)], SCHEMA)
    found = decontamination.with_leaks(table, decontamination.index(spark.createDataFrame(items, "item_id long, text string"), table))
    for r in found.collect():
        inside = {i for i, text in items if text in r["text"]}
        assert len(inside) >= 10 and {x["item"] for x in r["leaks"]} == inside


def test_url_verdicts_match_brute_force_over_the_whole_address(spark):
    def brute(url):
        words = re.findall(r"[^\W_]+", url.split("://", 1)[1].lower().replace("%6f", "o"))
        return "block" if sum(urls.VOCABULARY.get(w, 0) for w in {*words}) >= urls.LIMIT else "allow"

    own, words = random.Random(2), [*urls.VOCABULARY, *VOCABULARY[:150]]
    cases = [f"https://{own.choice(words)}-{own.choice(words)}.org/{own.choice(words)}?q={own.choice(words)}#{own.choice(words)}"
             for _ in range(300)] + ["http://h.org/?q=p%6Frn", "http://h.org/" + "a/" * 50_000 + "casino", "http://h.org/casinox"]
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    assert {r["url"]: r["verdict"] for r in urls.judged(pages).collect()} == {u: brute(u) for u in cases}
    assert urls.judged(pages.limit(0)).collect() == []
    assert set(urls.read_vocabulary(categories=["lending"])) < set(urls.VOCABULARY)
