"""The corpus operators against brute force on small rows, odd ones included.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re
from base64 import b32encode
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from txrisk.llm import (compression_quality, decontaminate, host_quality, language_mix, line_dedup, near_dedup, packing,
                        passage_dedup, token_counts, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, node long, window string"


def _prose(seed, words, vocabulary="the of house river green walks under stone light water seven birds".split()):
    pick = random.Random(seed)
    return " ".join(pick.choice(vocabulary) + pick.choice(["", "s", "er", "ly"]) for _ in range(words))


def _texts():
    base, passage = _prose(1, 300), _prose(2, 60)
    near = base.split()
    near[150] = "changed"
    lines = "first line here\nsecond line here\nthird line here"
    return [base, base, " ".join(near), f"{_prose(3, 80)} {passage} {_prose(4, 40)}", f"{_prose(5, 70)} {passage}",
            f"alpha\n{lines}\nbeta", f"gamma\n{lines}\ndelta", "a b " * 40, None, "", " \n\t ", "one two", "one two",
            "<|endoftext|> x  y\n \nz", "ñandú É 日本語 ½", "12 34 !!", _prose(6, 9000), f"{lines}\n{lines}"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "site", 0, "x", 1, "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, _prose(7, 90), None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def test_repeated_line_windows_go_and_first_ones_stay(spark, docs):
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(spark, docs).collect()}
    assert got[5]["text"] == _texts()[5] and got[5]["n_removed"] == 0
    assert got[6]["text"] == "gamma\ndelta" and got[6]["n_removed"] == 3
    assert got[17]["text"] == "" and got[17]["n_lines"] == 6
    assert got[8]["text"] is None and got[8]["n_lines"] == 0
    assert got[0]["found"] == "x" and got[0]["window"] == "y"


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(12)
    texts = ["\n".join(pick.choice(["a", "b", "c c", "", " "]) for _ in range(pick.randint(1, 12))) for _ in range(60)]
    seen, want = set(), []
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for at in range(max(1, len(lines) - 2)):
            window = tuple(lines[at:at + 3])
            if WORD.search("".join(window)):
                gone |= set(range(at, min(at + 3, len(lines)))) if window in seen else set()
                seen.add(window)
        want.append((i, "\n".join(x for at, x in enumerate(lines) if at not in gone), len(lines), len(gone)))
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    assert sum(r[3] > 0 for r in want) > 20
    assert _rows(line_dedup.remove_repeated_lines(spark, frame), "doc_id", "text", "n_lines", "n_removed") == sorted(want, key=repr)


def test_copies_of_texts_shorter_than_a_window_go(spark):
    texts = ["one line", "one line", "two\nlines", "two\nlines", "two", "two\nlines\n", "two\nlines\nmore", " ", " ", None, "one line"]
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    got = _rows(line_dedup.remove_repeated_lines(spark, frame), "doc_id", "text", "n_lines", "n_removed")
    gone = {1: 1, 3: 2, 10: 1}
    want = [(i, "" if i in gone else t, 0 if t is None else t.count("\n") + 1, gone.get(i, 0)) for i, t in enumerate(texts)]
    assert got == sorted([*want, want[0]], key=repr)


def test_repeated_passages_match_brute_force(spark, docs):
    unique = docs.dropDuplicates(["doc_id"]).where("doc_id is not null")
    seen, want = set(), []
    for doc_id, text in sorted((r["doc_id"], r["text"]) for r in unique.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()):
        words, covered = WORD.findall(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                covered.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        want.append((doc_id, len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest()))
    got = passage_dedup.remove_repeated_passages(spark, unique)
    assert _rows(got, "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(want, key=repr)


def test_host_rules_match_brute_force(spark, docs):
    def expected(text):
        words = WORD.findall(text or "")
        runs, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if runs[tuple(words[i:i + 3])] > 1:
                covered.update((i, i + 1, i + 2))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(covered), len(words) < 50 or 2 * len(covered) > len(words))

    want = sorted(((r["doc_id"], *expected(r["text"])) for r in docs.collect()), key=repr)
    assert _rows(host_quality.judge_by_host(spark, docs), "doc_id", *host_quality.MEASURES, "base_failed") == want


def test_a_host_of_mostly_failing_documents_loses_all(spark):
    rows = [(i, _prose(i, 100), "good") for i in range(40)] + [(100 + i, "short", "bad") for i in range(60)]
    rows += [(200, _prose(200, 100), "bad")]
    kept = host_quality.judge_by_host(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in kept.where("kept").collect()} == set(range(40))


def test_junk_and_short_texts_go(spark):
    # Junk made up for the test: symbols, repeated lines, too short and too long words.
    junk = [" ".join(f"{w}##" if i % 4 == 0 else w for i, w in enumerate(_prose(300, 100).split())),
            "\n".join([_prose(301, 60), *["menu"] * 3, *["home"] * 3]),
            " ".join(str(i) for i in range(90)), " ".join(f"{i:015d}" for i in range(60))]
    rows = [(i, _prose(i, 100), "good") for i in range(60)] + [(100 + i, t, "good") for i, t in enumerate(junk)]
    rows += [(200, "a short but proper text", "good"), (201, "a short but proper text", None), (202, "", "good")]
    rows += [(300 + i, _prose(i, 100), "mixed") for i in range(60)] + [(400 + i, junk[0], "mixed") for i in range(40)]
    rows += [(500, "a short but proper text", "mixed")]
    judged = host_quality.judge_by_host(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == {*range(60), *range(300, 360)}
    assert judged.where("kept and base_failed").isEmpty()


def test_words_end_at_ascii_white_space_alone(spark):
    texts = ["abc \u0085", "\u2028 a\u2029", " " * 200_000 + "x" + " " * 200_000 + "y", "a b c " * 30_000 + "a b"]
    judged = host_quality.judge_by_host(spark, spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)],
                                                                     "doc_id long, text string, source string"))
    assert _rows(judged, "doc_id", "n_words", "n_repeat_words") == [(0, 2, 0), (1, 2, 0), (2, 2, 0), (3, 90_002, 90_002)]


def test_languages_are_found_on_held_out_texts(spark):
    vocabularies = {"aa": "bada gado dabo gaba".split(), "bb": "miru riku kimu ruki".split()}
    rows = [(i, _prose(i, 40, vocabularies[lang]), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    rows += [(900, _prose(1, 60, vocabularies["aa"]) + " " + _prose(2, 30, vocabularies["bb"]), None), (901, "12 !!", None), (902, None, "aa")]
    got = {r["doc_id"]: r for r in language_mix.identify_languages(
        spark, spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:200])
    assert (got[900]["lang_pred"], got[900]["n_langs"]) == ("aa", 2) and 0.6 < got[900]["score"] < 0.73
    assert got[901]["lang_pred"] == got[902]["lang_pred"] == "und"
    assert all(r["held_out"] == (crc32(str(i).encode()) % 5 == 0) for i, r in got.items())


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(row["doc_id"], i, i * 2048, len(ids[i * 2048:][:2048]), crc32(ids[i * 2048:][:2048].tobytes()))
                 for i in range(-(-len(ids) // 2048))]
    packed = packing.pack_documents(spark, docs)
    assert _rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(want, key=repr)
    ends = {}
    for sequence, offset, length in sorted(tuple(r) for r in packed.select("sequence_id", "offset", "length").collect()):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048


def test_plan_places_every_piece_once():
    pick = random.Random(3)
    counts = dict(Counter(pick.randint(1, 100) for _ in range(5000)))
    free, placed = Counter(), Counter()
    for length, _, n, first, each, offset in packing.plan_sequences(dict(counts), 100).itertuples(index=False):
        placed[length] += n
        for i in range(n):
            free[first + i // each] += length
    assert placed == counts and max(free.values()) <= 100
    assert len(free) <= 1.03 * sum(k * v for k, v in counts.items()) / 100


def test_quality_scores_separate_junk_on_held_out_texts(spark):
    rows = [(i, _prose(i, 80) if i % 3 else " | ".join(_prose(i, 80).upper().split()), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, q) for i, _, q in rows), (900, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in compression_quality.score_quality(spark, docs, labels).collect()}
    held = [(got[i]["predicted"], q) for i, _, q in rows if got[i]["held_out"]]
    assert np.mean([p == q for p, q in held]) > 0.95 and 0 <= got[900]["score"] <= 1 and got[900]["score"] == got[901]["score"]


def test_long_labelled_texts_teach_quality_too(spark):
    rows = [(i, _prose(600 + i, 6000) if i % 2 else "buy now cheap !!! click $$$ " * 1500, i % 2) for i in range(20)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    assert min(len(r[1]) for r in rows) > compression_quality.SAMPLE_TEXT_CHARS
    got = {r["doc_id"]: r["predicted"] for r in compression_quality.score_quality(spark, docs, labels).collect()}
    assert got == {i: quality for i, _, quality in rows}


def test_only_the_commonest_languages_are_learned(spark):
    rows = [("aa", "alpha beta")] * 3 + [("bb", "gamma delta")] * 2 + [(f"stray{i}", "x") for i in range(9)]
    languages, table = language_mix.learn_languages(spark.createDataFrame(rows, "lang string, text string"), 2)
    assert languages == ["aa", "bb"] and table.shape == (2, language_mix.BUCKETS)


def test_a_corpus_without_languages_goes_on_whole(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


def test_leaks_are_found_in_any_order(spark):
    item = _prose(50, 40).split()
    rows = [(1, f"{_prose(51, 50)} {' '.join(item)} end"), (2, " ".join(item[20:] + ["between"] + item[:20]).upper()),
            (3, _prose(52, 200, ["other", "words", "only"])), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _rows(decontaminate.find_leaks(spark, docs, benchmark), "doc_id", "item_id", "matched_words") == [(1, 7, 40), (2, 7, 40)]
    assert decontaminate.find_leaks(spark, docs, benchmark.limit(0)).count() == 0


def _tiled_words(item, text):
    """Words of ``item`` that greedy string tiling covers, by trying all places for each tile."""
    free_item, free_text, covered = set(range(len(item))), set(range(len(text))), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n in free_item and b + n in free_text and item[a + n] == text[b + n]:
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best
        if n < decontaminate.TILE_WORDS:
            return covered
        free_item -= set(range(-a, n - a))
        free_text -= set(range(-b, n - b))
        covered += n


def test_leaks_match_brute_force(spark):
    pick = random.Random(8)
    opening = _prose(60, 8)
    items = [f"{opening} {_prose(300 + i, pick.randint(4, 40))}" for i in range(25)] + [opening, _prose(61, 5), "", None]
    texts = [None, "", opening, f"{opening} {_prose(62, 30)}"]
    for i in range(50):
        words = items[pick.randrange(25)].split()
        cut = sorted(pick.sample(range(len(words)), 2))
        parts = [words[:cut[0]], words[cut[0]:cut[1]], words[cut[1]:], _prose(400 + i, 12).split()]
        pick.shuffle(parts)
        texts.append(" ".join(sum(parts[:pick.randint(2, 4)], [])))
    want = []
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = (item or "").lower().split()
            if own and (n := _tiled_words(own, (text or "").lower().split())) and 2 * n >= len(own):
                want.append((d, str(i), n))
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(items)] + [("0", items[0])], "item_id string, text string")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert len(want) > 40
    assert _rows(decontaminate.find_leaks(spark, docs, benchmark), "doc_id", "item_id", "matched_words") == sorted(want, key=repr)


def test_rows_without_leaks_stay_as_they_are(spark):
    item = _prose(63, 30)
    rows = [(1, item, "a"), (1, item, "a"), (1, "other words", "b"), (None, f"x {item}", "c"), (None, None, None), (2, "", "d"), (2, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert _rows(decontaminate.without_leaks(spark, docs, benchmark), "*") == sorted(rows[2:3] + rows[4:], key=repr)
    assert len(_rows(decontaminate.find_leaks(spark, docs, benchmark), "doc_id")) == 3
    assert decontaminate.without_leaks(spark, docs.limit(0), benchmark).count() == 0


def test_items_with_a_common_opening_bring_no_pairs_about():
    spread = np.array([9000] * 4 + [1] * 32)
    assert decontaminate.telling_places(spread, 40, 0.5).min() >= 4


def test_token_counts_equal_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [(r["doc_id"], len((r["text"] or "").encode()), len(tokenizer.encode(r["text"] or "").ids)) for r in docs.collect()]
    assert _rows(token_counts.count_tokens(spark, docs), "doc_id", "n_bytes", "n_tokens") == sorted(want, key=repr)


def test_rare_shingles_find_all_links_among_texts_with_a_common_passage(spark):
    common = _prose(50, 120)
    texts = [f"{common} {_prose(100 + i, 90)}" for i in range(60)]
    texts += [text + " " + _prose(200 + i, 20 + 4 * i) for i, text in enumerate(texts[:12])]
    sets = near_dedup.shingle_sets(pa.array(texts))
    links = {(i, j) for j in range(len(sets)) for i in range(j)
             if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    members = spark.createDataFrame([(i, i, len(s)) for i, s in enumerate(sets)], "node long, component long, size long")
    shingles = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "node long, shingles binary")
    pairs = {tuple(r) for r in near_dedup.candidates_by_rare_shingles(spark, members, shingles).collect()}
    assert links and links <= pairs and len(pairs) < 100


def test_near_duplicates_share_the_smallest_id(spark, docs):
    got = {r["doc_id"]: r for r in near_dedup.find_near_duplicates(spark, docs).collect()}
    groups = {i: r["component_id"] for i, r in got.items() if r["component_id"] != i}
    assert groups == {1: 0, 2: 0, 12: 11}
    assert [got[i]["n_shingles"] for i in (8, 9, 10, 11)] == [0, 0, 0, 1] and got[9]["kept"]


def test_near_duplicates_match_brute_force(spark):
    pick = random.Random(13)
    texts = [_prose(500 + i, pick.choice([3, 8, 40, 120])) for i in range(15)]
    for _ in range(100):  # copies with some words changed, close to the least similarity on either side
        words = pick.choice(texts).split()
        for _ in range(pick.randint(0, 1 + len(words) // 35)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 6)}"
        texts.append(" ".join(words).upper() if pick.random() < 0.2 else " ".join(words))
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    group = [*range(len(texts))]
    for j in range(len(texts)):
        for i in range(j):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    want = [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    assert 20 < len(set(group)) < 100
    assert _rows(near_dedup.find_near_duplicates(spark, frame), "doc_id", "n_shingles", "component_id", "kept") == sorted(want, key=repr)


def test_one_row_of_each_group_of_near_duplicates_goes_on(spark):
    text, other = _prose(1, 300), _prose(2, 300)
    rows = [(1, text), (1, text), (1, text + " end"), (1, other), (2, text), (3, None), (3, None), (3, "!"), (None, text),
            (None, _prose(3, 300)), (None, _prose(3, 300))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, frame, "").collect()]
    first = [row for row in got if row in rows[:3]]
    assert len(first) == 1
    assert sorted(got, key=repr) == sorted([*first, (1, other), (3, None), (3, "!"), (None, rows[-1][1])], key=repr)


def test_archives_return_the_pages(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", None, "", "WARC/1.1\r\nWARC-Type: response\r\n\r\nx\r\n\r\n"]
    pages = spark.createDataFrame([(i, "http://a b\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_warc(pages, f"{tmp_path}/archive")
    first = {}
    want = []
    for i, h in enumerate(html):
        data = (h or "").encode()
        refers = first.setdefault(data, i)
        want.append((str(i), len(data), b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if refers == i else "revisit", None if refers == i else str(refers)))
    read = warc.read_warc(spark, f"{tmp_path}/archive")
    assert _rows(read, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want
    assert _rows(read.where("record_type = 'revisit'"), "page_id") == [("1",), ("3",)]


def test_archives_of_repeated_rows_missing_ids_and_no_pages(spark, tmp_path):
    schema = "page_id long, url string, html string"
    rows = [(2, "u", "a"), (2, "u", "a"), (3, "u", "a"), (None, "u", "a"), (None, None, "b"), (4, "u", "c")]
    warc.write_warc(spark.createDataFrame(rows, schema), f"{tmp_path}/odd")
    found = _rows(warc.read_warc(spark, f"{tmp_path}/odd"), "page_id", "record_type", "refers_to", "payload")
    assert found == sorted([*[("2", "response", None, b"a")] * 2, ("3", "revisit", "2", None), (None, "revisit", "2", None),
                            (None, "response", None, b"b"), ("4", "response", None, b"c")], key=repr)
    warc.write_warc(spark.createDataFrame([], schema), f"{tmp_path}/none")
    assert warc.read_warc(spark, f"{tmp_path}/none").count() == 0


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (line_dedup.remove_repeated_lines(spark, empty), passage_dedup.remove_repeated_passages(spark, empty),
                  host_quality.judge_by_host(spark, empty), language_mix.identify_languages(spark, empty),
                  packing.pack_documents(spark, empty), compression_quality.score_quality(spark, empty, labels),
                  token_counts.count_tokens(spark, empty), near_dedup.find_near_duplicates(spark, empty)):
        assert found.count() == 0


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, _prose(2, 60))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert {0, 5, 6, 7, 11, 16, None} <= ids and not ids & {1, 2, 3, 4, 8, 9, 10, 12, 15, 17}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids
