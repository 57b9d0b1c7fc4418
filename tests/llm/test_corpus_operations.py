"""Each text-corpus operation against a brute-force version, a round trip or labels.

All texts, secrets, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlogkit.llm import (
    decontamination, embedding_links, jaccard_join, language_id, packing, repeated_passages, secret_scan, site_style, textops, toxicity, web_archive,
)
from adlogkit.session import scratch_path

DOCS = "doc_id long, text string, lang string, n_chars long, score double, class_id string"


def docs_of(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, len(t or ""), None, "x") for i, t in zip(ids, texts, strict=True)], DOCS)


def words(rng, n, kinds=5000):
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def groups_by_hand(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_similar_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one two", "One  TWO", "one two three"]
    for _ in range(6):
        base = words(rng, 60)
        for edits in range(7):
            w = list(base)
            for _ in range(edits):
                w[rng.randrange(len(w))] = "edited"
            texts.append(" ".join(w))
    got = jaccard_join.similar_groups(docs_of(spark, texts)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == groups_by_hand(texts)


def test_classes_meet_only_where_enough_is_left_to_share(spark):
    # Made-up sets of 100 n-grams: 0 and 1 first share their 16th, 2 and 3 their first.  A link needs 86.
    prefixes = {0: range(26), 1: [*range(100, 115), *range(15, 26)], 2: range(200, 226), 3: range(200, 226)}
    entries = spark.createDataFrame(
        [(token, c, c, 100, pos, pos) for c, tokens in prefixes.items() for pos, token in enumerate(tokens)],
        "token long, grp long, class_id long, n int, pos int, before long",
    )
    met = [tuple(r) for r in jaccard_join._meetings(entries, jaccard_join.SIMILARITY).collect()]
    assert met == [(2, 3)] * 15


def test_hashing_takes_little_memory_however_large_the_batch():
    column = pa.array(["some made-up words " * 500] * 1000)
    tracemalloc.start()
    assert sum(1 for _ in textops.shingle_sets(column, 5)) == 1000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_one_row_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    docs = docs_of(spark, [text, text, text + " ", None, "other words"], [7, 3, 3, None, None])
    kept = jaccard_join.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, (r.text or "").strip()) for r in kept.collect()) == [(-1, ""), (-1, "other words"), (3, text)]
    assert jaccard_join.keep_representatives(docs.limit(0)).count() == 0


def test_contaminated_documents_are_found_in_any_order(spark):
    rng = random.Random(2)
    item = words(rng, 40)
    half = item[20:] + words(rng, 30) + item[:20]
    texts = [" ".join(words(rng, 50) + item), ", ".join(half).upper(), " ".join(item[:15]), None, "", " ".join(words(rng, 9000))]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    found = decontamination.find_contaminated(docs_of(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found) == [(0, 1, 1.0, 1), (1, 1, 1.0, 2)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs_of(spark, texts), bench).collect()) == [2, 3, 4, 5]
    assert decontamination.find_contaminated(docs_of(spark, texts), bench.limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [None, "", "  two  blanks\n\n and  more ", "don't <|endoftext|>", "<|endoftext|> <|endoftext|>  x<|endoftext|><|endoftext", *(" ".join(words(rng, n)) for n in (5, 900, 4000))]
    rows = packing.pack_documents(docs_of(spark, texts)).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == k)
        cut = packing.cut(len(ids), 2048)
        assert pieces == [(n, s, m, zlib.crc32(np.array(ids[s : s + m], "<u4").tobytes())) for n, (s, m) in enumerate(cut)]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packing.pack_documents(docs_of(spark, [])).count() == 0


def test_local_search_empties_bins():
    # Best fit leaves three bins here; two hold everything.
    bins = packing.improve([[0, 1], [2, 3], [4]], [6, 2, 5, 3, 4], 10)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(5))
    assert len(packing.best_fit([], 10)) == 0


@pytest.mark.parametrize("seed", range(3))
def test_repeats_are_removed_byte_by_byte(spark, seed):
    rng, size = random.Random(seed), 40
    passages = ["".join(rng.choice("abcé ") for _ in range(90)) for _ in range(3)]
    texts = [None, "", "short", passages[0], passages[0], "xy" * 60]
    texts += [f"{''.join(rng.choice('defgh') for _ in range(50))}{rng.choice(passages)[rng.randrange(30):]}{k}" for k in range(12)]
    data = [(t or "").encode() for t in texts]
    times = {}
    for d in data:
        for i in range(len(d) - size + 1):
            times[d[i : i + size]] = times.get(d[i : i + size], 0) + 1
    want = []
    for k, d in enumerate(data):
        gone = set()
        for i in range(len(d) - size + 1):
            if times[d[i : i + size]] > 1:
                gone.update(range(i, i + size))
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        want.append((k, len(d), len(gone), sum(i - 1 not in gone for i in gone), kept))
    got = repeated_passages.remove_repeats(docs_of(spark, texts), size).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == want


def test_a_passage_in_very_many_texts_is_dealt_to_many_merges(spark, monkeypatch):
    rng, size = random.Random(9), 40
    shared = "".join(rng.choice("abcdefgh") for _ in range(39))
    # The shared text alone is too short; with "x" behind it, it is a repeat.
    texts = [f"{''.join(rng.choice('ijklmnop') for _ in range(45))}{shared}{'x' if k % 10 == 0 else chr(0x4E00 + k)}{k:050d}" for k in range(400)]
    data = [t.encode() for t in texts]
    times = {}
    for d in data:
        for i in range(len(d) - size + 1):
            times[d[i : i + size]] = times.get(d[i : i + size], 0) + 1
    want = []
    for k, d in enumerate(data):
        gone = {j for i in range(len(d) - size + 1) if times[d[i : i + size]] > 1 for j in range(i, i + size)}
        want.append((k, bytes(b for i, b in enumerate(d) if i not in gone)))
    monkeypatch.setattr(repeated_passages, "ANCHOR_BYTES", 2000, raising=False)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 2000)

    def small_merges(size, make=repeated_passages._merge_part):
        def run(table):
            assert sum(np.frombuffer(m, "<i8").reshape(-1, 3)[:, 2].sum() for m in table.column("segments").to_pylist()) < 12000
            return make(size)(table)

        return run

    monkeypatch.setattr(repeated_passages, "_merge_part", small_merges)
    got = repeated_passages.remove_repeats(docs_of(spark, texts), size).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == want


def test_segments_of_a_very_frequent_anchor_are_spread_over_tasks(spark):
    rows = spark.range(0, 40_000, 1, 8)
    # Made-up segments: nine in ten have one anchor, and those of the last thousand occur once.
    anchor = F.when(F.col("id") >= 39_000, F.col("id")).when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(-1)
    found = rows.select(anchor.alias("anchor"), *(F.xxhash64("id", F.lit(c)).alias(c) for c in repeated_passages._SEGMENT[1:]))
    skew = "spark.sql.adaptive.skewJoin.skewedPartition"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", f"{skew}ThresholdInBytes": "64k", f"{skew}Factor": "1.5"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        recurring = repeated_passages._recurring(found)
        kinds = repeated_passages._kinds(recurring)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert recurring.count() == kinds.count() == 39_000
    for table in (recurring, kinds):
        assert max(r["count"] for r in table.groupBy(F.input_file_name()).count().collect()) < 39_000 / 4


def test_archives_round_trip(spark):
    same = "<p>é</p>" * 200
    pages = [(1, "http://www.b.org/x?q=1", same), (2, None, None), (5, "https://a.com/", same), (3, "http://a.com/\r\nevil: 1", "WARC/1.1\r\n\r\n"), (None, "http://a.com", same), (5, "https://a.com/", same)]
    folder = scratch_path(spark, "warc-test")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = web_archive.read_archives(spark, folder).orderBy("range_no", "position").collect()
    payload = {p[0]: (p[2] or "").encode() for p in pages}
    assert len(rows) == len(pages)
    for r in rows:
        data = payload[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, None) else ("response", None))
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(((f"k{rng.randrange(5)}", "t", rng.choice([None, 1, 2]), "", 0, "", None, str(i), j) for j in range(rng.randrange(6))), key=web_archive.sort_key) for i in range(k)]
        assert list(web_archive.merge_runs(runs)) == sorted((x for r in runs for x in r), key=web_archive.sort_key)


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((120, 16))
    x[40:80] = x[:40] + rng.standard_normal((40, 16)) * 0.15
    x[80] = x[3]
    x[81] = 2 * x[3]
    rows = [(i, [float(np.float32(c)) for c in v]) for i, v in enumerate(x)]
    odd = [(200, None), (201, []), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] * 16), (205, [1.0] * 3)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_links.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    u = np.array([v for _, v in rows])
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    root = np.arange(len(u))
    for _ in u:
        root = np.array([root[near[i]].min() for i in range(len(u))])
    assert got == {i: (int(near[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(u))} | {i: (0, i, True) for i, _ in odd}


def test_linked_vectors_across_cells_and_blocks_equal_brute_force(spark, monkeypatch):
    for name, value in (("CELL_VECTORS", 40), ("OWN_BLOCK", 16 * 30), ("MET_BLOCK", 16 * 100)):
        monkeypatch.setattr(embedding_links, name, value)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((150, 16)).repeat(4, axis=0)
    # The last group is a large one of near copies.
    x = np.concatenate([centres, rng.standard_normal((1, 16)).repeat(200, axis=0)])
    x = (x + rng.standard_normal(x.shape) * 0.3).astype(np.float32).astype(np.float64)
    got = embedding_links.linked_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"))
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert {r.vec_id: r.n_links for r in got.collect()} == dict(enumerate(((u @ u.T >= 0.9).sum(1) - 1).tolist()))


def test_vectors_are_sent_to_few_tasks(spark, monkeypatch):
    def count_rows(*_):
        return lambda table: pa.table({"key": [0], "links": [table.num_rows], "root": [0]})

    monkeypatch.setattr(embedding_links, "_compare", count_rows)
    vectors = np.random.default_rng(9).standard_normal((20_000, 64))
    classes = spark.createDataFrame(pd.DataFrame({"key": range(20_000), "copies": 1, "vector": vectors.tolist()}), "key long, copies long, vector array<float>")
    assert embedding_links._links_of_size(classes, 0.9).agg(F.sum("links")).first()[0] < 10 * 20_000


def test_languages_of_held_out_documents(spark):
    syllables = {"aa": "ka to mi ra", "bb": "sch ung lich ber", "cc": "ción ado mente ñ"}
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choice(syllables[c].split()) for _ in range(3)) for _ in range(rng.randrange(3, 60))), c) for i, c in enumerate(list(syllables) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train(docs.where(~language_id.held_out()))
    got = language_id.identify(docs.unionByName(spark.createDataFrame([(900, None, None), (901, "12 !?", "aa")], docs.schema)), models).collect()
    names = {i: c for i, _, c in rows} | {900: "und", 901: "und"}
    assert all(r.lang_pred == names[r.doc_id] and 0 <= r.score <= 1 for r in got)
    none = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs.limit(2), none).collect()} == {"und"}


def test_toxicity_from_labels(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, 40, 300) + ["vileword"] * (i % 5 == 0)), int(i % 5 == 0), 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    chain = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic", "quality"), ["quality", "toxic"])
    got = toxicity.classify(docs.select("doc_id", "text").unionByName(spark.createDataFrame([(900, None)], "doc_id long, text string")), chain)
    assert [r.toxic for r in got.orderBy("doc_id").collect()] == [i % 5 == 0 for i in range(400)] + [False]
    untrained = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").limit(0), ["toxic"])
    assert not any(r.toxic for r in toxicity.classify(docs.select("doc_id", "text"), untrained).collect())


def test_secrets_and_masks(spark):
    # Invented credentials.
    rng = random.Random(8)
    random_keys = ["".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(44)) for _ in range(20)]
    texts = ["é password = 'hunter22' x", "token:abc token:token:abcdefgh", "AKIA" + "Q7" * 8 + " AKIAshort", "0123456789abcdef" * 2, None, "", "ordinary wordwordwordwordwordword/path"]
    texts += [f"key {k} end" for k in random_keys]
    rows = {r.doc_id: r for r in secret_scan.find_secrets(docs_of(spark, texts)).collect()}
    assert [rows[k].base_spans for k in range(7)] == ["assign:2:22", "", "access:0:20", "hex:0:32", "", "", ""]
    assert rows[6].spans == "" and sum(rows[7 + k].spans == "random:4:48" for k in range(20)) >= 18
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(docs_of(spark, texts)).collect()}
    assert masked[0].text == "é [secret]' x" and masked[0].n_chars == len(masked[0].text) and masked[4].text is None


def test_random_keys_of_every_encoding_are_found(spark):
    # Invented keys.
    rng = random.Random(12)
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"base36": small + digits, "base32": small + "234567", "capitals": small.upper() + digits, "base62": small + small.upper() + digits, "base64": small + small.upper() + digits + "+/"}
    keys = [(f"{name} {n}", "".join(rng.choices(letters, k=n))) for name, letters in alphabets.items() for n in (64, 128) for _ in range(30)]
    keys += [("uuid", str(uuid.UUID(int=rng.getrandbits(128), version=4))) for _ in range(30)]
    found = {}
    for r in secret_scan.find_secrets(docs_of(spark, [f"see {k} end" for _, k in keys] + ["-" * 40, "abcd" + "-" * 40])).collect():
        if r.doc_id < len(keys):
            name, key = keys[r.doc_id]
            found[name] = found.get(name, 0) + (r.spans == f"random:4:{4 + len(key)}")
        else:
            assert r.spans == ""
    assert min(found.values()) >= 21, found


def test_main_text_of_pages(spark):
    article = "<article><header><h1>T &amp; t</h1></header><p>One<br>two <b>three</b></p><p>four<aside>no</aside><div class='ad-box'>no</div><ul><li>five<li>six</ul><section class=comments><p>no</p></section></article>"
    page = f"<html><head><title>no</title><script>var a='</p>';</script></head><body><nav>no</nav><!-- no -->{article}<footer>no</footer>"
    assert site_style.main_text(page) == "T & t\n\nOne two three\n\nfour\n\nfive\n\nsix"
    # A branch that repeats over a host's pages is cut although nothing names it.
    rows = [(i, "http://h.example/a", f"<article><p>text {i}</p><div class=x9>Read us daily</div></article>") for i in range(8)]
    rows += [(8, None, None), (9, "no host", ""), (10, "http://one.example", "<div class=x9>Read us daily</div>")]
    got = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"text {i}" for i in range(8)} | {8: "", 9: "", 10: "Read us daily"}


def test_names_and_forms_do_not_cut_an_article(spark):
    paper = "<article><h2 id='related-work'>Work</h2><p>a</p><section id='discussion'><p>long talk</p></section></article>"
    assert site_style.main_text(paper) == "Work\n\na\n\nlong talk"
    assert site_style.main_text(f"<body><form id=f><nav>no</nav><div class=search>no</div>{paper}</form>") == "Work\n\na\n\nlong talk"
    assert site_style.main_text("<body><form><p>A whole page of text</p></form><div class=ad>no</div>") == "A whole page of text"
    assert site_style.main_text("<article><p>one <span id=search>two</span> three</p></article>") == "one two three"
    # The host's pages tell a chapter from a box that repeats.
    html = "<article><p>text {0}</p><div class=discussion><p>points {0}</p></div><form><p>Join us</p></form></article>"
    rows = [(i, "http://h.example/a", html.format("abcdefgh"[i])) for i in range(8)]
    got = site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"text {c}\n\npoints {c}" for i, c in enumerate("abcdefgh")}


def test_comments_and_forms_are_cut_inside_articles(spark):
    # Comments differ from page to page, as articles do.
    html = "<article><p>text {0}</p><section class=comments><p>reader {0}</p></section><section id=comments-on-law><p>chapter {0}</p></section></article>"
    rows = [(i, "http://h.example/a", html.format("abcdefgh"[i])) for i in range(8)]
    rows.append((8, "http://one.example/", "<article><p>A whole story</p><form><p>Your name</p><input></form></article>"))
    rows.append((9, "http://two.example/", "<article><form><p>A story in a page of one form</p></form></article>"))
    got = site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = {i: f"text {c}\n\nchapter {c}" for i, c in enumerate("abcdefgh")} | {8: "A whole story", 9: "A story in a page of one form"}
    assert {r.page_id: r.text for r in got} == want


def test_layout_counts_towards_importance(spark):
    # One page of eight has another text in the box; only on one host does the box's layout differ too.
    html = "<article><p>text {0}</p><div class=box>{1}{2}</div></article>"
    pages = [("plain.example", html.format(c, c == "a", "")) for c in "abcdefgh"]
    pages += [("varied.example", html.format(c, c == "a", f"<b class={c}></b>")) for c in "abcdefgh"]
    cut = site_style.unimportant_branches(spark.createDataFrame(pages, "host string, html string"), min_importance=0.2)
    assert [(r.host, len(r.branches)) for r in cut.collect()] == [("plain.example", 1)]


def test_a_story_outside_of_articles_stays():
    story = "<div><p>" + "A long story. " * 20 + "</p></div>"
    told = ("A long story. " * 20).strip()
    assert site_style.main_text(f"<body>{story}<article>Next one</article><article>Another</article>") == told
    assert site_style.main_text(f"<body><article>{'Told here. ' * 10}</article>{story}").endswith("Told here.\n\n" + told)
    assert site_style.main_text(f"<body><p>Welcome</p><article>{story}</article>") == told


def test_pipeline_stages_return_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, apply in corpus_pipeline.STAGES[:-1]:
        out = apply(spark, docs, small_dir)
        assert out.columns == docs.columns, name
        assert 0 < out.count() <= docs.count()
        assert apply(spark, docs.limit(0), small_dir).count() == 0
    assert math.isclose(corpus_pipeline.run(spark, small_dir).agg(F.max("piece")).first()[0] >= 0, True)
