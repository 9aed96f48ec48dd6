"""Operators against brute force, exact round trips and held-out labels, on rows the tests invent."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicspark.llm import archive, byte_pair, decontamination, language_id, main_text, near_dedup
from civicspark.llm import quality_rules, separator_scan, sharding, toxicity
from civicspark.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def invented(rng, n, words="alpha bravo charlie delta echo foxtrot golf hotel india juliet".split()):
    return " ".join(rng.choice(words) + str(rng.randint(0, 40)) for _ in range(n))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randint(0, 10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, short, repeated, empty and very long made-up texts."""
    rng = random.Random(5)
    bases = [invented(rng, n) for n in (60, 90, 150, 12, 4000)]
    texts = [None, "", "  \n\t ", "one", "One", "one two", "one two three", "a b c a b c a b c", "x " * 70]
    texts += [edited(rng, b, e) for b in bases for e in (0, 0, 1, 2, 3, 4, 6)]
    return texts + ["Same line here.\nSame line here.\n\n# $ *\nlast été", bases[0].upper()]


def rows(spark, values, schema):
    return spark.createDataFrame(values, schema)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, odd_texts, size, percent):
    sets = {}
    for i, text in enumerate(odd_texts):
        words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        k = min(size, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    docs = rows(spark, [(i, t, "x") for i, t in enumerate(odd_texts)], "doc_id long, text string, node string")
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, shingle_words=size, percent=percent).collect()}
    assert {i: r.component_id for i, r in found.items()} == smallest
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_families_larger_than_a_block(spark, monkeypatch):
    rng = random.Random(8)
    base = invented(rng, 200)
    docs = rows(spark, [(i, edited(rng, base, 1)) for i in range(40)], "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 7)
    assert {r.component_id for r in near_dedup.near_duplicates(docs, shingle_words=3, percent=85).collect()} == {0}


def test_many_near_copies_have_few_keys(spark):
    """Copies with a word changed, made up for the test, go by a few of them before half keys are combined."""
    base, count = [f"word{i}" for i in range(200)], near_dedup.half_keys_needed(0.8)
    copies = [" ".join([*base[:i], "other", *base[i + 1:]]).encode() for i in range(200)]
    keys = [near_dedup.half_keys(near_dedup.shingle_set(copy, 5), count).tolist() for copy in copies]
    halves = rows(spark, [(i, k[:count], k[count:]) for i, k in enumerate(keys)], "code long, left array<long>, right array<long>")
    found = connected_components(near_dedup._ties(halves))
    assert found.count() == 200 and found.where("component <> 0").isEmpty()
    assert near_dedup._keys(halves)[0].count() < 200 * count * count / 3


def test_near_duplicates_of_odd_tables(spark):
    odd = rows(spark, [(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in near_dedup.near_duplicates(odd).collect()) == [
        ("1", 1, True), ("1", 1, True), ("2", 2, True), ("None", None, True)]
    assert near_dedup.near_duplicates(odd.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(9)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(rows(spark, edges, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 109)}


def test_quality_counts_equal_plain_code(spark, odd_texts):
    docs = rows(spark, [(i, t, None) for i, t in enumerate(odd_texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for i, text in enumerate(odd_texts):
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        groups = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        again = {j + k for j, g in enumerate(groups) if groups.count(g) > 1 for k in range(3)} if len(groups) < 300 else set()
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert r.kept == (not r.base_failed)


def test_boilerplate_documents_go_and_copies_stay(spark):
    rng = random.Random(2)
    notice = "\n".join(invented(rng, 30) for _ in range(2))
    base = "\n".join(invented(rng, 20) for _ in range(8))
    texts = [("hub", f"{notice}\n{invented(rng, 80)}") for _ in range(60)] + [("hub", f"{notice}\nEnd {i}") for i in range(3)]
    texts += [("hub", base)] * 60 + [("hub", base.replace("alpha", f"alpha{i}x", 1)) for i in range(60)]
    docs = rows(spark, [(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    gone = {r.doc_id for r in quality_rules.quality_rules(docs).where("not kept").collect()}
    assert gone == {60, 61, 62}
    cleaned = {r.doc_id: r.text for r in quality_rules.remove_boilerplate(docs.withColumn("line", F.lit(1))).collect()}
    assert cleaned == {i: t.removeprefix(f"{notice}\n") for i, (_, t) in enumerate(texts)}


@pytest.mark.parametrize("notice_words", [60, 150])
def test_a_notice_longer_than_the_pages_own_text_is_boilerplate(spark, notice_words):
    rng = random.Random(7)
    notice = invented(rng, notice_words)
    texts = [f"{notice}\n{invented(rng, 50)}" for _ in range(40)] + [f"{notice}\nEnd {i}" for i in range(3)]
    docs = rows(spark, [(i, t, "hub") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = quality_rules.quality_rules(docs).collect()
    assert {r.boilerplate_words for r in found} == {notice_words}
    assert {r.doc_id for r in found if not r.kept} == {40, 41, 42}


def test_boilerplate_is_removed_whatever_its_case_and_spacing(spark):
    rng = random.Random(4)
    texts = [f"{invented(rng, 9)}\n\n  Read  {'MORE' if i % 2 else 'more'} \n{invented(rng, 9)}" for i in range(40)] + ["read more", "", None]
    docs = rows(spark, [(None if i == 3 else i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = sorted((r.text for r in quality_rules.remove_boilerplate(docs).collect()), key=str)
    expected = [t if not t else "\n".join(x for x in t.split("\n") if x.lower().split() != ["read", "more"]) for t in texts]
    assert found == sorted(expected, key=str)


def plain_hits(text, items, window=10):
    words = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x or ""))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        k = min(window, len(theirs))
        spans = {tuple(theirs[i:i + k]) for i in range(len(theirs) - k + 1)} if k else set()
        for i in range(len(own) - k + 1):
            if tuple(own[i:i + k]) in spans:
                hit |= set(range(i, i + k))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


def test_benchmark_hits_equal_plain_search(spark):
    rng = random.Random(3)
    items = [(i, invented(rng, n)) for i, n in enumerate((40, 10, 11, 9, 3, 1, 25))] + [(70, None), (71, "..."), (72, "go " * 15)]
    texts = [None, "", "go go", "GO " * 30, items[0][1]]
    for _ in range(60):
        words = items[rng.randrange(7)][1].split()
        start, n = rng.randrange(len(words)), rng.randint(1, 20)
        texts.append(f"{invented(rng, rng.randint(0, 20))}, {'; '.join(words[start:start + n]).upper()} {invented(rng, 5)}")
    docs = rows(spark, [(i, t) for i, t in enumerate(texts)] + [(None, items[0][1])], "doc_id long, text string")
    benchmark = rows(spark, items, "item_id long, text string")
    for r in decontamination.benchmark_hits(docs, benchmark).collect():
        text = items[0][1] if r.doc_id is None else texts[r.doc_id]
        assert (r.n_words, r.n_hit, r["items"]) == plain_hits(text, items)
        assert (r.contaminated, r.n_items) == (r.n_hit > 0, len(r["items"]))
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_decontamination_runs_no_python(spark, capsys):
    docs = rows(spark, [(1, "a b")], "doc_id long, text string")
    decontamination.benchmark_hits(docs, docs.toDF("item_id", "text")).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out.replace("ArrowScan", ""))


def test_byte_pairs_equal_the_tokenizers_library(spark, odd_texts):
    rng = random.Random(4)
    texts = odd_texts + ["<|endoftext|>x<|endoftext|>", "don't  stop\n\n now   12ab", "日本語 🙂 é"]
    texts += ["".join(rng.choice("aábc the'\n 1<|") for _ in range(60)) for _ in range(200)]
    docs = rows(spark, [(i, t, b"") for i, t in enumerate(texts)], "doc_id long, text string, token_ids binary")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for r in byte_pair.round_trip(docs, TOKENIZER).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(raw).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_special_strings_can_be_ordinary_text(spark):
    text = "He wrote <|endoftext|> in his post."
    docs = rows(spark, [(text,)], "text string")
    encoded = byte_pair.encode_documents(docs, TOKENIZER, special=False)
    ids = bytes(encoded.first().token_ids)
    assert 50256 not in [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)]
    assert byte_pair.decode_documents(encoded, TOKENIZER).first().decoded == text


def test_toxicity_learns_pairs_that_no_sum_of_weights_can(spark):
    import numpy as np
    rng = np.random.default_rng(1)
    x = (rng.random((4000, 6)) < 0.5).astype(np.float32)
    y = (x[:, 0] == x[:, 1]).astype(np.float32)
    bias, w, v = toxicity.fit(x, y, steps=400)
    margin = bias + x @ w + 0.5 * (((x @ v) ** 2).sum(1) - x ** 2 @ (v ** 2).sum(1))
    assert ((margin > 0) == (y > 0)).mean() > 0.95


def test_models_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity.score_toxicity(docs.where(held), toxicity.train(docs, labels.where(~held))).join(labels, "doc_id")
    means = {r.toxic: r.m for r in scored.groupBy("toxic").agg(F.avg("score").alias("m")).collect()}
    assert means[1] > 0.4 > 0.1 > means[0]
    found = language_id.identify_languages(docs.where(held), language_id.train(docs.where(~held)))
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_models_without_usable_rows(spark):
    docs = rows(spark, [(1, None, None, 0.5), (2, "?!", "en", 0.5), (3, "word", None, 0.5)], "doc_id long, text string, lang string, score double")
    none = rows(spark, [(1, None)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, none)).collect()]
    assert len(scores) == 3 and max(scores) < toxicity.THRESHOLD
    for model in (language_id.train(docs), language_id.train(docs.limit(0))):
        assert [r.lang_pred for r in language_id.identify_languages(docs, model).orderBy("doc_id").collect()][:2] == ["und", "und"]


def test_mixed_languages_are_both_found(spark):
    import numpy as np
    likelihood = np.array([[1, 1e-9, 1e-9]] * 30 + [[1e-9, 1, 1e-9]] * 10)
    share, _ = language_id.mixture(likelihood)
    assert share.round(2).tolist() == [0.75, 0.25, 0.0]


PAGE = """<!DOCTYPE html><html><head><title>T | site</title><style>p{}</style><script>x="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header><h2>Site name</h2></header><nav><ul><li><a href="/a>b">Home page</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site</div>%s<h1>Big   news</h1><!-- <p>no</p> --><p>First &amp; <a href=x>linked</a>
part&nbsp;one.<br>More<p>Unclosed <b>bold<div class="ad">Buy this now please</div><p>Last.</p>%s
<section id="comments"><p>A reader wrote a long comment here, twice.</p></section><form><p>Your mail</p></form>
<footer>All rights reserved &copy;</footer></body></html>"""


@pytest.mark.parametrize("marks", [("<article>", "</article>"), ("<div>", "</div>"), ("<main>", "")])
def test_main_text_of_a_page(marks):
    assert main_text.extract(PAGE % marks, {}) == "Big news\nFirst & linked part one. More\nUnclosed bold\nLast."


@pytest.mark.parametrize("name", ["site-content has-sidebar", "page no-sidebar"])
@pytest.mark.parametrize("marks", [("<article>", "</article>"), ("<div>", "</div>"), ("<article><div class='post share'>", "</div></article>")])
def test_a_layout_element_may_be_named_like_an_aside(name, marks):
    text = "Some words of the story are here. " * 9
    page = f"<body><div class='{name}'>{marks[0]}<p>{text}</p>{marks[1]}<div class='sidebar'>Other things</div></div></body>"
    assert main_text.extract(page, {}) == text.strip()


def test_hints_are_learned_for_or_against_main_text(spark):
    page = "<div class='promo'><article><p>%s</p></article></div><div class='sidebar'>%s</div><p>%s</p>"
    pages = rows(spark, [(i, page % ("story " * 40, "other " * 20, "rest " * 20)) for i in range(5)], "page_id long, html string")
    weights = main_text.learn_weights(pages)
    assert weights["word:hint promo"] > 0 > weights["word:hint sidebar"]


@pytest.mark.parametrize("extra", ["<!-- <article> -->", "<script>x = '<article></article>'</script>", "<article class='card'>Read this too</article>"])
def test_marks_that_do_not_hold_the_text_leave_it_whole(extra):
    text = "Some words of the story are here. " * 9
    assert text.strip() in main_text.extract(f"<body>{extra}<div><p>{text}</p></div></body>", {})


LINKED_PAGE = """<body><nav><ul><li><a>Home</a></ul></nav><div><h1><a>A linked headline</a></h1>
<p><a>Berlin</a> is a city on the river Spree.</p><p>This was told by <a>Some Writer</a></p></div>
<div><ul><li><a>More of this</a><li><a>And of that</a></ul></div></body>"""


@pytest.mark.parametrize("marks", [("<div>", "</div>"), ("<article>", "</article>")])
def test_linked_words_at_the_borders_of_the_text_stay(marks):
    page = LINKED_PAGE.replace("<div><h1>", f"{marks[0]}<h1>").replace("</p></div>", f"</p>{marks[1]}")
    assert main_text.extract(page, {}) == "A linked headline\nBerlin is a city on the river Spree.\nThis was told by Some Writer"


def test_learned_forms_decide_on_pages_without_marks(spark):
    story, teaser = "<p>%s</p>" % ("story " * 50), "<pre>%s</pre>" % ("teaser " * 20)
    pages = rows(spark, [(i, f"<article>{story}</article>{teaser}") for i in range(9)], "page_id long, html string")
    page = f"<div>{story}</div><div>{teaser}</div>"
    assert main_text.extract(page, {}).endswith("teaser")
    assert main_text.extract(page, main_text.learn_weights(pages)) == ("story " * 50).strip()


def test_the_region_has_the_highest_sum_of_all():
    scan = [[], [-1.0], [0.0, 2.0, -1.0, 2.0, -9.0, 3.5]]
    scan += [[main_text.score(b, {}) for b in main_text.blocks(page)] for page in (PAGE % ("<div>", "</div>"), LINKED_PAGE)]
    scan += [[random.Random(seed * 99 + i).randint(-10, 9) / 2 for i in range(40)] for seed in range(20)]
    for scores in scan:
        start, end = main_text.best_region(scores)
        every = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        assert sum(scores[start:end]) == pytest.approx(max([0.0, *every]))


def test_unclosed_elements_and_stray_closing_tags_are_read_once():
    parts, elements = main_text._parsed("<div>" * 30_000 + "</section>" * 30_000 + "<p>text")
    assert len(parts) == 60_002 and len(elements) == 30_001
    assert main_text.extract("<div>" * 30_000 + "</section>" * 30_000 + "<p>text", {}) == "text"


@pytest.mark.parametrize("name", ["svg", "math"])
def test_text_after_a_self_closed_drawing_stays(name):
    assert main_text.extract(f"<article><p>Before <{name}/>after</p><{name}><g>no</g></{name}><p>Last</p></article>", {}) == "Before after\nLast"


def test_main_text_of_odd_pages(spark):
    pages = rows(spark, [(1, None), (2, ""), (3, "<p"), (4, "just text"), (5, "<p>" * 5000 + "deep"), (6, "<article><p>a<p>b")], "page_id long, html string")
    weights = main_text.learn_weights(pages)
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, weights).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "just text", 5: "deep", 6: "a\nb"}
    assert main_text.learn_weights(pages.limit(0)) == {}


def test_archive_gives_back_every_record(spark, workdir):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "other\r\n\r\nWARC-Type: x", 6: "<p>é</p>"}
    pages = rows(spark, [(i, None if i == 2 else f"http://a/ {i}\r\nX: y", h) for i, h in html.items()], "page_id long, url string, html string")
    archive.write_archive(pages, f"{workdir}/archive")
    read = archive.read_archive(spark, f"{workdir}/archive")
    found = {r.page_id: r for r in archive.record_index(read).collect()}
    import base64
    for i, text in html.items():
        payload = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {i: r.refers_to for i, r in found.items()} == {1: 6, 2: 4, 3: 6, 4: None, 5: None, 6: None}
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {1, 2, 3}
    assert sorted(bytes(r.payload) for r in read.collect()) == sorted((t or "").encode() for t in html.values())
    assert spark.read.parquet(f"{workdir}/archive/payloads").count() == 3
    for header, payload in read.collect():
        assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", header)
        length = 0 if "WARC-Type: revisit" in header else len(payload)
        assert header.endswith(f"\r\nContent-Length: {length}\r\n\r\n")


@pytest.mark.parametrize("limit", [1 << 30, 3000, 500, 90])
def test_shards_keep_their_limit(spark, limit):
    rng = random.Random(6)
    docs = rows(spark, [(i, "x" * rng.randint(0, 100)) for i in range(900)] + [(7, "same text")] * 200 + [(None, None)] * 3 + [(1000, "y" * 5000)],
                "doc_id long, text string")
    found = sharding.shard_documents(docs, max_bytes=limit).toPandas()
    assert len(found) == 1104
    sizes = found.groupby("shard")["text_bytes"].agg(["sum", "count"])
    assert ((sizes["sum"] <= limit) | (sizes["count"] == 1)).all()
    assert (found["shard"].map(sizes["sum"]) == found["shard_bytes"]).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_document_lengths_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(separator_scan, "STRETCH", 3)
    rng, blocks, expected = random.Random(9), [], set()
    for file in ("a", "b", "c"):
        lengths = [rng.choice([0, 0, 1, 5, 40]) for _ in range(60)]
        ids, start = [], 0
        for k, n in enumerate(lengths):
            expected.add((file, k, start, n))
            ids += [rng.randrange(1, 99) for _ in range(n)] + [0]
            start += n + 1
        if file == "b":
            ids += [5, 5]
            expected.add((file, 60, start, 2))
        raw = b"".join(i.to_bytes(2, "little") for i in ids)
        cuts = [0, *sorted(rng.randrange(len(ids)) * 2 for _ in range(20)), len(raw)]
        blocks += [(file, i, raw[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    rng.shuffle(blocks)
    found = separator_scan.document_lengths(rows(spark, blocks, "file string, block long, tokens binary"), 0, id_bytes=2)
    assert {(r.file, r.document, r.start, r.n_tokens) for r in found.collect()} == expected


def test_a_block_that_ends_inside_an_id_is_named(spark):
    cut = rows(spark, [("a", 7, b"abc")], "file string, block long, tokens binary")
    with pytest.raises(Exception, match="block 7 of token file a ends inside an id"):
        separator_scan.document_lengths(cut, 0, id_bytes=2).collect()
