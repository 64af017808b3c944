"""The corpus operators against brute-force versions, round trips and held-out labels, on small made-up rows."""

import base64
import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ridgeline.llm import (
    fuzzy_hash,
    html_text,
    ngram_join,
    packing,
    personal_data,
    substring_dedup,
    toxicity,
    vector_search,
    warc,
    word_bpe,
)
from ridgeline.llm.lexicon import Lexicon, compile_lexicon
from ridgeline.plans.lineage import checkpoint_by_key


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, runs of one word, and odd rows."""
    pick = random.Random(7)
    words = [f"w{k}" for k in range(300)]
    made = [" ".join(pick.choices(words, k=pick.randint(1, 120))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=30))
    for k in range(0, 20, 2):
        made[k] = f"{made[k]} {passage}\n{made[k + 1]}"
    for k in range(20, 30):
        parts = made[2].split()
        parts[pick.randrange(len(parts))] = "changed"
        made[k] = " ".join(parts)
    return made + [made[0], None, "", " \t\n", "x", "a " * 90, "a " * 50, "ab " * 40 + passage, "É é\x1c" * 9]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With a column whose name clashes with results."""
    rows = [(k, text, "n") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_removed string").repartition(3)


def test_repeated_passages_go_where_they_come_again(documents, texts):
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                covered[at : at + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = b" ".join(w for w, c in zip(words, covered) if not c).decode(), sum(covered)
    found = substring_dedup.remove_repeats(documents).collect()
    assert {r.doc_id: (r.kept_text, r.n_removed) for r in found} == expected


@pytest.mark.parametrize("block", [512, 4])
def test_groups_equal_those_of_all_pairs(documents, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))})
    group, links = list(range(len(sets))), Counter()
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                links.update([a, b])
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = ngram_join.similar_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in found} == {
        k: (len(sets[k]), links[k], group[k]) for k in range(len(sets))
    }


def test_only_blocks_of_fitting_sets_are_read():
    lists = ngram_join.GramLists([np.array([0, 1]), np.array([0, 2]), np.array([0, 1, 2])])
    assert lists.count(np.array([0, 1]), 0, 3).tolist() == [2, 1, 2]
    assert lists.count(np.array([0, 1]), 1, 3).tolist() == [1, 2]
    assert lists.count(np.array([0, 2]), 1, 2).tolist() == [2]
    assert lists.count(np.array([], np.int64), 1, 1).tolist() == []


def test_links_of_repeated_rows_are_counted(spark):
    words = [f"w{k}" for k in range(40)]
    one, near = " ".join(words), " ".join([*words, "more"])
    rows = [(1, one), (1, one), (2, one), (3, near), (4, "alone"), (5, None), (6, "")]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_links) for r in found) == [(1, 3), (1, 3), (2, 3), (3, 3), (4, 0), (5, 0), (6, 0)]


def test_sets_of_ngrams_move_once_to_meet_their_partners(spark, capsys):
    rows = [(k, 3, [7, 8, 100 + k], 1) for k in range(20)]
    sets = spark.createDataFrame(rows, "_row long, size long, grams array<long>, copies long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ngram_join._links(checkpoint_by_key(sets, ["_row"], 8), 60).explain(mode="formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    steps = [step for step in capsys.readouterr().out.split("\n\n") if re.match(r"\s*\(\d+\) Exchange\b", step)]
    assert len(steps) > 1 and sum("grams#" in step for step in steps) == 1


def test_texts_that_cannot_be_linked_stay_out_of_the_join(spark):
    texts = spark.range(20_000).select(F.xxhash64("id").alias("_row"), F.lit("text").alias("_text"), "id")
    likely = ngram_join.likely_members(texts, texts.where("id % 10 = 0").select("_row"))
    assert likely.columns == texts.columns
    assert likely.where("id % 10 = 0").count() == 2_000
    assert likely.count() < 6_000
    assert ngram_join.likely_members(texts, texts.where("id < 0").select("_row")).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(4, one), (3, one), (3, one), (None, one + " more"), (None, two), (None, two), (None, two + " more"), (5, three), (6, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, df, "").collect()
    assert Counter((r.doc_id, (r.text or "-")[0]) for r in kept) == Counter([(3, "a"), (None, "b"), (5, "c"), (6, "-")])


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_str(word_bpe.read_tokenizer())
    loaded.no_padding()
    loaded.no_truncation()
    return loaded


def test_encoding_equals_the_library(documents, texts, tokenizer):
    found = word_bpe.encode_documents(documents, lexicon_words=50).collect()
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_odd_letters_encode_as_in_the_library(tokenizer):
    pick = random.Random(1)
    letters = [*"abéßΣςİ'-.,!09²Ⅷ½ \n\t\x1c\x85\xa0​中か😀<|>_", "<|endoftext|>", "'LL", " the ", "x" * 150]
    made = ["".join(pick.choices(letters, k=pick.randint(0, 40))) for _ in range(2000)]
    for text, ids in zip(made, word_bpe.WordEncoder(word_bpe.read_tokenizer()).encode(made)):
        assert np.frombuffer(ids, np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_lexicon_finds_its_words_alone():
    words = {"a": [1], "ab": [2, 3], "cab": [], "taxis": [4], "maxis": [5]}
    lexicon = Lexicon(compile_lexicon(words))
    found = lexicon.find([*words, "", "b", "taxi", "cabs"])
    assert [None if ids is None else ids.tolist() for ids in found] == [*words.values(), None, None, None, None]
    assert Lexicon(compile_lexicon({})).find(["a"]) == [None]


def test_packed_sequences_hold_every_id_once(documents, texts, tokenizer):
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(documents, window=64).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, row.ids))
    for spans in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(spans)]).tolist()
        assert [offset for offset, _ in sorted(spans)] == ends[:-1]
        assert ends[-1] <= 64 and ends[-1].bit_count() == 1
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [i for _, part in sorted(pieces[doc_id]) for i in part] == ids


def test_pieces_go_where_squared_counts_stay_smallest():
    """Against trying every open window and a new one."""
    pick, packer = random.Random(11), packing.Packer(12)
    for _ in range(3000):
        size = pick.randint(1, 12)
        options = []
        for level in [0, *[k for k in range(1, 13 - size) if packer.counts[k]]]:
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + size] += level + size < 12
            options.append(int((counts**2).sum()))
        full = packer.place(packing.Piece(1, 0, bytes(4 * size), size))
        assert int((packer.counts**2).sum()) == min(options)
        assert full is None or sum(map(len, full)) == 12


def test_toxic_documents_are_found_by_learned_words(spark):
    pick = random.Random(3)
    plain = [f"word{k}" for k in range(200)]
    # "blorg" and "snarf" are insults made up for this test.
    rows = [(" ".join(pick.choices(plain, k=40) + (["you", "blorg", "snarf"] if k % 5 == 0 else [])), int(k % 5 == 0)) for k in range(300)]
    model = toxicity.train(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"))
    new = spark.createDataFrame([("fine words", 0), ("you are a blorg , snarf", 1), (None, 0), ("", 0)], "text string, toxic int")
    found = toxicity.score_toxicity(new, model).collect()
    assert [r.predicted for r in found] == [r.toxic for r in found]
    assert all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("text, pattern", [
    ("blorg", "plain"),
    ("you blorg", "aimed"),
    ("you are such a blorg", "insult"),
    ("are you a blorg", "insult"),
    ("you are here. a blorg", "plain"),
    ("you are not a blorg", "negated"),
    ("they said you are a blorg", "reported"),
    ("you will be hurt", "threat"),
    ("it may hurt", "plain"),
    ("du bist ein blorg", "insult"),
])
def test_clauses_decide_how_a_word_counts(text, pattern):
    # "blorg" is an insult made up for this test.
    model = toxicity.ToxicityModel({"blorg": 1.0, "hurt": 1.0}, {}, [], 0.0)
    found = model.features([text])[0]
    assert [toxicity.PATTERNS[k] for k in np.flatnonzero(found)] == [pattern]


def test_a_threat_is_complete_with_its_victim():
    model = toxicity.ToxicityModel({"hurt": 1.0}, {}, [], 0.0)
    threats = model.features(["we will hurt you", "we will hurt prices", "we will never hurt you", "he said we will hurt you"])
    assert (threats[:, toxicity.PATTERNS.index("threat")] > 0).tolist() == [True, False, False, False]


def test_fingerprints_follow_the_text(documents, texts):
    order = [text or "" for text in texts]
    for row in fuzzy_hash.compare_neighbours(documents).collect():
        text, after = order[row.doc_id], order[(row.doc_id + 1) % len(order)]
        changed = fuzzy_hash.edited(text, after)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert (row.fingerprint, row.edited_fingerprint) == tuple(map(fuzzy_hash.fingerprint, (text, changed)))
    long = " ".join(f"{k * k}" for k in range(2000))
    assert fuzzy_hash.likeness(*map(fuzzy_hash.fingerprint, (long, long[:6000] + "new" + long[6000:]))) > 0.9
    assert fuzzy_hash.likeness(*map(fuzzy_hash.fingerprint, (long, hashlib.sha512(b"x").hexdigest() * 60))) == 0


# Addresses and numbers here are made up.
PARTS = ["1.2.3.4", "1.2.3.4.5", "256.1.1.1", "+1 (222) 555-1234", "4111 1111 1111 1111", "4111111111111112", "a@b.c",
         "x.y@z-1.co.uk", "@", ".", "-", " ", "é😀", "+", "12", "7", "\n", "aa@b.c.d@e.f", "555-123-4567"]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else all(int(p) < 256 for p in match.split(".")))


def test_personal_data_is_where_the_patterns_find_it(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 9))) for _ in range(500)] + [None, "", "1 " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(df).collect():
        expected = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
                    for m in re.finditer(pattern, texts[row.doc_id] or "") if _is_valid(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.base] == expected
    redacted = personal_data.redact(df.where("doc_id = 0").selectExpr("'me a@b.c, 1.2.3.4 or 1.2.3.400' AS text"))
    assert redacted.first().text == "me [EMAIL], [IP] or 1.2.3.400"


def test_loose_forms_of_personal_data_are_found(spark):
    # All addresses and numbers are made up for this test.
    hidden = {"Ring 555-123-4567 today": "555-123-4567", "Office (030) 1234 5678": "(030) 1234 5678",
              "😀 jo (at) example (dot) com. Thanks": "jo (at) example (dot) com"}
    plain = ["version 12.345.678 is out", "from 192.168.100.300 on", "we meet @ 5.30 pm", "no 4111 1111 1111 1112", None, ""]
    learned = [f"call +1 555 123 {k} or a{k}@b.com from 10.0.{k % 256}.1" for k in range(1000, 1100)]
    for others in ([], learned):
        texts = [*hidden, *plain, *others]
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
        assert [found[k] for k in range(len(hidden) + len(plain))] == [[part] for part in hidden.values()] + [[]] * len(plain)


def test_redaction_replaces_all_that_is_found(spark):
    # All addresses and numbers are made up for this test.
    texts = {"Ring 555-123-4567 today": "Ring [PHONE] today", "+44.20.79.46.09.58 and 1.2.3.4": "[PHONE] and [IP]",
             "\ufeff😀 jo (at) example (dot) com. Thanks": "\ufeff😀 [EMAIL]. Thanks", "version 12.345.678": "version 12.345.678"}
    df = spark.createDataFrame([*enumerate(texts), (9, None)], "doc_id long, text string")
    assert [r.text for r in personal_data.redact(df).orderBy("doc_id").collect()] == [*texts.values(), None]


def test_search_equals_brute_force(spark):
    numbers = np.random.default_rng(2)
    vectors = np.round(numbers.normal(size=(400, 8)) * 20)
    vectors[100:160] = vectors[99]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (None, [1.0] * 8), (999, None)], "vec_id long, vector array<double>")
    expected = set()
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(400), -scores)) if k != query][:5]
        expected |= {(query, rank, int(k), int(scores[k])) for rank, k in enumerate(best, 1)}
    found = vector_search.search(df, df.where("vec_id % 20 = 0 and vec_id < 400"), k=5)
    assert set(map(tuple, found.collect())) == expected
    assert vector_search.search(df.limit(0), df.limit(0)).count() == 0


def test_archives_return_the_pages(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_CHARS", 300)
    monkeypatch.setattr(warc, "CHUNK_CHARS", 70)
    htmls = ["<p>é\r\n\r\nWARC/1.1\r\n</p>" * 40, "short", "short", None, "", "😀" * 500]
    pages = spark.createDataFrame([(k, f"http://x/{k}\n", h) for k, h in enumerate(htmls)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    first = {}
    for k, html in enumerate(htmls):
        data = (html or "").encode()
        origin = first.setdefault(data, k)
        row = found[k]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.payload_bytes, row.refers_to) == (len(data), None if origin == k else origin)
        assert row.html == ((html or "") if origin == k else None)


def test_main_text_is_the_article():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, accept.</div><article><h1>Head&amp;line</h1><p>One  <b>bold</b>
    word, and more text here.<p>Two<br>lines; of text.</p><script>var t = "</p>";</script><form>Name</form></article>
    <div id="comments"><p>I agree, with all of it!</p></div><footer>End</footer></body></html>"""
    assert html_text.main_text(page) == "Head&line\nOne bold word, and more text here.\nTwo lines; of text."
    assert html_text.main_text("") == html_text.main_text("<nav>x</nav><script>") == ""
    assert html_text.main_text("plain text") == "plain text"


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_short_parts_of_an_article_stay(around):
    long = "A long sentence, with some marks; it goes on and on. " * 12
    page = f"""<body><div><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></div><{around}><h1>Cake</h1><h2>What you need</h2>
    <ul><li>Two eggs<li>Flour</ul><div><p>{long}</p><p>{long}</p><h3>Times</h3><table><tr><td>Bake</td><td>40</td></tr></table></div>
    <h2>See also</h2><ul><li><a href=/pie>Pie</a></li></ul></{around}></body>"""
    expected = ["Cake", "What you need", "Two eggs", "Flour", long.strip(), long.strip(), "Times", "Bake", "40", "See also", "Pie"]
    assert html_text.main_text(page).split("\n") == expected


def test_ids_made_from_headings_keep_their_sections():
    long = "A long sentence, with some marks; it goes on and on. " * 12
    page = f"""<article><p>{long}</p><h2 id="related-work">Related work</h2><section id="search-methods"><p>Short text</p></section>
    <div id="share-prices"><table><tr><td>12</td></tr></table></div><section id="search"><h2>Search</h2><p>Trees</p></section>
    <h2 id="comments">Comments</h2><div class="share-buttons">Share this</div><div id="newsletter">Join us</div>
    <section id="related"><h2>Related</h2><a href=/x>Another long title</a></section><div id="comments"><p>{long}</p></div></article>"""
    assert html_text.main_text(page).split("\n")[1:] == ["Related work", "Short text", "12", "Search", "Trees", "Comments"]


@pytest.mark.parametrize(
    "part, expected",
    [
        ('<section title="The hidden costs of tea"><p>Leaves cost more.</p></section>', "Leaves cost more."),
        ('<p>See <a href="/x" title="a hidden gem">this</a> too.</p>', "See this too."),
        ('<p>Go <svg class="i"/>on <svg><text>x</text></svg>now.</p>', "Go on now."),
        ("<title-bar>A bar.</title-bar>", "A bar."),
        ('<pre><code>x = 1 <span class="token comment"># one</span></code></pre>', "x = 1 # one"),
        ("<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds.</p>", "So a=2 holds."),
        ('<p hidden>no</p><p style="color:red; display : none">no</p><p aria-hidden="true">no</p><p>Yes.</p>', "Yes."),
    ],
)
def test_markup_inside_an_article_loses_no_text(part, expected):
    long = "A long sentence, with some marks; it goes on and on. " * 12
    page = f"<body><nav>Home</nav><article><p>{long}</p>{part}<p>{long}</p></article></body>"
    assert html_text.main_text(page).split("\n") == [long.strip(), expected, long.strip()]


def test_a_teaser_does_not_replace_the_article():
    long = "A long sentence, with some marks; it goes on and on. " * 12
    page = f'<main><h1>Tea</h1><p>{long}</p><article class="card"><p>Next story</p></article></main>'
    assert html_text.main_text(page) == f"Tea\n{long.strip()}"


def test_unclosed_elements_take_linear_time():
    begin = time.perf_counter()
    assert html_text.main_text("<div>Some text." * 20_000).count("\n") == 19_999
    assert time.perf_counter() - begin < 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for operator in (substring_dedup.remove_repeats, ngram_join.similar_groups, packing.pack_documents,
                     word_bpe.encode_documents, fuzzy_hash.compare_neighbours, personal_data.find_personal_data):
        assert operator(none).count() == 0
    assert Counter(toxicity.train(none.selectExpr("text", "1 AS toxic")).patterns)


def test_covered_windows_are_gathered_as_plain_numbers(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = substring_dedup.remove_repeats(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list(place" in plan and "collect_list(struct" not in plan
