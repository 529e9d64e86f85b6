"""Corpus operators on small made-up rows, against plain Python versions of what they return."""

import hashlib
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, families, main_text, mixing, near_duplicates, nearest_vectors, personal_data, quality
from ledgerspark.llm import token_counts, token_files, toxicity
from ledgerspark.llm.queries import tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, label int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SENTENCE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"


def documents(spark, texts):
    """A documents table of these texts, with an extra column named like one that operators use."""
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain, near copies, empty, null, white space of all kinds and one long text."""
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(300)]
    plain = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(40)]
    near = [" ".join([*p.split()[:-1], "changed"]) for p in plain[:15]]
    odd = [None, "", " ", "\n\t", "a  b \n c", "é è x", SENTENCE, SENTENCE.upper() + ".", "word", "word", "x y z", "\U0001f389 ok"]
    return [*plain, *near, *odd, " ".join(rng.choice(words, 30_000))]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(texts))] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))
    ]


def test_a_family_of_several_blocks_gives_the_same_groups(spark, texts, monkeypatch):
    many = [f"{SENTENCE} {SENTENCE} number {k % 40}" for k in range(60)]
    whole = near_duplicates.near_duplicates(documents(spark, many)).orderBy("doc_id").collect()
    monkeypatch.setattr(families, "BLOCK_DOCUMENTS", 7)
    assert near_duplicates.near_duplicates(documents(spark, many)).orderBy("doc_id").collect() == whole


@pytest.mark.parametrize("index_words", [decontamination.INDEX_WORDS, 10])
def test_benchmark_overlap_matches_a_scan(spark, texts, index_words):
    items = [(1, SENTENCE), (10, "w1"), (2, None), (3, "..."), (4, " ".join(texts[0].split()[3:20])), (4, SENTENCE)]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        words = re.findall(pattern, (text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    found = decontamination.benchmark_overlap(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), index_words=index_words
    )
    for row in found.collect():
        words = re.findall(pattern, (texts[row.doc_id] or "").translate(LOWER))
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= own
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(words), len(hit), len(names), digest)


@pytest.mark.parametrize("index_words", [decontamination.INDEX_WORDS, 10])
def test_every_row_has_its_own_benchmark_result(spark, index_words):
    docs = documents(spark, [SENTENCE, "x y z", "x"])
    docs = docs.withColumn("doc_id", F.lit(1).cast("long")).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    items = spark.createDataFrame([(k, f"{SENTENCE} {k}") for k in range(3)], "item_id long, text string")
    found = decontamination.benchmark_overlap(docs, items, index_words=index_words).collect()
    expected = [(i, n, n > 3) for i in (1, None) for n in (1, 3, 16)]
    assert sorted(((r.doc_id, r.n_words, r.contaminated) for r in found), key=lambda r: (r[0] is None, r[1])) == expected


def test_token_files_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    model = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, texts), model, 2, str(tmp_path / "ids"))
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(model.decode()), 0
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(ids), crc, ids)
        start += len(ids)


def test_blocks_hold_ids_of_every_width():
    ids = np.random.default_rng(1).permutation(np.repeat(np.arange(70_000), 2)).astype(np.uint32)
    assert (token_files.decode_block(*token_files.encode_block(ids), len(ids)) == ids).all()


def test_token_counts_match_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    for row in token_counts.token_counts(documents(spark, texts), model).collect():
        text = texts[row.doc_id] or ""
        n = len(library.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 4096)


def test_nearest_vectors_match_a_full_scan(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.normal(size=6)] for _ in range(400)] + [[0.5] * 6] * 60
    vectors += [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, []]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(1024 * np.array(vectors[:460])).astype(np.int64)
    expected = []
    for q in range(0, 460, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(460), -scores)) if k != q][:10]
        expected += [(q, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)]
    assert [tuple(r) for r in found] == expected


def test_apportionment_gives_blocks_one_by_one():
    rng = np.random.default_rng(4)
    for _ in range(200):
        weights, blocks = rng.choice([0, 1, 3, 5, 7.5, 100], rng.integers(1, 7)), int(rng.integers(0, 50))
        given = [0] * len(weights)
        for _ in range(blocks if weights.sum() else 0):
            given[max(range(len(given)), key=lambda k: (weights[k] / (2 * given[k] + 1), -k))] += 1
        assert mixing.apportion(weights, blocks).tolist() == given


def test_sources_come_near_their_targets(spark, texts):
    rows = mixing.mix_sources(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    taken, target, size = {}, {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        size[r.source] = size.get(r.source, 0) + r["size"]
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight, expected = dict(zip(order, [5, 2, 1, 5])), {}
    while len(expected) < len(order):
        rest = {s: (sum(size.values()) - sum(expected.values())) * weight[s] for s in order if s not in expected}
        share = {s: r / sum(weight[o] for o in rest) for s, r in rest.items()}
        expected |= {s: 3 * size[s] for s, words in share.items() if words > 3 * size[s]} or share
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= mixing.BLOCK_WORDS for s in order)


def test_the_mix_holds_whole_texts(spark, texts):
    rows = documents(spark, texts).withColumn("size", F.lit("an extra column"))
    taken = {r.doc_id: r.taken / max(r["size"], 1) for r in mixing.mix_sources(documents(spark, texts)).collect()}
    mixed = mixing.mixed_documents(rows)
    found = mixed.collect()
    assert mixed.columns == rows.columns and all(r.text == texts[r.doc_id] and r.n_chars == len(r.text) for r in found)
    found = [r.doc_id for r in found]
    assert {k: found.count(k) for k in taken} == {k: int(times + 0.5) for k, times in taken.items()}


def test_personal_data_matches_plain_patterns(spark):
    # Made-up addresses and numbers; the card number is a common test number.
    parts = ["a", "@", "b.c", ".", "+1", "2", "256", "4111111111111111", " ", "-", "(555) 010-9999", "é", "\U0001f389", "x@y.zz", "10.0.0.1", "+44 20 7946 0958"]
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(600)] + [None, "", "1 " * 9000, "a" * 90_000 + "@"]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    for row in personal_data.personal_data(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        if len(text) > 80_000:  # the plain pattern takes minutes on it
            assert row.n_email == 0
            continue
        spans = [(m.start(), n, m.end(), k) for n, k in enumerate(patterns) for m in re.finditer(patterns[k], text) if valid(k, m[0])]
        listed = [f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == n for s in spans) for n in range(4)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) or not listed


def test_masked_addresses_and_numbers_without_plus_are_added(spark):
    # Made-up addresses and numbers. The look-alikes are more common than what the rules find.
    rng = np.random.default_rng(8)
    texts, planted = [], []
    for k in range(600):
        digits = [int(d) for d in rng.integers(100, 999, 4)]
        phone = "{} {} {} {}".format(44, *digits[:3])
        sure = f"Write to user{k}@mail{k % 7}.example.org or call +{phone}, not 2024-01-{10 + k % 20}. "
        loose = [f"name{k} (at) host{k % 9}.example.org", "{} {} {} {}".format(49, *digits[1:])]
        text = (sure if k % 3 == 0 else "") + f"Also {loose[0]} and {loose[1]} since 2023-05-{10 + k % 20}."
        texts.append(text)
        planted.append({f"{kind}:{text.index(v)}:{text.index(v) + len(v)}" for kind, v in zip(("email", "phone"), loose)})
    for row in personal_data.personal_data(documents(spark, texts)).collect():
        assert set(row.spans.split(",")) >= planted[row.doc_id]
        assert len(row.spans.split(",")) == 2 + row.n_email + row.n_phone


def test_every_document_of_a_large_corpus_teaches_masked_addresses(spark):
    # Made-up addresses. They stand only in documents that a third of the ids, chosen by their hash, would leave out.
    ids = spark.range(60_000).withColumnRenamed("id", "doc_id")
    address = F.format_string("Write to user%d@mail.example.org, or to name%d (at) host.example.org.", "doc_id", "doc_id")
    holds = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0) & (F.col("doc_id") % 100 == 7)
    found = personal_data.personal_data(ids.select("doc_id", F.when(holds, address).otherwise("no address").alias("text")))
    spans = [r.spans.split(",") for r in found.where("n_email > 0").collect()]
    assert len(spans) > 300 and {len(s) for s in spans} == {2}


def test_a_text_with_very_many_addresses_is_read_whole(spark):
    # Made-up addresses and numbers.
    many = [f"10.{k % 250}.{k // 250}.7" for k in range(40_000)]
    few = [f"call +44 20 7946 {k:04d}, not 20 7946 {k:04d}" for k in range(50)]
    found = {r.doc_id: r for r in personal_data.personal_data(documents(spark, [" ".join(many), *few])).collect()}
    starts = np.cumsum([0] + [len(m) + 1 for m in many[:-1]])
    listed = ",".join(f"ip:{a}:{a + len(m)}" for a, m in zip(starts, many))
    assert found[0].n_ip == len(many) and found[0].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert found[0].spans == listed and all(found[k].n_phone == 1 for k in range(1, 51))


def test_main_text_keeps_the_article_alone():
    # A made-up page.
    html = (
        "<html><head><title>t</title></head><body><nav><a href=/>Home</a> <a href=/b>B</a></nav><div class='cookie-notice'>We use</div>"
        "<div id=main><h1>A &amp; B</h1><p>First  <b>line</b>\n goes on for some words.<p>Short.<form>Name</form></div>"
        "<div class=comments><p>" + "Great post! " * 50 + "</p></div><footer>&copy;</footer><script>var t='</p>'</script></body></html>"
    )
    assert main_text.article(html) == "A & B\nFirst line goes on for some words.\nShort."
    assert main_text.article("") == "" and main_text.article("1 &lt; 2") == "1 < 2"
    assert main_text.article("<div>" * 3000 + "deep") == "deep"


def paragraphs(name, n=5):
    """`n` made-up paragraphs of about 300 characters, each beginning with `name` and its number."""
    return [f"{name} {k} " + "some words of running text " * 10 + "end." for k in range(n)]


def marked_up(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("wrapper", ["has-sidebar", "no-comments", "sidebar"])
def test_names_of_elements_do_not_hide_the_article(wrapper):
    # Made-up pages.
    first, second = paragraphs("first"), paragraphs("second", 2)
    aside = "<div class=ad>Buy this now.</div><div class=comments>" + marked_up(paragraphs("comment", 3)) + "</div>"
    flat = f"<body><div class={wrapper}><h1>Title</h1>{marked_up(first)}</div>{aside}</body>"
    assert main_text.article(flat) == "\n".join(["Title", *first])
    parts = f"<h1>Title</h1>{marked_up(first)}<section id=discussion><h2 id=related-work>Work</h2>{marked_up(second)}</section>"
    whole = f"<body><div class={wrapper}><article>{parts}{aside}</article></div></body>"
    assert main_text.article(whole) == "\n".join(["Title", *first, "Work", *second])


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_an_article_of_several_sections_is_whole(tag):
    # A made-up page.
    parts = [paragraphs(name) for name in ("first", "second", "third")]
    sections = "".join(f"<section>{marked_up(part)}</section>" for part in parts)
    menu = "<ul>" + "<li><a href=/x>Elsewhere</a></li>" * 9 + "</ul>"
    html = f"<body>{menu}<{tag}><h1>Title</h1>{sections}</{tag}>{menu}<div>All rights reserved.</div></body>"
    assert main_text.article(html) == "\n".join(["Title", *sum(parts, [])])


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_lists_of_linked_sources_stay_and_menus_go(tag):
    # A made-up page.
    first, second = paragraphs("first"), paragraphs("second")
    people = "<table>" + "".join(f"<tr><td><a href=/{k}>Person {k}</a></td></tr>" for k in range(3)) + "</table>"
    sources = "<h2>Sources</h2><ol>" + "".join(f"<li><a href=/{k}>Source {k}</a></li>" for k in range(3)) + "</ol>"
    menu = "<ul class=menu>" + "<li><a href=/x>Elsewhere</a></li>" * 9 + "</ul>"
    html = f"<body><{tag}>{menu}<h1>Title</h1>{marked_up(first)}{people}{menu}{marked_up(second)}{sources}</{tag}></body>"
    names = [[f"{name} {k}" for k in range(3)] for name in ("Person", "Source")]
    assert main_text.article(html) == "\n".join(["Title", *first, *names[0], *second, "Sources", *names[1]])


@pytest.mark.parametrize("name", ["login-shell", "ad-astra", "popup-books", "share-price", "search-engine", "form-of-verb"])
def test_subjects_are_no_names_of_page_parts(name):
    text = [f"{word} paragraph about the subject, which goes on for quite a few words. " * 4 for word in ("First", "Second", "Last")]
    advert, remark = "Buy this made-up thing today, it is cheap and it is good. " * 5, "I think that this is quite wrong. " * 9
    html = (
        f'<body><article><h1>Title</h1><p>{text[0]}</p><section class="{name}"><p>{text[1]}</p></section><p class="{name}">Short.</p>'
        f'<pre>x = 1 <span class="comment"># one</span></pre><div class="ad">{advert}</div><p>Let <math><mi>a</mi><mo>=</mo><mn>2</mn></math> be.</p>'
        f'<p>{text[2]}</p><div class="comment-list"><p>{remark}</p></div></article></body>'
    )
    expected = ["Title", text[0], text[1], "Short.", "x = 1 # one", "Let a=2 be.", text[2]]
    assert main_text.article(html) == "\n".join(t.strip() for t in expected)


def test_many_unclosed_tags_take_linear_time():
    start = time.process_time()
    assert main_text.article("<body>" + "<b>x " * 100_000 + "<p>y</b></i>" * 1000).startswith("x x")
    assert time.process_time() - start < 20


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return [spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in ("documents", "labels")]


def test_toxicity_is_found_on_unseen_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 1
    rows = toxicity.toxicity(docs, labels.where(~unseen)).join(labels.where(unseen).withColumnRenamed("toxic", "known"), "doc_id").collect()
    assert sum(r.toxic for r in rows if r.known == 1) >= 0.9 * sum(r.known == 1 for r in rows) > 0
    assert sum(r.toxic for r in rows if r.known == 0) <= 0.01 * len(rows)


def test_learning_toxicity_from_long_texts_takes_little_memory(spark):
    # Made-up texts of 5000 words that no other text holds; "badword" stands for a toxic word.
    words = "concat_ws(' ', transform(sequence(1, 5000), k -> concat('w', hex(xxhash64(id, k)))))"
    docs = spark.range(200).selectExpr("id doc_id", f"concat({words}, if(id % 4 = 0, ' badword', '')) text")
    tracemalloc.start()
    try:
        graded = toxicity.toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 5_000_000
    assert {r.doc_id for r in graded.where("toxic").collect()} == set(range(0, 200, 4))


def test_quality_holds_on_unseen_labels(labelled):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rows = quality.quality_scores(*labelled, held_out).join(labelled[1], "doc_id").where("held_out and quality is not null").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        near_duplicates.near_duplicates(docs),
        decontamination.benchmark_overlap(docs, spark.createDataFrame([], "item_id long, text string")),
        token_counts.token_counts(docs, tokenizer_file("piece_bpe_32k.model")),
        nearest_vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        mixing.mix_sources(docs),
        personal_data.personal_data(docs),
        toxicity.toxicity(docs, labels),
        quality.quality_scores(docs, labels, F.lit(False)),
        main_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_stages_treat_rows_alike_whatever_their_ids(spark, texts):
    # Made-up rows; "badword" stands for a toxic word.
    plain, toxic = [t for t in texts[:40] if len(t.split()) > 20], [f"{t} badword" for t in texts[:40]]
    known = documents(spark, [*plain, *toxic])
    labels = spark.createDataFrame([(k, int(k >= len(plain))) for k in range(len(plain) + len(toxic))], "doc_id long, toxic int")

    def with_id(texts, doc_id):
        return documents(spark, texts).withColumn("doc_id", F.lit(doc_id).cast("long"))

    for doc_id in (None, 10_000):
        more = with_id([f"{plain[0]} badword", "x y z"], doc_id)
        left = toxicity.without_toxic(known.union(more), labels).where(F.col("doc_id").eqNullSafe(F.lit(doc_id)))
        assert [r.text for r in left.collect()] == ["x y z"]
        left = near_duplicates.keep_one_of_each(with_id([SENTENCE, SENTENCE, SENTENCE, "x y z"], doc_id))
        assert sorted(r.text for r in left.collect()) == [SENTENCE, "x y z"]
        items = spark.createDataFrame([(1, SENTENCE)], "item_id long, text string")
        left = decontamination.without_benchmark(with_id([SENTENCE, "x y z", "x y z"], doc_id), items)
        assert [r.text for r in left.collect()] == ["x y z"] * 2
        same = with_id([SENTENCE] * 6, doc_id).withColumn("source", F.lit("s"))
        assert [r.text for r in mixing.mixed_documents(same).collect()] == [SENTENCE] * 6


def test_null_ids_and_repeated_rows_do_not_fail(spark):
    docs = documents(spark, [SENTENCE, SENTENCE, "x"])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = near_duplicates.near_duplicates(docs)
    assert found.count() == 9 and found.where("doc_id is null and kept and component_id is null").count() == 3
    assert mixing.mix_sources(docs).count() == 9 and toxicity.toxicity(docs, docs.selectExpr("doc_id", "1 toxic")).count() == 9
    assert token_counts.token_counts(docs, tokenizer_file("piece_bpe_32k.model")).count() == 9
