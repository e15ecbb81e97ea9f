"""Tokens, ratings, personal data, pages, leaks and chats."""

import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm import benchmark_leaks, bpe, conversations, page_text, personal_data, quality, toxicity
from tests.llm.samples import SCHEMA, documents, words


def test_tokens_equal_the_tokenizer_library(spark):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    r = random.Random(4)
    odd = ["".join(r.choice("abthe  isnd'sDST.!?123 éÉßΣσ漢①\x1c\x85\xa0\n\t😀") for _ in range(r.randint(0, 40))) for _ in range(300)]
    rows = documents() + [(100 + i, t + "<|endoftext|>" * (i % 7 == 0), "k", 1) for i, t in enumerate(odd)]
    for found in bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), bpe.read_vocabulary()).collect():
        text = next(t for i, t, *_ in rows if i == found.doc_id) or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert (found.token_ids, found.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False)), text


def test_counted_quality_rules(spark):
    # Eleven equal words: every window of eight is found more than once.
    rows = [(1, "ab é#\nab é#\n\nxy $", "k", 1), (2, "go " * 11, "k", 1), (3, None, "k", 1)]
    model = quality.fit_quality_model(pa.array([], pa.string()), quality.np.zeros(0))
    found = {r.doc_id: r for r in quality.rate_quality(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [tuple(found[d])[1:7] for d in (1, 2, 3)] == [(6, 11, 3, 1, 0, True), (11, 22, 0, 0, 11, True), (0, 0, 0, 0, 0, True)]


def test_quality_of_a_text_does_not_depend_on_the_texts_beside_it():
    texts = [" ".join(words(i, 1 + i % 40) + ["fine"] * (i % 2)) for i in range(200)] + ["", "a", None, "ab"]
    model = quality.fit_quality_model(pa.array(texts[:200]), quality.np.arange(200) % 2.0)

    def score(some):
        data, bounds = quality.text_bytes(pa.array(some, pa.string()))
        return model.probabilities(data, bounds, quality.find_words(data, bounds)).tolist()

    assert score(texts) == [score([text])[0] for text in texts] == score(texts[::-1])[::-1]


def test_toxicity_follows_its_examples_and_finds_exact_neighbours():
    # Made-up texts; the made-up word "grumf" marks the toxic ones.
    texts = [" ".join(words(i, 40) + ["grumf"] * (i % 4 == 0)) for i in range(400)]
    labels = toxicity.np.array([float(i % 4 == 0) for i in range(400)])
    index = toxicity.build_index(pa.array(texts), labels)
    found = index.score(pa.array(["a grumf b", "quite harmless", "", None]))
    assert found["predicted"].tolist() == [1, 0, 0, 0]


def test_nearest_examples_equal_plain_cosines(monkeypatch):
    # Small blocks and few common terms, so that both parts of the index and many blocks take part.
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    monkeypatch.setattr(toxicity, "COMMON_TERMS", 20)
    r = random.Random(3)
    known = [f"w{int(r.paretovariate(0.6))}" for _ in range(5_000)]
    texts = [" ".join(r.sample(known, r.randint(1, 80))) for _ in range(300)]
    index = toxicity.build_index(pa.array(texts), toxicity.np.array([float("w3 " in t) for t in texts]))
    scale = dict(zip(index.terms.tolist(), index.scale))

    def vector(text):
        _, terms, counts = toxicity.count_terms(pa.array([text]))
        weights = {t: (1 + math.log(n)) * scale[t] for t, n in zip(terms.tolist(), counts) if t in scale}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    vectors = [vector(t) for t in texts]
    for text in texts[:20] + [" ".join(r.sample(known, 30)) + " unknown" for _ in range(20)]:
        asked = vector(text)
        cosines = sorted((sum(w * v.get(t, 0) for t, w in asked.items()) for v in vectors), reverse=True)
        found = index.nearest(index.queries(pa.array([text]))[0])[1]
        assert found.tolist() == pytest.approx([c for c in cosines[: toxicity.NEIGHBOURS] if c > 0], abs=1e-5)


def test_personal_data_patterns():
    # Invented addresses and numbers; the card number is the usual test number.
    text = "é a.b@mail.example.com, 10.0.0.256, 10.0.0.25, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999."
    assert [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert personal_data.pattern_spans("x" * 100_000 + "@") == []


def test_tagger_learns_spans_and_base_spans_stay(spark):
    r = random.Random(8)
    # Invented addresses.
    texts = [f"{' '.join(words(i, 12))} u{r.randint(10, 99)}.x@mail{r.randint(1, 9)}.example.com {' '.join(words(i + 500, 12))}" for i in range(200)]
    tagger = personal_data.fit_tagger(texts[:150])
    found = personal_data.tagged_spans(texts[150:], tagger)
    agree = sum(a == personal_data.pattern_spans(t) for a, t in zip(found, texts[150:]))
    assert agree >= 40
    out = personal_data.find_personal_data(spark.createDataFrame(documents(), SCHEMA), tagger).collect()
    assert len(out) == len(documents())


def test_page_text():
    page = """<html><head><title>t</title></head><body><div class="top-menu"><a href=/>Home</a></div>
    <div id=main><h1>Head &amp; line</h1><p>First, with <b>bold
    text</b>.<p>Second &lt;b&gt;<br>line, longer than the others by some words.</div>
    <div class="comments"><p>A reader says, well, nothing.</p></div><footer>&copy;</footer></body>"""
    assert page_text.main_text(page) == "Head & line\nFirst, with bold text.\nSecond <b> line, longer than the others by some words."
    assert page_text.main_text(None) == page_text.main_text("<p") == ""


def test_names_of_furniture_do_not_hide_the_article():
    text = "A paragraph of the article, long enough to be told from a label, with some more words, and then a few others."
    article, comments = f"<h1>Head</h1><p>{text}</p><p>{text}</p>", f"<div class=comments>{f'<p>{text} Says a reader.</p>' * 9}</div>"
    for page in (
        f'<body class="single-post right-sidebar">{article}</body>',
        f'<body class="layout-no-sidebar"><article class="post comments-open">{article}</article>{comments}</body>',
        f'<body><form action="/"><div class="menu"><p>Home</p></div>{article}{comments}</form></body>',
        f'<body><div class="page has-sidebar sidebar"><div>{article}</div><form><p>Your address</p></form></div></body>',
    ):
        assert page_text.main_text(page) == f"Head\n{text}\n{text}", page


def test_sections_of_an_article_stay_whatever_their_ids():
    text = "A paragraph of the article, long enough to be told from a label, with some more words, and then a few others."
    reader = f'<div id="comments-list"><p>{text}</p></div><div id="related-articles"><ul><li><a href=/x>Another</a></li></ul></div>'
    for name in ("related-work", "share-prices", "search-methods"):
        page = f'<article><header><h1>Head</h1></header><p>{text}</p><section id="{name}"><h2>Part</h2><p>{text}</p></section>{reader}</article>'
        assert page_text.main_text(f"<body><header><p>Site</p></header>{page}</body>") == f"Head\n{text}\nPart\n{text}"


def test_quotes_and_unclosed_tags():
    assert page_text.main_text("<p title=it's>One, two.</p><p>It's three.</p>") == "One, two.\nIt's three."
    assert page_text.main_text("<p title = \"a > b\" lang=en>One</p>") == "One"
    # Each of these would take hours if the rest of the page were searched at every tag.
    for page in ("<a" * 500_000, '<p title="' * 100_000, "<i></b>" * 100_000, "<b>" * 50_000 + "<div></div>" * 50_000):
        assert page_text.main_text("<p>Text</p>" + page) == "Text"


def test_headline_lead_and_short_sections_stay_with_the_longest_part():
    long = [f"Paragraph {i} of the longest part, with a comma, and enough words to be more than a label." for i in range(10)]
    body = "".join(f"<p>{p}</p>" for p in long)
    links = "<ul><li><a href=/a>Another page</a></li><li><a href=/b>One more page</a></li></ul>"
    parts = f"<h1>Head</h1><p>The lead.</p><div><div>{body}</div></div>{links}<section><h2>Later</h2><p>A short section.</p></section>"
    expected = "\n".join(["Head", "The lead.", *long, "Later", "A short section."])
    for page in (f"<body><article>{parts}</article>{links}</body>", f"<body><div>{parts}</div><div>{links}</div></body>"):
        assert page_text.main_text(page) == expected
    assert page_text.main_text(f"<body><div>Loose lead<div>{body}</div></div></body>") == "\n".join(["Loose lead", *long])
    assert page_text.main_text(f"<main><h1><a href=/>Head</a></h1><article>{body}</article></main>") == "\n".join(["Head", *long])


def test_benchmark_items_are_found_with_substitutions(spark):
    item = words(21, 30)
    changed = [*item[:9], "swapped", *item[10:21], "again", *item[22:]]
    rows = [(1, " ".join(words(22, 11) + item), "k", 1), (2, " ".join(changed + words(23, 5)), "k", 1), (3, " ".join(item[:6] + words(24, 50)), "k", 1)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id BIGINT, text STRING")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows + documents()[6:10], SCHEMA), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(1, 7, 30), (2, 7, 28)]


def test_short_benchmark_items_are_found_at_every_place(spark):
    item, brief = words(51, 12), words(52, 6)
    close = [*item[:5], "swapped", "again", *item[7:]]
    apart = [*item[:4], "swapped", *item[5:8], "again", *item[9:]]
    texts = [words(60 + i, i) + found for i in range(5) for found in (item, close, apart, brief)] + [brief[:5] + words(53, 9)]
    docs = spark.createDataFrame([(i, " ".join(text), "k", 1) for i, text in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(brief))], "item_id BIGINT, text STRING")
    found = benchmark_leaks.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(i, *((7, 12), (7, 10), (7, 10), (8, 6))[i % 4]) for i in range(20)]


def test_a_long_quotation_from_a_longer_benchmark_item_is_found(spark):
    item = words(71, 90)
    quoted = [*item[30:38], "swapped", *item[39:60]]
    texts = [words(72, 5) + quoted + words(73, 5), words(74, 5) + item[40:57] + words(75, 5), item[70:]]
    docs = spark.createDataFrame([(i, " ".join(text), "k", 1) for i, text in enumerate(texts)], SCHEMA)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, r.item_words, r.matched_words) for r in found) == [(0, 90, 29), (2, 90, 20)]


def test_regular_substitutions_and_scattered_pieces(spark):
    item, other = words(81, 24), words(82, 80)
    fourth = [w if i % 4 != 2 else f"swapped{i}" for i, w in enumerate(item)]
    third = [w if i % 3 != 1 else f"swapped{i}" for i, w in enumerate(item)]
    # Pieces of four words in reverse order, among other text, are no copy; two words pushed in leave one.
    scattered = [w for i in range(5, -1, -1) for w in item[4 * i : 4 * i + 4] + other[9 * i : 9 * i + 9]]
    longer = [*item[:10], "pushed", "in", *item[10:]]
    shorter = item[:10] + item[12:]
    texts = [other[:7] + text + other[60:] for text in (fourth, third, scattered, longer, shorter)]
    docs = spark.createDataFrame([(i, " ".join(text), "k", 1) for i, text in enumerate(texts)], SCHEMA)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id BIGINT, text STRING")).collect()
    assert sorted((r.doc_id, r.matched_words) for r in found) == [(0, 18), (1, 16), (3, 24), (4, 22)]


def test_items_of_few_words_stand_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Zeta"), (2, "eta theta"), (3, "a b c"), (4, ""), (5, None), (6, "a b c d")], "item_id BIGINT, text STRING")
    docs = spark.createDataFrame([(1, "x zeta  eta THETA", "k", 1), (2, "theta eta a b x c", "k", 1), (3, "a b c", "k", 1), (4, "", "k", 1), (5, None, "k", 1)], SCHEMA)
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()) == [(1, 1), (1, 2), (3, 3)]


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns.
    chat = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, t, *chat[t]) for c, n in ((1, 2), (2, 3), (3, 3), (4, 1)) for t in range(n)] + [(5, 0, "user", "bye"), (5, 0, "user", "bye"), (None, 0, "user", "x")]
    found = conversations.render_conversations(spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING")).collect()
    assert {r.conv_id: r.text for r in found} == {2: "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n", 5: "<|user|>\nbye\n"}


def test_terms_of_many_texts_are_counted_in_little_memory():
    texts = pa.array([f"word{i} " + "word " * 400 for i in range(2_000)])
    tracemalloc.start()
    row, term, count = toxicity.count_terms(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes
    assert np.bincount(row).tolist() == [2] * 2_000 and sorted(set(count.tolist())) == [1, 400] and len(set(term.tolist())) == 2_001
