"""Text operators against brute force and the tokenizer libraries. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwatch.llm import bpe, html_text, imatch, lattice, line_quality, packing, token_counts
from fleetwatch.llm.memo import tokenizer_file

PARTS = [*"ab  \n\t▁éÉ'sſΣς 　漢!<|>&$09İ́\x00\x85", "<|endoftext|>", "<|startoftext|>", "<s>", "'re", "the", "tion", " "]


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    draw = random.Random(3)
    return ["", " ", "a" * 3000] + ["".join(draw.choices(PARTS, k=draw.randrange(14))) for _ in range(4000)]


def odd_rows(spark):
    rows = [(1, "One two three.", "x"), (1, "One two three.", "x"), (None, None, "x"), (2, "", None), (3, "a b " * 5000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_token_counts_equal_the_library(odd_texts):
    model = tokenizer_file("piece_bpe_32k.model")
    library, count = sentencepiece.SentencePieceProcessor(model_proto=model), token_counts.counter(model)
    assert [count(t) for t in odd_texts] == [len(library.encode(t)) for t in odd_texts]


def test_codec_equals_the_library(odd_texts):
    definition = tokenizer_file("word_bpe_49k.json")
    library, codec = Tokenizer.from_buffer(definition), bpe.codec(definition)
    for text in odd_texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == (np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))


def test_packing_ids_equal_the_library(odd_texts):
    definition = tokenizer_file("byte_bpe_50k.json")
    library, encode = Tokenizer.from_buffer(definition), packing.encoder(definition, 1)
    for text in odd_texts:
        assert encode(text) == np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()


def test_odd_rows_are_counted_and_encoded(spark):
    docs = odd_rows(spark)
    counts = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    assert Counter((r.doc_id, r.n_tokens > 0) for r in counts) == {(1, True): 2, (None, False): 1, (2, False): 1, (3, True): 1}
    encoded = bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    assert Counter((r.doc_id, len(r.ids)) for r in encoded.collect())[(3, 40_000)] == 1
    assert bpe.encode_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_every_sequence_is_full_but_the_last_powers_of_two():
    draw = random.Random(1)
    for lengths in ([draw.randrange(1, 2048) for _ in range(500)], [1100] * 90, [1], []):
        found = list(packing.sequences(lengths, 2048, last=True))
        sizes = [sum(length for _, _, length in sequence) for sequence in found]
        assert sum(sizes) == sum(lengths) and all(size == 2048 or size & (size - 1) == 0 for size in sizes)
        pieces = sorted(piece for sequence in found for piece in sequence)
        ends = dict.fromkeys(range(len(lengths)), 0)
        for piece, start, length in pieces:
            assert start == ends[piece]
            ends[piece] += length
        assert list(ends.values()) == lengths


def test_packed_rows_hold_each_id_once(spark):
    rows = packing.pack_documents(odd_rows(spark), tokenizer_file("byte_bpe_50k.json"), 1, window_tokens=3000).collect()
    assert sum(r.length for r in rows if r.doc_id == 3) == next(r.doc_tokens for r in rows if r.doc_id == 3)
    by_sequence = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence[r.sequence_id] and len(r.ids) == 4 * r.length
        by_sequence[r.sequence_id] += r.length


def test_lattice_sums_all_segmentations():
    counts = {"▁": (1, 2), "▁a": (2, 1), "a": (1, 1), "b": (3, 1), "ab": (2, 5), "ba": (1, 1)}
    model = lattice.Lattice.from_counts({entry: np.array(n, float) for entry, n in counts.items()}, np.ones((256, 2)))

    def ways(text: str, language: int) -> float:
        if not text:
            return math.exp(model.stop[language])
        return sum(math.exp(w[language]) * ways(text[len(e):], language) for e, w in model.table.items() if w and text.startswith(e))

    for language, found in enumerate(model.log_probabilities("abab")):
        assert math.isclose(found, math.log(ways("▁abab", language)))
    assert all(math.isfinite(x) for word in ("", "▁", "é▁a", "漢字") for x in model.log_probabilities(word))


@pytest.mark.parametrize("common_words", [2, 1000])
def test_base_scores_are_word_frequencies(spark, common_words):
    draw = random.Random(2)
    docs = [(i, " ".join(draw.choices(["One", "two", "drei", "vier", f"x{i}"], k=i % 9)), draw.choice(["en", "de", None])) for i in range(80)] + [(None, None, None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    held = {i: zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0 for i, _, _ in docs}
    tokens = {i: [*(text or "").lower().split(), None] for i, text, _ in docs}
    counts = Counter(token for i, found in tokens.items() if not held[i] for token in found)
    total = sum(counts.values())
    scored = lattice.score_documents(rows, tokenizer_file("piece_bpe_32k.model"), common_words).collect()
    assert len(scored) == len(docs)
    for r in scored:
        base = sum(math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))) for token in tokens[r.doc_id])
        assert math.isclose(r.base_score, base) and r.score < 0
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(tokens[r.doc_id]), sum(counts[token] > 0 for token in tokens[r.doc_id]), total)


def test_scores_of_odd_rows(spark):
    docs, model = odd_rows(spark), tokenizer_file("piece_bpe_32k.model")
    assert sorted((r.doc_id or 0, r.n_tokens) for r in lattice.score_documents(docs, model).collect()) == [(0, 1), (1, 4), (1, 4), (2, 1), (3, 10_001)]
    assert lattice.score_documents(docs.limit(0), model).count() == 0


def test_quality_measures_equal_brute_force(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a ", "b ", "c\n", "d| ", "é&\t", "The end.\n"], k=draw.randrange(60))) for _ in range(300)] + [None, "", "我们今天去了公园，看到了很多花和树，天气也非常好。"]
    docs = spark.createDataFrame(list(enumerate(texts)), "kept long, text string")
    for r in line_quality.judge(docs).select("row.text", "*").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_clean_lines_with_signs_are_kept(spark):
    good = ["## Introduction", "**Note**", "* An item", "> ## Quoted", "Q&A", "| Name | Age |", "|---|---|", "| Ann | 7 |", "|5%|$3|7%|",
            "Name | Age", "--- | ---", "Ann | 7", "今年的销售额比去年增长了百分之五以上，利润率达到了7%，研发与R&D投入也在增加。"]
    bad = ["###", "$$$ win### big***", "Home | About | Contact | Help", "Buy now!!!!!! Now!!!!!!", "Read more", "* * *", "&&&"]
    prose = "These are ten plain words that make the text long enough."
    chinese = "我们今天去了公园，看到了很多花和树，天气也非常好。"
    texts = ["\n".join([prose, *good]), "\n".join([prose * 9, *bad]), chinese, "短。"]
    found = {r.row.doc_id: r for r in line_quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spaced=False).collect()}
    assert [found[i].cleaned for i in range(4)] == [texts[0], prose * 9, chinese, "短。"]
    assert [found[i].base_failed for i in (0, 2, 3)] == [False, False, True]


def test_main_text_leaves_out_what_is_around():
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><article><h1>Title</h1><p>One &amp; <b>t</b>wo,\n three."
            "<p>Four.<div class='comment-list'>Me too!</div></article><form>Name</form><footer>End</footer></body>")
    assert html_text.main_text(page) == "Title One & two, three. Four."
    assert html_text.main_text("") == "" and html_text.main_text("<nav>Menu") == ""


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><div class=sidebar>Old news.</div><p>{}</p></body>",
    "<body><div class='no-sidebar'><p>{}</p></div><div class='comments'><p>Me too, and so on, and so on, and so on, and so on.</p></div></body>",
    "<body><form action='/'><nav>Menu</nav><div><p>{}</p></div></form></body>",
    "<body><div id='share'><article><p>{}</p></article></div><div class='comments'><article>Me too!</article></div></body>",
    "<body><main class='widget'><p>{}</p></main><form>Your name, please.</form></body>",
])
def test_labels_do_not_drop_what_holds_the_article(page):
    text = "One, two, three. Four, five."
    assert html_text.main_text(page.format(text)) == text


def test_short_parts_of_an_article_are_kept():
    prose = "One, two, three, four, five and many more words of the same kind. " * 6
    item = "A point of some sixty characters, as lists in articles have"
    inside = f"<h1>Title</h1><p>{prose}</p><ul><li>{item}</li><li>Short</li></ul><table><tr><td>Cell<td>7</table><p>{prose}</p><figure><figcaption>Caption</figcaption></figure>"
    text = " ".join(f"Title {prose} {item} Short Cell 7 {prose} Caption".split())
    menu = "<div><a>Home</a></div><div><a>Contact</a></div>"
    assert html_text.main_text(f"<body>{menu}<article>{inside}</article>{menu}</body>") == text
    assert html_text.main_text(f"<body>{menu}<div class=text>{inside}</div>{menu}</body>") == text


def test_menus_with_one_entry_a_line_go(spark):
    prose = "These are ten plain words that make the text long enough. " * 9
    menu = ["Home", "News and more", "Sport", "Über uns", "Contact"]
    kept = ["- Eggs", "- Milk", "- Salt", "- Flour", "- Oil", prose, "Short lines", "may stand", "in texts,", "as in", "a poem."]
    texts = ["\n".join(lines) for lines in ([*menu, prose], [prose, *menu], [prose, *menu * 3, prose], kept, [prose, *menu[:4]], [prose, *["Home"] * 50_000])]
    found = {r.row.doc_id: r for r in line_quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].cleaned for i in range(6)] == [prose, prose, f"{prose}\n{prose}", *texts[3:5], prose]
    assert not found[5].kept  # nearly all of it was menu
    assert line_quality.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0


PROSE = " ".join(["This is a sentence of the article, with a comma and an end. Another one follows, as is usual."] * 2)
REMARK = "I like this very much, thank you. It was what I had been looking for, really. " * 20
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News and more</a><li><a href=/c>Sport</a></ul>"


@pytest.mark.parametrize("page", [
    f"<article class=post>%</article><ol id=comments><li class=comment><article><p>{REMARK}</article><li class=comment><article><p>{REMARK}</article></ol>",
    f"<div class=post>%</div><section class=comments><article><p>{REMARK}</p></article><article><p>{REMARK}</p></article></section>",
    f"<div><p>{PROSE}</p>{MENU}<p>{PROSE}</p></div>",
    f"<article>{MENU}%</article>",
    "<div>%<p>© 2024 Example Ltd.</p></div>",
    "<article>%<div>Copyright 2024 Example Ltd. All rights reserved.</div></article>",
    "<div class='alert'>We use cookies, as all do. Please accept them.</div>%",
    "<a title='Don't miss'>%",
    f"<p class=x\">{PROSE}</p><p \"'>{PROSE}</p>",
    "<div title='class=sidebar' data-role=menu>%</div>",
])
def test_comments_menus_notices_and_stray_quotes(spark, page):
    pages = [(1, "u", f"<body>{page.replace('%', f'<p>{PROSE}</p>' * 2)}</body>", "x")] * 2 + [(None, None, None, None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    text = f"{PROSE} {PROSE}"
    assert Counter(map(tuple, html_text.extract_text(rows).collect())) == {(1, "u", text, len(text)): 2, (None, None, "", 0): 1}
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_one_long_block_does_not_drop_the_others():
    long, prose = "Some words, and more, and more; " * 100, "An ordinary paragraph, with a few marks. It has two sentences."
    parts = "".join(f"<div><p>{prose}</p></div>" for _ in range(10))
    page = f"<body><div><a>Home</a></div><section><blockquote>{long}</blockquote></section>{parts}<div><a>Contact</a></div></body>"
    assert html_text.main_text(page) == " ".join([long.strip(), *[prose] * 10])


def test_fingerprints_tell_edits_from_other_texts():
    terms = [f"w{i}".encode() for i in range(4000)]
    lexicon = imatch.Lexicon.of(terms)
    one, other = b" ".join(terms[:400]), b" ".join(terms[1000:1400])
    edited = b" ".join(terms[:200] + terms[1000:1200])
    prints = [lexicon.fingerprint(text) for text in (one, edited, other)]
    assert lexicon.fingerprint(one) == prints[0]
    assert imatch.likeness(prints[0], prints[1]) > imatch.likeness(prints[0], prints[2])
    assert imatch.likeness(lexicon.fingerprint(b""), lexicon.fingerprint(b"")) == 1.0


def test_texts_without_lexicon_terms_stay_alike_after_an_edit():
    lexicon, words = imatch.Lexicon.of([b"other"]), [f"w{i}".encode() for i in range(100)]
    one, edited, another = (lexicon.fingerprint(b" ".join(part)) for part in (words, [*words[1:], b"new"], [b"x" + word for word in words]))
    assert imatch.likeness(one, edited) > 0.8 and imatch.likeness(one, another) == 0


def test_a_few_new_lexicon_terms_do_not_make_texts_differ():
    terms = [f"w{i}".encode() for i in range(4000)]
    lexicon, words = imatch.Lexicon.of(terms), [f"x{i}".encode() for i in range(95)]
    one, other = (lexicon.fingerprint(b" ".join([*words, *new])) for new in (terms[:5], terms[5:10]))
    assert imatch.likeness(one, other) > 0.5


def test_fingerprints_of_odd_rows(spark):
    texts = [("a b c " * 20_000, "A c b"), ("a b c", None), (None, ""), (None, ""), ("q r s", "t u v")]
    rows = spark.createDataFrame([(None, *pair, "x") for pair in texts], "doc_id long, one string, other string, one_print string")
    lexicon = imatch.build_lexicon(rows.select(F.col("one").alias("text")))
    found = imatch.compare_fingerprints(rows, lexicon, ["one", "other"], [("one", "other")])
    assert sorted((r.row.one_print, r.one_other) for r in found.collect()) == [("x", 0.0), ("x", 0.0), ("x", 1.0), ("x", 1.0), ("x", 1.0)]
    assert imatch.build_lexicon(rows.limit(0).select(F.col("one").alias("text"))).places == {}
    assert imatch.compare_fingerprints(rows.limit(0), lexicon, ["one"], []).count() == 0


def test_rare_languages_do_not_count_for_a_common_one(spark):
    texts = {"aa": ("one two", 40), "bb": ("three four", 30), "cc": ("five six", 20), "dd": ("seven eight", 19)}
    names = [lang for lang, (_, n) in texts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, texts[lang][0], lang) for i, lang in enumerate(names)], "doc_id long, text string, lang string")
    model = tokenizer_file("piece_bpe_32k.model")
    few, all_four = (lattice.score_documents(docs, model, most_languages=most).where("doc_id = 75").first().score for most in (3, 4))
    assert few == pytest.approx(all_four, abs=0.01)
