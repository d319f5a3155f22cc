"""Archives, page texts and token ids: exact round trips and brute force."""

import hashlib
import os
import random
import time
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from walltrace.llm import bpe, extract, warc
from walltrace.llm.common import new_shared_dir


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_archives_return_every_page(spark, range_bytes):
    rows = [(i, "u\r\n é", ["x" * 1000, "x" * 999, "", None, "é" * 700, "z" * i][i % 6]) for i in range(90)]
    pages = spark.createDataFrame(rows, "id long, url string, payload string")
    archives = warc.write_archives(pages, new_shared_dir(spark, "test-warc"), record_id="id")
    got = {int(r["record_id"]): r for r in warc.read_archives(archives, range_bytes=range_bytes).collect()}
    last = {p: i for i, _, p in rows}
    for i, _, text in rows:
        data = (text or "").encode()
        revisit = len(data) >= 1000 and last[text] != i
        assert (got[i]["payload_digest"], got[i]["payload_bytes"]) == (hashlib.sha1(data).hexdigest(), len(data))
        assert got[i]["refers_to"] == (str(last[text]) if revisit else None)
        assert got[i]["payload"] == (None if revisit else data)


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 7)
        content, boilerplate = ([rng.random() * 2 for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.random()) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(labels):
            return (sum(content[i] if x else boilerplate[i] for i, x in enumerate(labels))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        assert cost(extract.minimum_cut(content, boilerplate, edges)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


def test_main_text_leaves_out_page_furniture(spark):
    page = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav><a>Home</a></nav><div class=ad>Buy</div>"
            "<article><h1>Head &amp; line</h1><p>One\n  two<br>three<p>Four</article><div class='comments'><p>Nice</div><footer>&copy;</footer>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    weights = extract.fit(pages)
    texts = [r[0] for r in pages.orderBy("page_id").select(extract.extractor(weights)(extract.text_or_empty("html"))).collect()]
    assert texts == ["Head & line\nOne two three\nFour", "", ""]


def test_markup_of_wrappers_does_not_hide_the_main_text(spark):
    story = "".join(f"<p>The river rose by {n} feet in the night, and the people of the town went up the hill.</p>" for n in range(6))
    links = "<ul><li><a>Home</a><li><a>News</a><li><a>About</a></ul>"
    plain = f"<body><nav>{links}</nav><article>{story}</article><footer>&copy; Town Paper</footer>"
    wrapped = [f"<body><div class='site has-sidebar'><nav>{links}</nav><article>{story}</article></div>",
               f"<body><nav>{links}</nav><article class='post comments-open'>{story}</article>",
               f"<body><div class='site has-sidebar'><div class=nav>{links}</div><div>{story}</div></div>",
               f"<body><nav>{links * 9}</nav><div class='has-sidebar'>{story}</div>",
               f"<body><article>{story}</article><div hidden><article>{story[:200]}</article></div>"]
    pages = spark.createDataFrame(list(enumerate([plain] * 20 + wrapped)), "page_id long, html string")
    weights = extract.fit(pages.where("page_id < 20"))
    texts = {extract.main_text(page, weights) for page in [plain, *wrapped]}
    assert texts == {story.replace("</p><p>", "\n").removeprefix("<p>").removesuffix("</p>")}


def test_articles_in_furniture_are_left_out():
    # Made-up cards and comments, written like main text.
    story = "<p>The river rose in the night, and the people of the town went up the hill.</p>" * 4
    card = "<article><h3>More news</h3><p>The mayor spoke to the people of the town about the new bridge.</p></article>"
    comment = "<article{}><p>I was there, and I can say that the river rose much faster than that.</p></article>"
    pages = [f"<main><article>{story}</article><aside class=related>{card * 5}</aside></main>",
             f"<article>{story}</article><section class=comments>{comment.format('') * 9}</section>",
             f"<main><article class='post comments-open'>{story}</article>{comment.format(' class=comment') * 9}</main>",
             f"<div class=has-sidebar><article>{story}</article><div class=sidebar>{card}</div></div>"]
    weights = np.zeros(len(extract.features(extract.Block("a", 0, 0, 0.0, False))) + 1)
    assert {extract.main_text(page, weights) for page in pages} == {"\n".join(4 * [story[3:story.index("</p>")]])}


def test_time_grows_with_the_page():
    weights = np.full(len(extract.features(extract.Block("a", 0, 0, 0.0, False))) + 1, 0.01)
    for page in ("<div>word " * 30_000, "<ul>" + "<li>a few words" * 20_000, "<div>" * 20_000 + "</p>x" * 20_000):
        began = time.process_time()
        extract.main_text(page, weights)
        assert time.process_time() - began < 20


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<b>", "", "</head><body><p>"])
def test_text_after_an_open_head_is_read(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style><script>s</script>\n{start}One two"
    assert [b.text for b in extract.Blocks(page).blocks] == ["One two"]


def test_token_ids_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    rng = random.Random(2)
    letters = "abcdetionsh THE 'sre  \n\t 　\x1c\x85é中😀0٣½,.!?-_"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(500)]
    texts += [None, "", "a" * 20_000, " " * 5_000 + "x", "a<|endoftext|>b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    for r in rows:
        assert r["token_ids"] == known.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")
