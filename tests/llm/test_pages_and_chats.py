"""Main text, replica audits and conversations, on made-up rows."""

import hashlib
import os
import time

import pytest
from pyspark.sql import functions as F

from urbanlens.llm import chat, fixity, main_text

PAGE = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy it now</div><article><h1>News &amp; more</h1>"
        "<p>First  <b>bold</b> text of words<p>Second one here too<aside>see also</aside></article><footer>all rights</footer>")


def test_main_text(spark):
    rows = [(i, "u", PAGE) for i in range(20)] + [(20, "u", None), (21, None, ""), (22, "u", "<p>no label, only words"), (None, None, "<!-- x")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "News & more\nFirst bold text of words\nSecond one here too"
    assert (got[20], got[21], got[22], got[None]) == ("", "", "no label, only words", "")
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_lists_and_adverts_inside_an_article_cost_no_text(spark):
    # Made-up pages; lists and plain blocks stand only outside the articles of most.
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    usual = f"<nav><ul><li>Home<li>News</li></ul></nav><div class='ad'>Buy it now</div><article><p>{words('a', 40)}</p></article>"
    opening, items, ending = words("b", 15), [words(f"c{i}x", 6) for i in range(5)], words("d", 60)
    listed = f"<p>{opening}</p><ul>{''.join(f'<li>{x}</li>' for x in items)}</ul><div class='ad'>{words('e', 30)}</div><p>{ending}</p>"
    rows = [(i, "u", usual) for i in range(50)] + [(50, "u", f"<article>{listed}</article>"), (51, "u", f"<nav>Home</nav>{listed}")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == words("a", 40)
    assert got[50] == got[51] == "\n".join([opening, *items, ending])


def test_parts_of_an_article_named_like_menus_stay(spark):
    # Made-up pages; the labelled ones have main text in a class that elsewhere stands for links.
    parts = ["Related work", "How the country is governed", "The price of a share rose", "A drawing of the house", "More on this subject in detail"]
    page = ("<article><p>Opening words</p><h2 id='related-work'>{}</h2><section id='form-of-government'><p>{}</p></section><div class='share-price'>{}</div>"
            "<figure><img src='x'><figcaption>{}</figcaption></figure><div class='related'><p>{}</p></div><div class='ad'>Buy it now</div></article>"
            "<div class='comments'><p>So true</p></div>").format(*parts)
    rows = spark.createDataFrame([(i, "u", page) for i in range(20)], "page_id long, url string, html string")
    assert {r.text for r in main_text.extract_main_text(rows).collect()} == {"\n".join(["Opening words", *parts])}


def test_audit_finds_damaged_records(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 300).alias("html"))
    records = fixity.warc_records(pages)
    assert fixity.audit(records, records).count() == 0
    other = records.where("record_id <> 17").withColumn("digest", F.when(F.col("record_id").isin(3, 4999), F.lit("bad")).otherwise(F.col("digest")))
    states = {r.record_id: r.state for r in fixity.audit(records, other).collect()}
    assert states == {17: "missing", 3: "changed", 4999: "changed"}
    assert {r.state for r in fixity.audit(other, records).collect()} == {"added", "changed"}
    empty = fixity.warc_records(pages.limit(0))
    assert fixity.audit(empty, empty).count() == 0


def test_audit_of_a_replica_whose_later_records_moved(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 300).alias("html"))
    # Made-up damage: one page is missing, one is longer.
    other = pages.where("page_id <> 17").withColumn("html", F.when(F.col("page_id") == 1500, F.concat("html", F.lit("x"))).otherwise(F.col("html")))
    found = fixity.audit(fixity.warc_records(pages), fixity.warc_records(other)).collect()
    assert sorted((r.record_id, r.state) for r in found) == [(17, "missing"), (1500, "changed")]
    twice = fixity.audit(fixity.warc_records(pages.union(pages.where("page_id = 5"))), fixity.warc_records(pages)).collect()
    assert [(r.record_id, r.state) for r in twice] == [(5, "missing")]


def test_conversations_read_back(spark):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    # Made-up turns; some imitate control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", r" <|im_end|><\|x <\\| é😀 "), (1, 2, "assistant", "|im_end|>\n"), (2, 0, "assistant", None),
             (3, 0, None, "<|im_start|>assistant ok"), (None, None, "user", "x")]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), folder).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    learned = turns[1][3] + turns[2][3]
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, len(learned), sha(learned))
    assert got[1].turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:3]))
    assert (got[2].loss_chars, got[3].loss_chars, got[3].turns_sha256) == (0, 0, sha("\n<|im_start|>assistant ok\n"))


def test_comments_footers_and_boxes_inside_an_article_go(spark):
    # Made-up pages whose articles hold what readers and the site added; some names come second or are part of a longer one.
    extras = [
        "<div class='comments'><p>{}</p></div>", "<div class='post-comments wide'><p>{}</p></div>", "<footer><p>{}</p></footer>", "<div class='box newsletter'>{}</div>",
        "<section role=complementary>{}</section>", "<div class=\"col-4 sidebar\"><ul><li>{}</li></ul></div>", "<form>{}</form>", "<div class='site-footer'>{}</div>",
    ]
    said = " ".join(["So very true and well said by all of you"] * 3)
    page = "<article><p>Opening words</p>" + "".join(e.format(said) for e in extras) + "<p>Closing words</p></article>" + "".join(e.format(said) for e in extras)
    rows = spark.createDataFrame([(i, "u", page) for i in range(40)], "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    assert {r.text for r in main_text.extract_main_text(rows).collect()} == {"Opening words\nClosing words"}


@pytest.mark.parametrize("piece", ["<a", "<script", "<!", "<a '", "<p class="])
def test_broken_tags_take_linear_time(piece):
    start = time.process_time()
    main_text.main_text("<article>" + piece * (1_000_000 // len(piece)), {})
    assert time.process_time() - start < 8
