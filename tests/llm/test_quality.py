"""Quality measures, language model, benchmark search, licences, quotations and pages."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from ingot.llm import decontamination, html_text, licenses, perplexity, quality_rules, queries, quotations
from ingot.llm.scratch import Scratch


def test_measures_equal_a_plain_count(odd_docs, odd_texts):
    def plain(t):
        t = t or ""
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", t), [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        times = Counter(zip(w, w[1:], w[2:]))
        again = {k for j in range(len(w) - 2) if times[tuple(w[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again)

    rows = quality_rules.judge(odd_docs).collect()
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted((str(i), *plain(t)) for i, t in odd_texts)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in rows)
    assert quality_rules.judge(odd_docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1"), spark.read.parquet(os.path.join(root, "sf0.1", "labels.parquet"))


def test_verdicts_agree_with_labels(spark, labelled):
    folder, labels = labelled
    rules = queries.quality_verdicts(spark, folder).select("doc_id", "base_failed", "kept").join(labels, "doc_id").where("not base_failed").toPandas()
    assert (rules.kept == (rules.quality == 1)).mean() > 0.98
    # Documents with even ids are held out from the model.
    docs = queries.read(spark, folder, "documents")
    model = perplexity.judge(docs, queries.trusted_documents(spark, folder).where("doc_id % 2 = 1")).join(labels, "doc_id").where("doc_id % 2 = 0").toPandas()
    toxic, model = model[model.toxic == 1], model[model.toxic == 0]
    assert model[model.quality == 1].kept.mean() > 0.98 and model[model.quality == 0].kept.mean() < 0.12
    # Only the English ones contain insults.
    assert toxic[(toxic.quality == 1) & (toxic.lang == "en")].kept.mean() < 0.05


def test_model_is_a_distribution_and_odd_rows_have_verdicts(spark, odd_docs, odd_texts):
    counts = np.random.default_rng(1).poisson(0.02, perplexity.SYMBOLS**3)
    chances = np.exp(perplexity.kneser_ney(counts)).reshape(-1, perplexity.SYMBOLS)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-3)
    trusted = spark.createDataFrame([(1,), (2,), (None,)], "doc_id bigint")
    rows = perplexity.judge(odd_docs, trusted).collect()
    assert len(rows) == len(odd_texts) and all(r.kept is not None for r in rows) and not any(r.kept for r in rows if not r.n_chars)
    assert all(r.kept == (r.n_chars > 0) for r in perplexity.judge(odd_docs, trusted.limit(0)).collect())
    assert perplexity.judge(odd_docs.limit(0), trusted).count() == 0


def _plain_surprise(trained, text):
    """Interpolated modified Kneser-Ney of five symbols, n-gram by n-gram."""
    table = lambda t: [0] * 4 + [int(perplexity._TABLE[min(ord(c), 0xFFFF)]) for c in t]
    counts = {5: Counter(tuple(s[i - 4:i + 1]) for s in map(table, trained) for i in range(4, len(s)))}
    for order in (4, 3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    taken = {k: perplexity.discounts(*(sum(n == i for n in c.values()) for i in (1, 2, 3, 4))) for k, c in counts.items()}

    def chance(gram):
        if not gram:
            return 1 / perplexity.SYMBOLS
        after = [n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        own, less = counts[len(gram)][gram], taken[len(gram)]
        return (own - less[min(own, 3)] + sum(less[min(n, 3)] for n in after) * chance(gram[1:])) / sum(after)

    symbols = table(text)
    return -sum(np.log(chance(tuple(symbols[i - 4:i + 1]))) for i in range(4, len(symbols)))


def test_surprise_equals_a_plain_model_over_any_number_of_shards(spark, make_docs):
    trained = ["the cat sat on the mat and the dog sat on the cat", "a dog and a cat, then the mat", "then that hat sat there"]
    texts = [*trained, "the hat on the dog", "zebra été 東京", "t", "", None]
    model = perplexity.Model(perplexity.count_ngrams(make_docs(list(enumerate(trained)))), Scratch(spark, "test-model"))
    for shard_rows in (1_000_000, 60):
        got = {r.doc_id: r.surprise for r in perplexity.surprise(make_docs(list(enumerate(texts))), model, shard_rows).collect()}
        assert np.allclose([got[i] for i in range(len(texts))], [_plain_surprise(trained, t or "") for t in texts], rtol=1e-4)


def test_one_strange_word_in_ordinary_prose_is_enough(spark, make_docs):
    words = "the quick brown fox jumps over a lazy dog while seven wise owls watch from an old oak near that quiet river".split()
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(words, 300)) for _ in range(80)]
    docs = make_docs([*enumerate(texts), (100, texts[0] + " zyxgkv " + texts[1]), (101, texts[0] + " 4929 1 " + texts[1])])
    kept = {r.doc_id for r in perplexity.judge(docs, spark.range(80).withColumnRenamed("id", "doc_id")).where("kept").collect()}
    assert 100 not in kept and kept >= {*range(80), 101}


def test_leaks_are_found_wherever_they_stand(spark, make_docs):
    # Made-up questions with answers.
    items = [(1, "Which river runs through the old town of the seven bridges and the two towers?", "It is the quiet Morava."),
             (2, "How many legs do eleven spiders and three very small birds have in total?", None), (3, None, None), (None, "a", "b")]
    question, answer = items[0][1], items[0][2]
    filler = " ".join(f"filler{i % 97} the of and" for i in range(900))
    docs = make_docs([(1, filler + " " + question + " " + answer + " " + filler), (2, question), (3, (question + "\n" + answer).upper()), (4, filler), (5, None), (6, ""),
                      (7, items[1][1] + " " + items[1][1]), (8, answer)])
    frame = spark.createDataFrame(items, "item_id bigint, question string, answer string")
    for at_once in (20_000, 1):
        found = decontamination.find_leaks(docs, frame, items_at_once=at_once).where("item_id is not null").collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 1), (7, 2)}
    assert decontamination.find_leaks(docs, frame.limit(0)).count() == 0 and decontamination.find_leaks(docs.limit(0), frame).count() == 0


def test_licences_in_other_spelling(make_docs):
    docs = make_docs([(1, "Some text.\nlicensed under the APACHE Licence — version 2\nmore"), (2, "Copyright 2020 Somebody\nReleased under the MIT License."), (3, "the MIT License"), (4, None), (5, "")])
    assert {tuple(r) for r in licenses.find_licenses(docs).collect()} == {(1, "Apache-2.0", False, 1), (2, "MIT", True, 1)}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_conversations_follow_quotations(spark):
    # Made-up mail: a thread with nested quotations, an answer that quotes only part, and odd rows.
    mail = [(1, 10, "Shall we meet?\nI am free on Monday."), (2, 11, "Monday is fine.\n> Shall we meet?\n> I am free on Monday."),
            (3, 12, "See you!\n> monday is FINE\n>> Shall we meet?"), (4, 13, "Me too.\n> I am free on   Monday."), (5, 14, None), (6, 15, "> never said"), (None, 16, "x"), (7, None, "> Shall we meet?")]
    messages = spark.createDataFrame(mail, "message_id bigint, sent bigint, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in quotations.build_conversations(messages).collect()}
    assert got == {1: (1, 0, None, mail[0][2]), 2: (1, 1, 1, "Monday is fine."), 3: (1, 2, 2, "See you!"), 4: (1, 1, 1, "Me too."), 5: (5, 0, None, ""), 6: (6, 0, None, ""),
                   None: (None, 0, None, "x"), 7: (7, 0, None, "")}
    assert quotations.build_conversations(messages.limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    words = "Text that tells the story in a number of plain words. "
    page = f"""<html><head><title>No</title><script>var a = "</p>";</script></head><body><nav><a href="/">Menu</a></nav><div class="cookie-notice">Accept</div>
      <div><h2>A heading</h2><p>{words * 5}<p>Caf&eacute;&nbsp;&amp; <b>more</b>
      of it. {words * 4}</div><div id="comments"><p>{words * 3}</p></div><aside>Else</aside><form>Name</form><footer>End</footer>"""
    text = html_text.main_text(page)
    assert text.split("\n")[-2:] == [(words * 5).strip(), "Café & more of it. " + (words * 4).strip()]
    assert not re.search("Menu|Accept|Else|Name|End|No$|var", text) and text.count(words.strip()) == 9
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (None, "u", "<p>Just text"), (4, "u", "<article><p>a</p></p></div><br>b <!-- c")], "page_id bigint, url string, html string")
    assert {(r.page_id, r.text, r.n_chars) for r in html_text.extract_text(pages).collect()} == {(1, "", 0), (2, "", 0), (None, "Just text", 9), (4, "a\nb", 3)}
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_the_article_needs_no_mark_and_stays_whole():
    words, links = "Text that tells the story in a number of plain words. ", "".join(f'<li><a href="/{i}">Elsewhere {i}</a></li>' for i in range(5))
    article = f"""<h1>Title</h1><p>{words * 9}</p><p>Short.</p><p class="social"><a href="/x">A paragraph that is one link</a></p>
      <ul><li>one</li><li>two</li></ul><table><tr><td><a href="/y">cell</a></td><td>7</td></tr></table><section><h2>Part</h2><p>{words * 2}</p></section>"""
    expected = ["Title", (words * 9).strip(), "Short.", "A paragraph that is one link", "one", "two", "cell", "7", "Part", (words * 2).strip()]
    for tag in ("article", "main", "div"):
        page = f"<body><div><ul>{links}</ul></div><{tag}>{article}</{tag}><div>{links}</div><div><p>About</p><p>Terms</p></div></body>"
        assert html_text.main_text(page).split("\n") == expected
    assert html_text.main_text(f"<ul>{links}</ul>") == ""
    assert len(html_text.main_text(f"<p>{words * 100_000}</p>")) == len(words) * 100_000 - 1
