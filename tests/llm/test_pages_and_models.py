import random

import numpy as np
from kapflow.llm import html, language, toxicity

# A made-up page with every kind of element that isn't part of its article.
PAGE = """<html lang="en"><head><title>T</title><style>p{}</style><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Title &amp; more</h1><p>First   <b>bold</b>
text of the article that goes on for a while.<p>Second<br>line</p><form><input><button>Send</button></form>
<p>Short.</p><div class="comments"><p>Nice post, I liked reading it very much indeed!</p></div></article>
<aside>See also</aside><div id="ad-1">Buy now</div><footer>&copy; us</footer></body></html>"""


def test_main_text():
    assert html.main_text(PAGE) == ("Title & more\n\nFirst bold text of the article that goes on for a while.\n\n"
                                    "Second line\n\nShort.")
    assert html.main_text(None) == html.main_text("") == html.main_text("<p></p>") == ""
    assert html.main_text("just text") == "just text"
    assert html.main_text("<article><p>cut off in the mid") == "cut off in the mid"


def test_inline_elements_stay_whatever_their_class():
    page = ("<body><nav class='menu'><a class='ad' href='/'>Home</a></nav><article><h1>Title</h1>"
            "<p>See the <a class='widget' href='/list'>list</a> and <span class='notice'>mind this</span>.</p>"
            "<pre><code>x = 1 <span class='token comment'># one</span></code></pre><div class='notice'>We moved.</div></article></body>")
    assert html.main_text(page) == "Title\n\nSee the list and mind this.\n\nx = 1 # one"


def test_pages_without_an_article_element():
    links = "".join(f"<li><a href='/{i}'>go {i}</a></li>" for i in range(9))
    text = "A long sentence with many words that tells the reader something. " * 3
    page = f"<body><div><ul>{links}</ul></div><div><p>{text}</p><p>Yes.</p><p>{text}</p></div></body>"
    assert html.main_text(page) == f"{text.strip()}\n\nYes.\n\n{text.strip()}"


def test_articles_inside_containers_named_after_side_parts():
    text = "A long sentence with many words that tells the reader something. " * 3
    article = f"<h1>Title</h1><p>{text}</p><p>Short.</p>"
    found = f"Title\n\n{text.strip()}\n\nShort."
    menu = "<nav><a href='/'>Home</a></nav><div class='sidebar'><article>Another story</article></div>"
    for page in (f"<form id='aspnetForm'>{menu}<select><option>Choose</select><div>{article}</div></form>",
                 f"<div class='content-sidebar-wrap'>{menu}<main>{article}</main></div>",
                 f"<div class='has-sidebar'>{menu}<div>{article}</div></div>",
                 f"<div class='sidebar'>{menu}<main>{article}</main></div>",
                 f"<div class='widget'>{menu}<article>{article}</article></div><p>Our site</p>"):
        assert html.main_text(f"<body>{page}</body>").removesuffix("\n\nOur site") == found


def test_short_sections_of_an_article_stay():
    long, short = "<p>" + "many words " * 72 + "</p>", "<p>" + "few words " * 6 + "</p>"
    links = "<div><a href='/1'>One</a> <a href='/2'>Two</a></div>"
    for tag in ("section", "div"):
        page = f"<body>{links}<div>{links}<{tag}>{long * 10}</{tag}><{tag}>{short * 3}</{tag}></div></body>"
        found = html.main_text(page).split("\n\n")
        assert [len(x) for x in found] == [791] * 10 + [59] * 3


def test_languages_use_all_evidence(spark):
    samples = {"en": "the house and the water of the people", "de": "das haus und das wasser der leute sind"}
    texts = spark.createDataFrame([(i, samples[x], x) for i, x in enumerate(["en", "de"] * 20)],
                                  "doc_id long, text string, lang string")
    model = language.learn_trigrams(texts)
    rows = [(i, f"http://b.example.de/{i}", f"<html lang='de'><p>{samples['de']}</p>") for i in range(20)]
    rows += [(20 + i, f"http://a.example.com/{i}", f"<html lang=en><p>{samples['en']}</p>") for i in range(20)]
    rows += [(50, "http://b.example.de/x", ""), (51, "http://a.example.com/x", None), (52, None, None),
             (53, "http://c.example.com/", "<html lang='de'></html>"), (None, "?", "<p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["lang"] for r in language.identify_languages(pages, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == ("de" if i < 20 else "en") for i in range(40))
    assert (found[50], found[51], found[53]) == ("de", "en", "de")
    assert language.identify_languages(pages.limit(0), model).count() == 0


def test_toxicity_learns_pairs_of_terms(spark, odd_docs):
    """Made-up words: a slur is toxic only where a group is named."""
    draw = random.Random(3)

    def rows(start, count):
        for i in range(start, start + count):
            slur, group = draw.random() < 0.5, draw.random() < 0.5
            noise = [f"n{draw.randrange(50)}" for _ in range(6)]
            yield i, " ".join(noise + ["slur"] * slur + ["folk"] * group), int(slur and group)

    learned, other = list(rows(0, 2000)), list(rows(5000, 500))
    docs = spark.createDataFrame([r[:2] for r in learned], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in learned], "doc_id long, toxic int")
    model = toxicity.train_on(labels, docs)
    held = toxicity.score_toxicity(spark.createDataFrame(other, "doc_id long, text string, toxic int"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in held) >= 0.97 * len(held)
    scored = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scored) == 10 and all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.score_toxicity(odd_docs.limit(0), model).count() == 0
    untrained = toxicity.train_on(labels.limit(0), docs)
    assert toxicity.score_toxicity(docs.limit(1), untrained).first()["score"] == 0.5


def test_toxicity_learns_pairs_with_a_neutral_word():
    """Made-up words: as many texts with "folk" are toxic as without, but "slur" is toxic only beside it."""
    draw, known = random.Random(3), {}
    texts, labels = [], []
    for _ in range(5000):
        folk, slur = draw.random() < 0.5, draw.random() < 0.1
        vile = not folk and draw.random() < 0.1
        noise = [f"n{draw.randrange(50)}" for _ in range(6)]
        texts.append(np.array(toxicity.hashed_terms(" ".join(noise + ["slur"] * slur + ["folk"] * folk + ["vile"] * vile), known)))
        labels.append(float(vile or slur and folk))
    model = toxicity.train(texts[:4000], np.array(labels[:4000]))
    held = texts[4000:]
    scores = model.scores(np.concatenate(held), np.r_[0, np.cumsum([len(x) for x in held])[:-1]])
    assert np.mean((scores >= 0.7) == np.array(labels[4000:])) >= 0.99


def test_toxicity_learns_pairs_of_neutral_words():
    """Made-up words: "red" and "kite" are as toxic alone as any word, and always so together."""
    draw, known = random.Random(5), {}
    texts, labels, pairs = [], [], []
    for _ in range(10_000):
        red, kite = draw.random() < 0.2, draw.random() < 0.2
        vile = not (red or kite) and draw.random() < 0.2
        noise = [f"n{draw.randrange(300)}" for _ in range(12)]
        texts.append(np.array(toxicity.hashed_terms(" ".join(noise + ["red"] * red + ["kite"] * kite + ["vile"] * vile), known)))
        labels.append(float(vile or red and kite))
        pairs.append(red and kite)
    model = toxicity.train(texts[:7000], np.array(labels[:7000]))
    held = texts[7000:]
    caught = model.scores(np.concatenate(held), np.r_[0, np.cumsum([len(x) for x in held])[:-1]]) >= 0.7
    assert np.mean(caught[np.array(pairs[7000:])]) >= 0.9
    assert not caught[np.array(labels[7000:]) == 0].any()


def test_repeated_ids_count_once(spark, monkeypatch):
    """Made-up rows: one id with many labels and texts."""
    docs = spark.createDataFrame([(1, f"text {i}", "en") for i in range(50)] + [(2, "other", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, i % 2) for i in range(50)] + [(2, 0)], "doc_id long, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: seen.append((len(texts), labels.tolist())))
    toxicity.train_on(labels, docs)
    assert seen == [(2, [1.0, 0.0])]
    once = spark.createDataFrame([(1, "text 0", "en"), (2, "other", "en")], docs.schema)
    assert np.array_equal(language.learn_trigrams(docs)["en"], language.learn_trigrams(once)["en"])
