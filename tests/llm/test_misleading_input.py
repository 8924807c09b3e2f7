"""Pages, questions and labels that mislead a plain reading; all of them are made up."""

import random

import pytest
from starloom.llm import decontamination, html_text, toxicity

ARTICLE = "<p>A paragraph of the article that is long enough to count as one, with words.</p>"
REMARK = "<p>I think this is a long and thoughtful remark on what was said above, indeed.</p>"


@pytest.mark.parametrize("part", ["comments", "sidebar", "cookie-notice"])
@pytest.mark.parametrize("n", [2, 8, 20])
def test_long_parts_beside_the_article_stay_out(part, n):
    page = f"<body><div class='content'>{ARTICLE * 5}</div><div class='{part}'>{REMARK * n}</div></body>"
    found = html_text.page_text(page, html_text.page_model({}))
    assert found.count("A paragraph") == 5 and "thoughtful" not in found


@pytest.mark.parametrize("around", ["<form id='page'>{}</form>", "<div class='widget'>{}</div>", "<form><div class='main'>{}</div></form>"])
def test_a_form_or_class_around_the_whole_page_keeps_it(around):
    found = html_text.page_text(f"<body>{around.format(ARTICLE * 5)}</body>", html_text.page_model({}))
    assert found.count("A paragraph") == 5


def test_a_repeated_window_of_an_item_counts_once(spark):
    tail = " ".join(f"word{i}" for i in range(15))
    items = spark.createDataFrame([(1, f"Which of the following is the {tail}")], "item_id long, text string")
    quiz = " ".join(f"Which of the following is the other{i} answer{i} ?" for i in range(8))
    docs = spark.createDataFrame([(1, quiz), (2, f"Here it says: which of the following is the {tail} and more")], "doc_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()] == [2]


def test_items_in_scripts_without_spaces_are_found(spark):
    item = "水在标准大气压下沸腾时的温度是多少度"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = [(1, f"老师问我们{item}然后大家都回答了"), (2, "今天天气很好我们一起去公园散步吧"), (3, item)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 3]


def test_random_labels_make_almost_nothing_toxic(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdkm" for b in "aeiou" for c in ("lo", "rin", "ta", "sek", "mun", "vor")]

    def texts(n):
        return [" ".join(rng.choices(words, k=60)) for _ in range(n)]

    labelled = spark.createDataFrame([(t, int(rng.random() < 0.3)) for t in texts(400)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    fresh = spark.createDataFrame(list(enumerate(texts(300))), "doc_id long, text string")
    assert toxicity.score_toxicity(fresh, model).where("score >= 0.5").count() <= 15
    assert toxicity.score_toxicity(fresh, toxicity.fit_toxicity(labelled.where("false"))).count() == 300
