import random

from pyspark.sql import functions as F

from ratescope.llm.languages import fit_text_model, identify_languages, page_evidence

#: Invented vocabularies of three languages.
STEMS = {"en": "the and with ship stone hand under light".split(), "de": "der und mit schiff stein unter licht für".split(), "fr": "le et avec navire pierre main sous lumière".split()}


def text(lang: str, seed: int, words: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(STEMS[lang]) + rng.choice(["", "", rng.choice(STEMS[lang])]) for _ in range(words))


def test_held_out_accuracy_and_evidence(spark):
    labelled = [(text(lang, i), lang.upper()) for lang in STEMS for i in range(60)] + [(None, "en"), ("x", None), ("y", "n/a")]
    model = fit_text_model(spark.createDataFrame(labelled, "text string, lang string"))
    assert model.languages == ["de", "en", "fr"]
    pages = [(i, f"http://w{i % 4}.{lang}.example.org/a", f"<html lang='{lang}'><script>var le=1</script><p>{text(lang, 1000 + i)}</p>") for i, lang in enumerate(list(STEMS) * 40)]
    pages += [
        (200, "http://w1.de.example.org/b", "<p>123</p>"),  # only its host speaks
        (201, "http://new.example.com/", "<html lang=fr><p>..."),  # only its markup speaks
        (202, "http://w1.de.example.org/c", f"<html lang=de><p>{text('en', 5, 200)}"),  # the text is clear
        (203, None, None),
    ]
    df = page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")).withColumn("p", F.lit(1))
    got = identify_languages(df, model, ["page_id", "p"])
    rows = {r.page_id: r for r in got.collect()}
    assert len(rows) == len(pages) and got.columns == ["page_id", "p", "lang", "probability", "text_lang", "declared", "host"]
    right = sum(rows[i].text_lang == lang for i, lang in enumerate(list(STEMS) * 40))
    assert right >= 0.95 * 120 and sum(rows[i].lang == lang for i, lang in enumerate(list(STEMS) * 40)) >= right
    assert [rows[i].lang for i in (200, 201, 202)] == ["de", "fr", "en"]
    assert 0 < rows[203].probability < 0.7
    assert identify_languages(df.limit(0), model, ["page_id"]).count() == 0


def test_labels_with_regions_and_many_languages(spark):
    """All languages with enough texts enter the model, however many; region and script don't matter."""
    codes = [a + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    rows = [(f"{code * 3} {i}", f"{code}{suffix}") for code in codes for i, suffix in enumerate(["", "-US", "_Latn_X", "-419", ""])]
    rows += [("few", "zz-ZZ"), ("none", "n/a")]
    model = fit_text_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == codes
    df = spark.createDataFrame([(1, None, "PA-Guru", "h")], "id long, text string, declared string, host string")
    assert identify_languages(df, model, ["id"]).first().lang == "pa"


def test_no_labels(spark):
    model = fit_text_model(spark.createDataFrame([], "text string, lang string"))
    df = spark.createDataFrame([(1, "some text", None, "h")], "id long, text string, declared string, host string")
    assert identify_languages(df, model, ["id"]).first().lang == "und"
