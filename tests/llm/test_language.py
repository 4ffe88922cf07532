"""Language identification tests: held-out accuracy and the effect of each signal. Languages and URLs are synthetic."""

import random

from pyspark.sql.functions import avg, col, expr

from largada.llm import queries
from largada.llm.language import (
    FusionConfig,
    identify_languages,
    convert_pages_to_documents,
)
from tests.llm.made_up import (
    make_document,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_documents,
    generate_text,
)

SHARED_WORD = "mama"


def test_corrects_missing_and_wrong_language_labels(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    declared_lang = expr(
        "CASE WHEN doc_id % 3 = 0 THEN NULL WHEN doc_id % 50 = 1 THEN 'en' ELSE lang END"
    )
    identified_df = identify_languages(
        docs.withColumn("declared", declared_lang), "declared"
    )
    held_out = identified_df.filter("NOT declared <=> lang").groupBy(
        col("declared").isNull()
    )
    accuracies = held_out.agg(avg(expr("int(kept AND language = lang)"))).collect()
    assert len(accuracies) == 2 and all(accuracy > 0.97 for _, accuracy in accuracies)


def test_resolves_ambiguous_text_from_metadata(spark):
    letter_mapping = str.maketrans("thoner", "kuzipw")
    texts = [
        f"{generate_text(random.Random(n), 40, ('th', 'on', 'er'))} {SHARED_WORD}"
        for n in range(60)
    ]
    rows = [
        make_document(0, text, f"https://www.paris.example/{n}", "FR-ca")
        for n, text in enumerate(texts)
    ]
    rows += [
        make_document(
            0, text.translate(letter_mapping), "http://me@Berlin.example:80", "de"
        )
        for text in texts
    ]
    cases = [
        (SHARED_WORD, "www.paris.example", None, "fr", True),
        (SHARED_WORD, "berlin.example", None, "de", True),
        (SHARED_WORD, "http://new.paris.example/", None, "fr", True),
        (SHARED_WORD, "http://unseen.at/", None, "de", True),
        (SHARED_WORD, "http://unseen.fr/", None, "fr", True),
        (SHARED_WORD, "one.test", "fr", "fr", True),
        (SHARED_WORD, "two.invalid", "de", "de", True),
        (texts[0], "berlin.example", None, "fr", True),
        ("qxj vgbq jjcs yyfl", "berlin.example", None, "und", False),
        ("12 + 34", "berlin.example", "de", "und", False),
    ]
    rows += [
        make_document(0, SHARED_WORD, "nowhere", None),
        *(make_document(0, *case[:3]) for case in cases),
    ]
    ambiguous_row, *actual_rows = collect_in_input_order(
        identify_languages(make_documents_df(spark, rows)), rows, "language", "kept"
    )[120:]
    assert [(actual["language"], actual["kept"]) for actual in actual_rows] == [
        case[3:] for case in cases
    ]
    assert 0.45 < ambiguous_row["confidence"] < 0.55 and not ambiguous_row["kept"]
    german_df = identify_languages(
        make_documents_df(spark, rows),
        fusion=FusionConfig(wanted=["de"], training_rows=20),
    ).filter("kept")
    assert german_df.select("language").distinct().collect() == [("de",)]


def test_keeps_edge_case_documents_containing_letters(spark):
    rows = make_edge_case_documents()
    for actual in collect_in_input_order(
        identify_languages(make_documents_df(spark, rows)), rows, "language", "kept"
    ):
        if not (actual["text"] or "").strip():
            assert (actual["language"], actual["confidence"], actual["kept"]) == (
                "und",
                0,
                False,
            )
        elif actual["doc_id"] != 9006:
            assert (actual["language"], actual["kept"]) == ("en", True)


def test_language_is_undetermined_without_any_labels(spark):
    rows = [make_document(1, "some words", lang=None), make_document(2, None, lang="?")]
    actual_rows = collect_in_input_order(
        identify_languages(make_documents_df(spark, rows), address=None),
        rows,
        "language",
        "kept",
    )
    assert [(actual["language"], actual["kept"]) for actual in actual_rows] == [
        ("und", True),
        ("und", False),
    ]


def test_extracts_visible_text_and_lang_attribute_from_html(spark):
    html = "<HTML class=x LANG='pt-BR'><style>p{}</style><script>'</p>'</script><!-- no -->"
    html += "<p>sim&nbsp;<b>já</b><script>x"
    pages = spark.createDataFrame(
        [(1, "u", html), (2, None, None)], "page_id long, url string, html string"
    )
    actual = [
        (row.text and row.text.split(), row.lang)
        for row in convert_pages_to_documents(pages).collect()
    ]
    assert actual == [(["sim", "já"], "pt-BR"), (None, None)]
