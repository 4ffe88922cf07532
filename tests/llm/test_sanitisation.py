"""Test PII and quasi-identifier detection against brute force. All addresses, numbers and names are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from largada.llm.identifiers import find_mentions
from largada.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.made_up import (
    make_documents_df,
    collect_in_input_order,
    numbered,
    make_edge_case_documents,
    generate_text,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_identifiers(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def spans_to_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_identifiers_match_reference_detectors(spark):
    rng = random.Random(8)
    fragments = [
        *("a@b.example", "x_", "@", "c.d", "10.0.0.1", "0255.", "256", "."),
        *("4111 1111 1111 1111", "4111-1111-1111-1112"),
        *(
            "+1 (555) 010-0199",
            "+",
            "-",
            " ",
            " ",
            "\n",
            "🏃",
            "é",
            "7",
            "30569309025904",
            "9" * 30,
        ),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
    ] + [None]
    mentions_df = make_documents_df(spark, numbered(texts)).select(
        "doc_id", find_mentions(col("text")).alias("found")
    )
    assert [spans_to_tuples(row.found) for row in sorted(mentions_df.collect())] == [
        find_expected_identifiers(text) for text in texts
    ]


def test_long_runs_and_many_matches_take_linear_time(spark):
    texts = [
        "1" * 500_000 + ".1",
        "1 " * 300_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
    ]
    texts += ["é 10.0.0.1, " * 20_000]
    sanitised_df = sanitise(make_documents_df(spark, numbered(texts))).orderBy("doc_id")
    assert [row.text for row in sanitised_df.collect()] == [
        *texts[:3],
        "[EMAIL]",
        " [IP], " * 20_000,
    ]


def test_quasi_identifiers_are_generalised_or_removed(spark):
    rng = random.Random(9)
    policy = SanitisationPolicy(broader={"quixley": "someone"}, hashes_per_broadcast=8)
    texts = [generate_text(rng, 20) for _ in range(300)]
    texts += [
        f"{generate_text(rng, 6)} Quixley of 77b lane, q@mail.example {generate_text(rng, 6)}"
        for _ in range(5)
    ]
    texts += ["copied sentence with c@mail.example"] * 5
    texts += [f"lane {generate_text(rng, 9)}" for _ in range(40)]
    texts += [
        f"{generate_text(rng, 900)} 🏃 QUIXLEY's",
        "\ufeffcall +1 555 010 0199@x.example\ufeff or 77b",
    ]
    rows = numbered(texts) + [
        row for row in make_edge_case_documents() if row["doc_id"] != 9005
    ]
    rows += [rows[300]]

    def extract_terms(text):
        return set(re.findall(r"[^\W_]+", (text or "").lower()))

    term_counts = defaultdict(int)
    entity_counts = defaultdict(int)
    cooccurrences = defaultdict(list)
    for text in (row["text"] for row in rows):
        masked_text = text
        for _, start, end in find_expected_identifiers(text):
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        for term in extract_terms(masked_text):
            term_counts[term] += 1
        for _, start, end in find_expected_identifiers(text):
            entity_counts[text[start:end]] += 1
            for term in extract_terms(masked_text):
                cooccurrences[text[start:end], term].append(text)
    disclosure_risk = defaultdict(float)
    for (entity, term), contexts in cooccurrences.items():
        pmi = math.log(
            len(rows) * len(contexts) / (entity_counts[entity] * term_counts[term])
        )
        disclosure_risk[term] = max(
            disclosure_risk[term], pmi / math.log(len(rows) / entity_counts[entity])
        )
    quasi_identifiers = {
        term for term, risk in disclosure_risk.items() if risk >= policy.generalise_from
    }
    rare_cooccurring_terms = set(
        "edouthan eredoust ingstonst ingéingan lyéwhing onthinger".split()
    )
    rare_cooccurring_terms |= set(
        "steraner stererst thanerwh thwhéé whouedou whééou".split()
    )
    assert quasi_identifiers == rare_cooccurring_terms | set(
        "quixley of 77b copied sentence with call or".split()
    )

    results = collect_in_input_order(
        sanitise(make_documents_df(spark, rows), policy), rows, "text", "spans"
    )
    for row, result in zip(rows, results):
        words = re.finditer(r"[^\W_]+", row["text"] or "")
        term_spans = [
            ("term", *word.span())
            for word in words
            if word[0].lower() in quasi_identifiers
        ]
        expected = find_expected_identifiers(row["text"]) + term_spans
        assert spans_to_tuples(result["spans"]) == sorted(
            expected, key=lambda span: span[1]
        )
        assert expected or result["text"] == row["text"]
    assert (
        " someone  [NUMBER] lane, [EMAIL] "
        in results[300]["text"]
        == results[-1]["text"]
    )
    assert results[305]["text"] == "   [EMAIL]"
    assert results[350]["text"] == texts[350].replace("QUIXLEY", "someone")
    assert results[351]["text"] == "\ufeff [PHONE]\ufeff  [NUMBER]"


@pytest.mark.parametrize(
    "openings",
    [["ask"], ["ask", "write to"], ["ask"] * 2000],
    ids=["one-document", "two-documents", "signature"],
)
def test_removes_name_that_only_occurs_with_one_email(spark, openings):
    texts = [f"{opening} Quixley at q@mail.example" for opening in openings] + [
        "ask or write to us at home"
    ] * 3000
    sanitised_df = (
        sanitise(make_documents_df(spark, numbered(texts)))
        .orderBy("doc_id")
        .select("text")
    )
    expected = [f"{opening}  at [EMAIL]" for opening in openings] + texts[
        len(openings) :
    ]
    assert [row.text for row in sanitised_df.collect()] == expected


def test_removes_name_regardless_of_distance_from_identifier(spark):
    filler = "and so on " * 500
    cases = {
        "4111 1111 1111 1111 exp 12/27 holder Quixley": "[CARD] exp 12/27 holder ",
        f"Zorbin {filler}z@mail.example {filler}Vantrel": f" {filler}[EMAIL] {filler}",
        "Plimmet plimmet@mail.example": " [EMAIL]",
        **{
            f"{word} plimmet@mail.example": f"{word} [EMAIL]"
            for word in ("and", "so", "on")
        },
    }
    clean_texts = ["exp 12/27 holder and so on"] * 50
    sanitised_df = (
        sanitise(make_documents_df(spark, numbered([*cases, *clean_texts])))
        .orderBy("doc_id")
        .select("text")
    )
    assert [row.text for row in sanitised_df.collect()] == [
        *cases.values(),
        *clean_texts,
    ]


def test_contact_list_does_not_cross_join_emails_and_names(spark):
    contact_list = "".join(
        f"name{index}x: u{index}@mail.example\n" for index in range(20_000)
    )
    sanitised_df = (
        sanitise(
            make_documents_df(spark, numbered([contact_list, contact_list, "hello"]))
        )
        .orderBy("doc_id")
        .select("text")
    )
    assert [row.text for row in sanitised_df.collect()] == [
        ": [EMAIL]\n" * 20_000
    ] * 2 + ["hello"]
