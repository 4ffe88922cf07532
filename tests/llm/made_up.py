"""Synthetic test documents, including edge cases."""

import random
import re
import string

import pyarrow as pa

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WHITESPACE = " \t\n\x0b\x0c\r"
# Names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "doc variant given_0 given_1 host words node rank digest count position signals fit learn tie point dropped "
    "size n_words kept spans shard score language class_id copies N_Lines a.b"
).split()
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(
    rng,
    num_words,
    syllables=("th", "er", "on", "an", "ing", "st", "ou", "ly", "ed", "wh", "é"),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_document(doc_id, text, source="a", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def numbered(texts, source="a"):
    return [make_document(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_edge_case_documents():
    """Return documents covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_doc = make_document(9001, generate_text(rng, 70), "b")
    return [
        make_document(None, None, None, None),
        make_document(None, generate_text(rng, 60)),
        make_document(None, generate_text(rng, 60), None),
        make_document(9000, None),
        duplicate_doc,
        duplicate_doc,
        make_document(9001, generate_text(rng, 70), "b"),
        make_document(9002, ""),
        make_document(9003, " \n\t\n\r\n", "É"),
        make_document(
            9004, "\n".join(generate_text(rng, 12) for _ in range(3000)), lang=None
        ),
        make_document(9005, "x" * 1_100_000, ""),
        make_document(9006, "\ufeffÇA İ ß\xa0🏃\0 x\x0by\x1cz\u2028ÇA\r\nÇA\r\n"),
        make_document(-(2**62), generate_text(rng, 3), "Z"),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from ``rows``, adding the conflicting columns and each row's index as ``row_no``."""
    table = pa.Table.from_pylist(
        [dict.fromkeys(CONFLICTING_COLUMNS, "given") | row for row in rows], SCHEMA
    )
    indexed_table = table.append_column(
        "row_no", pa.array(range(len(rows)), pa.int64())
    )
    return spark.createDataFrame(indexed_table).repartition(partitions)


def collect_in_input_order(result_df, input_rows, *replaced_columns):
    """Collect results in input order, asserting that all input columns except ``replaced_columns`` are unchanged."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    actual_rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["row_no"])
    assert [row["row_no"] for row in actual_rows] == list(range(len(input_rows)))
    for name in set(SCHEMA.names) - set(replaced_columns):
        assert [row[name] for row in actual_rows] == [
            row.get(name, "given") for row in input_rows
        ], name
    return actual_rows
