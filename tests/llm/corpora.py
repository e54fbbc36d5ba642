"""Helpers for building small test corpora with edge-case rows. All texts, names and numbers are synthetic."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "doc_key row key Score size copies spans weight count rank tokens set_id toxic labels level a.b`c".split()

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sä", "ti", "vo", "wen", "zur"]
_WORDS = [
    first + second + third
    for third in ("", *_SYLLABLES)
    for second in _SYLLABLES
    for first in _SYLLABLES
]


def generate_text(seed, num_words):
    """Generate a text of synthetic words drawn from a Zipf distribution."""
    weights = [1 / rank for rank in range(1, len(_WORDS) + 1)]
    return " ".join(random.Random(seed).choices(_WORDS, weights, k=num_words))


def edge_case_rows():
    """Return rows with nulls in every column, empty and very long texts, a duplicate row, and an ID with two texts."""
    duplicate_row = (9005, generate_text("repeated", 30), "en", "web")
    return [
        (9001, None, None, None),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c ", "en", ""),
        (9004, generate_text("long", 60_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (9005, "Ärger İ 😀 \x00\x1c " + "x" * 50_000, "de", "web"),
        (None, generate_text("nameless", 30), None, "web"),
        (None, None, None, None),
    ]


def create_document_table(rows):
    """Create an Arrow table from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENT_SCHEMA.names, (*row, row[1] and len(row[1]) or None)))
            for row in padded_rows
        ],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array(["extra"] * len(table), pa.string())
            )
    return spark.createDataFrame(table)


def documents(spark, rows):
    return with_conflicting_columns(spark, create_document_table(rows)).repartition(2)


def read_rows(source, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{source}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def is_held_out(doc_id, num_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == 1


def write_corpus(output_dir, rows, labels=(), benchmark=()):
    """Write the documents, labels and benchmark tables as Parquet, and return the directory path.

    Labels are (doc_id, quality, toxic) tuples, and benchmark items are (item_id, text) tuples.
    """
    table_specs = {
        "labels": (
            labels,
            pa.schema(
                {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
            ),
        ),
        "benchmark": (
            benchmark,
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        ),
    }
    pq.write_table(create_document_table(rows), output_dir / "documents.parquet")
    for name, (table_rows, schema) in table_specs.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in table_rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
