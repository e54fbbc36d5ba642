import random
import re
import string

import pytest

from reelmill.llm.substring_dedup import remove_duplicate_units
from tests.llm.corpora import documents, edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows


def deduplicate_lines(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        retained_lines = []
        for line in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
            dedup_key = tuple(
                word.lower().strip(string.punctuation) or word
                for word in split_words(line)
            )
            if not dedup_key or dedup_key not in seen:
                retained_lines.append(line)
            seen.add(dedup_key)
        results[doc_id, text] = "".join(retained_lines)
    return [(row[0], results[row[:2]]) for row in rows]


@pytest.mark.usefixtures("as_if_large")
def test_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(2)
    lines = [generate_text(seed, rng.randrange(2, 12)) for seed in range(60)]
    formatters = (
        str,
        str.upper,
        lambda line: f"  {line}!\r",
        lambda line: line.replace(" ", ",\t"),
        "😀 {}".format,
    )
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in [lines[1], *rng.choices(lines, k=4)]
        )
        for _ in range(150)
    ]
    rows = [*enumerate(texts, start=-5), (None, texts[0]), *edge_case_rows()]
    result = remove_duplicate_units(
        documents(spark, rows), passage_words=None
    ).collect()
    assert_same_rows([row[:2] for row in result], deduplicate_lines(rows))

    originals = dict(enumerate(texts, start=-5))
    for row in (row for row in result if row.doc_id in originals):
        restored = row.text
        for start, end in row.removed:
            restored = (
                restored[:start] + originals[row.doc_id][start:end] + restored[start:]
            )
        assert (
            restored == originals[row.doc_id]
            and len(restored) - len(row.text) == row.removed_chars
        )


def test_removes_short_lines_from_boilerplate_and_duplicate_documents(spark):
    rows_with_footer = [
        (doc_id, f"{generate_text(doc_id, 12)}\nRead more.\nShare")
        for doc_id in range(30)
    ]
    verse = "Rain falls\n\non the roof\nall night"
    result = remove_duplicate_units(
        documents(spark, [*rows_with_footer, (100, verse), (101, verse)])
    ).select("doc_id", "text")
    rows_without_footer = [
        (doc_id, f"{generate_text(doc_id, 12)}\n") for doc_id in range(1, 30)
    ]
    assert_same_rows(
        result, [rows_with_footer[0], *rows_without_footer, (100, verse), (101, "\n")]
    )


def test_removes_long_duplicate_passages_within_lines(spark):
    passages = [generate_text(f"passage {i}", 50) for i in range(40)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 30)} {passages[n % 40]} {generate_text(-n - 999, 20)}",
        )
        for n in range(120)
    ]
    short_overlap_rows = [
        (
            n,
            f"{generate_text(n, 40)} a{n} {generate_text('short', 24)} b{n} {generate_text(-n - 999, 40)}",
        )
        for n in (200, 201)
    ]
    result = {
        row.doc_id: row
        for row in remove_duplicate_units(
            documents(
                spark,
                [*rows, *short_overlap_rows, (300, "la " * 500), *edge_case_rows()],
            )
        ).collect()
    }
    assert {doc_id for doc_id, row in result.items() if row.removed} == {
        *range(40, 120),
        300,
    }
    assert all(
        result[n].longest_removed_words >= 25 and passages[n % 40] not in result[n].text
        for n in range(40, 120)
    )
    assert 25 <= len(result[300].text.split()) <= 50


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_units(documents(spark, [])).collect() == []
