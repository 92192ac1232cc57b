"""Tests for line deduplication against a pure-Python reference implementation."""

import random
import re

from shelfcast.llm.line_dedup import build_keep_bitmaps, with_kept_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    values,
    with_clashing_columns,
)

FOOTER = "All rights reserved."


def reference_line_dedup(texts: list, ids: list) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_lines = [(text or "").split("\n") for text in texts]
    first_doc_id = {}
    for doc_id, lines in sort_nulls_last(zip(ids, doc_lines)):
        for line in lines:
            first_doc_id.setdefault(normalize(line), doc_id)
    kept_lines = [
        [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_id[normalize(line)] == doc_id
        ]
        for doc_id, lines in zip(ids, doc_lines)
    ]
    return sort_nulls_last(
        (n, len(old), len(old) - len(new), "\n".join(new))
        for n, old, new in zip(ids, doc_lines, kept_lines)
    )


def run_line_dedup(docs) -> list[tuple]:
    return values(
        with_kept_lines(docs, build_keep_bitmaps(docs)),
        "doc_id",
        "n_lines",
        "n_dropped",
        "kept_text",
    )


def test_random_lines_with_shared_footer_match_reference(spark):
    rng = random.Random(0)
    pool = [f"line number {n}" for n in range(400)] + [
        "",
        "short",
        "123456789",
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "😀" * 9,
    ]
    variants = [str, str.upper, "\t {} \r".format, "\u00a0{}".format]
    texts = [
        "\n".join(
            [
                *(
                    rng.choice(variants)(line)
                    for line in rng.choices(pool, k=rng.randint(0, 200))
                ),
                FOOTER,
            ]
        )
        for _ in range(60)
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    assert run_line_dedup(documents(spark, texts, ids)) == reference_line_dedup(
        texts, ids
    )


def test_first_document_keeps_all_occurrences_of_line(spark):
    text = f"{FOOTER}\nown words here\n{FOOTER}"
    assert run_line_dedup(documents(spark, [text, FOOTER])) == [
        (0, 3, 0, text),
        (1, 1, 1, ""),
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        FOOTER,
        FOOTER,
        FOOTER,
        f"first\n{FOOTER}",
        f"{FOOTER}\nsecond",
    ]
    ids = [*range(2 * len(EDGE_CASE_TEXTS)), None, 50, 50, 60, 60]
    docs = with_clashing_columns(
        documents(spark, texts, ids),
        "bitmap",
        "kept_lines",
        "text_hash",
        "line",
        "n_lines",
    )
    assert run_line_dedup(docs) == reference_line_dedup(texts, ids)
    assert set(
        values(with_kept_lines(docs, build_keep_bitmaps(docs)), "bitmap", "kept_lines")
    ) == {("mine", "mine")}
    assert run_line_dedup(docs.limit(0)) == []


def test_sparse_bitmap_stores_only_64_bit_words_with_dropped_lines(spark):
    lines = [f"{n}" for n in range(50_000)]
    lines[63] = lines[40_000] = FOOTER
    texts = [FOOTER, "\n".join(lines)]
    (row,) = build_keep_bitmaps(documents(spark, texts)).collect()
    assert row.keep_bitmap == [(0, 2**63 - 1), (624, -2)]
    assert run_line_dedup(documents(spark, texts)) == reference_line_dedup(
        texts, [0, 1]
    )


def test_ignores_stale_bitmap_when_text_changes(spark):
    bitmaps_df = build_keep_bitmaps(documents(spark, [FOOTER, FOOTER]))
    assert values(
        with_kept_lines(documents(spark, ["new"], [1]), bitmaps_df), "kept_text"
    ) == [("new",)]


def test_plan_range_partitions_only_hashes_and_has_no_python_udfs(spark, capsys):
    build_keep_bitmaps(documents(spark, [FOOTER])).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange rangepartitioning(high") == 2
        and plan.count("Exchange") == 3
    )
    assert not re.search(r"Python|Arrow|Pandas|\btext#", plan)
