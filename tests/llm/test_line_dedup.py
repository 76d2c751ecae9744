"""Test the suffix array, LCP intervals and line deduplication against brute force."""

import random
import re
from itertools import pairwise
from os.path import commonprefix

from fareloom.llm.line_dedup import drop_repeated_lines
from fareloom.llm.suffix_array import build_suffix_array, lcp_intervals
from tests.llm.corpus import check_and_collect, documents, sort_rows
from tests.support import get_final_plan


def test_suffix_ranks_and_lcp_intervals_match_brute_force(session):
    rng, rows, suffixes = random.Random(11), [], []
    for _ in range(25):
        symbols, offset = rng.choices(range(3), [6, 1, 1], k=rng.randint(1, 11)), len(
            rows
        )
        rows += [
            (offset + i, offset + len(symbols), symbol)
            for i, symbol in enumerate(symbols)
        ]
        suffixes += [tuple(symbols[i:]) for i in range(len(symbols))]
    sequences = session.createDataFrame(rows, "position long, end long, symbol long")
    suffix_array = build_suffix_array(sequences.coalesce(2), doublings_per_sort=1)

    ranked_suffixes = sorted(
        {(row.rank, suffixes[row.position]) for row in suffix_array.suffixes.collect()}
    )
    assert [suffix for _, suffix in ranked_suffixes] == sorted(set(suffixes))
    assert len(dict(ranked_suffixes)) == len(ranked_suffixes)
    lcp = {
        row.low: row.lcp
        for row in lcp_intervals(suffix_array).collect()
        if row.low > row.interval
    }
    for (_, previous_suffix), (rank, suffix) in pairwise(ranked_suffixes):
        assert lcp.get(rank, 0) == len(commonprefix([previous_suffix, suffix]))


def reference_line_dedup(texts, min_lines, min_chars):
    seen_suffixes = []
    for lines in (text.split("\n") for text in texts):
        removed_indices = set()
        for start in range(len(lines)):
            matches = (
                commonprefix([lines[start:], suffix]) for suffix in seen_suffixes
            )
            longest_match = max(matches, key=len, default=[])
            if (
                len(longest_match) >= min_lines
                and sum(map(len, longest_match)) >= min_chars
            ):
                removed_indices.update(range(start, start + len(longest_match)))
            seen_suffixes.append(lines[start:])
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def test_removes_duplicate_line_runs_meeting_min_length(session):
    rng = random.Random(12)
    common_lines = ["", "}", "menu", "a longer line"]
    texts = [
        "\n".join(
            ["start", *rng.choices([*common_lines, f"text {i}"], k=rng.randint(0, 12))]
        )
        for i in range(40)
    ]
    texts += ["echo\n" * 40, "menu\n" + "echo\n" * 32 + "}", texts[3]]
    deduped_df = drop_repeated_lines(
        documents(session, enumerate(texts)), min_lines=3, min_chars=10
    )
    assert check_and_collect(deduped_df, "doc_id", "text", "n_removed") == sort_rows(
        (doc_id, *result)
        for doc_id, result in enumerate(reference_line_dedup(texts, 3, 10))
    )


def test_handles_edge_cases_and_long_duplicates_without_python_udfs(session):
    notice = "All rights are reserved."
    long_text = "\n".join(f"verse {i}" for i in range(30_000))
    rows = [
        (None, notice),
        *[(1, long_text)] * 2,
        (2, long_text),
        (3, f"ok\n  {notice}\r\nok"),
        (3, "ok"),
    ]
    deduped_df = drop_repeated_lines(documents(session, [*rows, (4, None), (5, "")]))
    assert check_and_collect(
        deduped_df, "doc_id", "text", "n_lines", "n_removed"
    ) == sort_rows(
        [
            (None, notice, 1, 0),
            *[(1, long_text, 30_000, 0)] * 2,
            (2, "", 30_000, 30_000),
            (3, "ok\nok", 3, 1),
            (3, "ok", 1, 0),
            (4, None, 0, 0),
            (5, "", 0, 0),
        ]
    )
    plan = get_final_plan(deduped_df)
    assert "Python" not in plan and "Arrow" not in plan


def test_downstream_filter_does_not_recompute_split_per_line(session):
    notice = "All rights are reserved."
    long_text = "\n".join(f"verse {i}" for i in range(5_000))
    deduped_df = drop_repeated_lines(
        documents(session, [(1, notice), (2, f"{notice}\n{long_text}")])
    )
    filtered_df = deduped_df.filter("n_removed > 0 AND text != ''")
    assert check_and_collect(filtered_df, "doc_id", "text") == [(2, long_text)]
    indexed_arrays = re.findall(r"(\S+)\[lambda ", get_final_plan(filtered_df))
    assert indexed_arrays and all(
        re.fullmatch(r"lines#\d+", array) for array in indexed_arrays
    )


def test_empty_input(session):
    assert drop_repeated_lines(documents(session, [])).collect() == []
