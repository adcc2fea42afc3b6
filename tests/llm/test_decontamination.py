"""Tests for decontamination against a brute-force alignment. Benchmark items are synthetic."""

import random
import re

import pytest

from millgauge.llm import decontamination
from millgauge.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contamination,
)
from millgauge.llm.queries import benchmark_leaks
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    replace_random_words,
    prose,
    read_sample_rows,
    table,
    make_documents_with_ids,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_leaked_word_positions(text: list[str], item: list[str]) -> set[int]:
    positions = set()
    min_matches = max(min(len(item), 11), 7)
    for shift in range(-len(item), len(text)):
        matches = [
            i
            for i in range(max(shift, 0), len(text))[: len(item)]
            if i - shift < len(item)
        ]
        matches = [i for i in matches if text[i] == item[i - shift]]
        for start in matches:
            window = [i for i in matches if start <= i < start + 13]
            positions.update(window if len(window) >= min_matches else ())
    return positions


@pytest.mark.parametrize("max_slot_bits", [22, 1])
def test_leaks_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, max_slot_bits
):
    monkeypatch.setattr(decontamination, "_MAX_SLOT_BITS", max_slot_bits)
    rng = random.Random(13)
    items = [prose(rng, n) for n in (5, 7, 9, 12, 13, 14, 30, 50)]

    def make_excerpt() -> str:
        words = rng.choice(items).split()[rng.choice([0, 0, 3]) :][
            : rng.choice([11, 13, 16, 50])
        ]
        return replace_random_words(
            rng, " ".join(words), min(rng.randrange(4), len(words))
        )

    texts = [
        f"{prose(rng, rng.randrange(9))} {make_excerpt()} {make_excerpt()}"
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "“" + items[-1].upper().replace(" ", " —\n") + "”"]
    benchmark = table(spark, [*enumerate(items), (98, None), (99, "")], ITEM_SCHEMA)
    actual = collect_by_id(flag_contamination(documents(spark, texts), benchmark))
    for doc_id, text in enumerate(texts):
        item_leaks = [
            find_leaked_word_positions(tokenize_words(text), tokenize_words(item))
            for item in items
        ]
        assert actual[doc_id].leaked_words == sorted(set().union(*item_leaks))
        assert actual[doc_id].item_ids == [
            i for i, positions in enumerate(item_leaks) if positions
        ]
        assert actual[doc_id].contaminated == any(item_leaks)
    assert 50 < sum(row.contaminated for row in actual.values()) < 180


@pytest.mark.parametrize("max_wordings", [256, 3, 0])
def test_templated_items_match_brute_force_regardless_of_max_wordings(
    spark, max_wordings
):
    rng = random.Random(21)
    template = prose(rng, 12).split()

    def make_item() -> str:
        shared = " ".join(template[: rng.choice([7, 9, 10, 12])])
        return f"{prose(rng, rng.choice([0, 1, 5]))} {shared} {prose(rng, rng.choice([1, 2, 8]))}"

    items = [make_item() for _ in range(40)]
    passages = [rng.choice([make_item(), rng.choice(items)]) for _ in range(120)]
    texts = [
        f"{prose(rng, rng.randrange(3))} {replace_random_words(rng, x, rng.randrange(3))}"
        for x in passages
    ]
    benchmark = table(spark, enumerate(items), ITEM_SCHEMA)
    actual = collect_by_id(
        flag_contamination(
            documents(spark, texts), benchmark, max_wordings=max_wordings
        )
    )
    for doc_id, text in enumerate(texts):
        first_item_by_position = {}
        for item_id, item in enumerate(items):
            for position in find_leaked_word_positions(
                tokenize_words(text), tokenize_words(item)
            ):
                first_item_by_position.setdefault(position, item_id)
        assert actual[doc_id].leaked_words == sorted(first_item_by_position)
        assert actual[doc_id].item_ids == sorted(set(first_item_by_position.values()))
    assert 30 < sum(row.contaminated for row in actual.values()) < 100


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapConfig(masks=("1111111",))


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    item = prose(random.Random(2), 20)
    rows = [(1, item), (1, item), (None, item), (2, "clean"), (2, "clean"), (3, None)]
    input_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "contaminated", "item_ids", "seed"
    )
    clean_df = drop_contaminated(
        input_df,
        with_conflicting_columns(table(spark, [(None, item)] * 2, ITEM_SCHEMA)),
    )
    assert clean_df.dtypes == input_df.dtypes
    assert_rows(clean_df.select("doc_id", "text"), rows[3:])
    assert drop_contaminated(input_df, table(spark, [], ITEM_SCHEMA)).count() == len(
        rows
    )


def test_flags_sample_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(tokenize_words(row["text"])[1:-1])
        for row in read_sample_rows(medium_dir, "benchmark")
    ]
    rows = read_sample_rows(medium_dir, "documents")
    texts = {row["doc_id"]: " ".join(tokenize_words(row["text"])) for row in rows}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows(
        benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"), expected
    )
