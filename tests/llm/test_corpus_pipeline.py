"""Test the output of each pipeline stage. All documents and the credential are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from themeloom.llm.tables import SCHEMAS
from themeloom.sources.tables import write_table


@pytest.fixture
def item():
    return prose(random.Random(1), 25)


@pytest.fixture
def folder(spark, tmp_path, item):
    create_df(spark, [(1, item)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_or_updates_only_targeted_rows(spark, folder, item):
    rng = random.Random(2)
    texts = dict(enumerate(prose(rng, 120) for _ in range(30)))
    secret_template = f"{prose(rng, 30)} password={{}} {prose(rng, 9)}"
    texts |= {
        40: None,
        41: "",
        42: "123 ?!",
        43: prose(rng, 40_000),
        None: prose(rng, 50),
    }
    texts |= {
        50: texts[3],
        51: replace_random_words(rng, texts[4], 1),
        60: f"{prose(rng, 900)} {item}",
    }
    texts |= {70: secret_template.format("9f3c07d1e2ab4568cd")}
    rows = [(id_, text, "aa", None, -1) for id_, text in texts.items()]
    docs = create_df(spark, rows + rows[:2], SCHEMAS["documents"])
    docs = with_conflicting_columns(docs, "doc", "secrets", "tokens")
    columns = docs.columns
    remaining_ids = [*texts, 0, 1]

    dropped_ids_by_stage = [[40, 41, 42], [0, 1, 50, 51], [60], []]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.columns == columns
        assert_rows_equal(docs.select("doc_id"), zip(remaining_ids))

    masked = secret_template.format("[SECRET]")
    expected = [row for row in rows if row[0] in remaining_ids and row[0] != 70]
    expected.append((70, masked, "aa", None, len(masked)))
    assert_rows_equal(
        docs,
        [(*row, *CONFLICTING_COLUMNS, "doc", "secrets", "tokens") for row in expected],
    )
    tokens_df = corpus_pipeline.tokenize(spark, docs, folder)
    assert_rows_equal(
        tokens_df.select("doc_id", "round_trips"),
        [(id_, True) for id_ in remaining_ids],
    )


def test_empty_table_passes_through_all_stages(spark, folder, tmp_path):
    create_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").collect() == []
    assert all((tmp_path / "out" / name).is_dir() for name, _ in corpus_pipeline.STAGES)
