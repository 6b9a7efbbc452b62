import random
from collections import Counter

import corpus_pipeline
from beatbook.llm.pieces import decode, load_model
from beatbook.workspace import materialize
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.made_up import make_df


def _write_corpus(spark, data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (i, generate_text(rng, 60), "aa", ("a", "b", None)[i % 3]) for i in range(60)
    ]
    clean_rows += [
        (None, generate_text(rng, 30)),
        (60, generate_text(rng, 30_000), None, "b"),
    ]
    low_quality_rows = [
        (100 + i, generate_text(rng, 60).replace(" ", " ### "), "aa", "a")
        for i in range(20)
    ]
    # This credential is fake test data.
    secret_row = (200, generate_text(rng, 60) + " password=made-up-value", "aa", "a")
    duplicates = [clean_rows[0], (201, clean_rows[1][1].upper(), "aa", "a")]
    edge_cases = [(300, text) for text in EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [*clean_rows, *low_quality_rows, secret_row, *duplicates, *edge_cases],
        ),
        "kept",
        "ids",
    )
    labels = [(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)]
    data_dir = _write_corpus(spark, tmp_path, docs_df, labels)

    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir), name))
    *stage_dfs, tokens_df = outputs[1:]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        Counter(to_sorted_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )
    assert filtered == Counter(
        row[:2] for row in [*clean_rows, secret_row, *duplicates]
    )
    assert deduplicated == Counter(row[:2] for row in [*clean_rows, secret_row])
    redacted_row = (200, secret_row[1].replace("password=made-up-value", "[REDACTED]"))
    assert redacted == Counter(row[:2] for row in [*clean_rows, redacted_row])
    assert stage_dfs[2].filter("n_chars <=> length(text)").count() == redacted.total()
    assert (
        set(mixed) <= set(redacted) and mixed[redacted_row] == max(mixed.values()) == 3
    )
    assert (
        Counter(to_sorted_rows(tokens_df.select("doc_id", decode("ids", load_model()))))
        == mixed
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, _write_corpus(spark, tmp_path, documents(spark, []), [])
    )
    assert (
        tokens_df.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
        and tokens_df.isEmpty()
    )
