"""All texts in this file are synthetic, including the nonsense word that marks toxic documents."""

import pytest

import corpus_pipeline
from filmlake.llm.piece_sampling import decode_pieces
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, make_df_with_conflicts, generate_text

SYLLABLES = {"en": "th er on an ing ly", "fr": "é ou que eau ment ai"}
BENCHMARK_ITEM = generate_text(999, 30, SYLLABLES["en"])


def text(seed: int, lang: str = "en") -> str:
    return generate_text(seed, 120, SYLLABLES[lang])


CLEAN_ROWS = [
    (doc_id, text(doc_id, lang), lang) for doc_id, lang in enumerate(["en", "fr"] * 60)
]
LONG_TEXT = generate_text(5000, 110_000, SYLLABLES["en"])
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(200, None, "en"), (201, "", None), (202, "12 34 !?", "fr")],
    "toxicity": [(doc_id, f"{text(doc_id)} blarg", "en") for doc_id in range(300, 330)],
    "simhash_near_dedup": [
        (400, CLEAN_ROWS[0][1], "en"),
        (401, CLEAN_ROWS[2][1].upper(), "en"),
        (402, f"{LONG_TEXT} on", "en"),
    ],
    "benchmark_decontamination": [
        (500, f"{text(500)} {BENCHMARK_ITEM} {text(501)}", "en")
    ],
}
RETAINED_ROWS = [*CLEAN_ROWS, (150, LONG_TEXT, None)]


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    labels = [
        (doc_id, int(doc_id >= 300))
        for doc_id, *_ in rows
        if doc_id < 100 or 300 <= doc_id < 325
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df_with_conflicts(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df_with_conflicts(
        spark, [(1, BENCHMARK_ITEM)] * bool(rows), "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        sum(DROPPED_ROWS_BY_STAGE.values(), [*RETAINED_ROWS, CLEAN_ROWS[5]]),
    )


def test_each_stage_drops_exactly_the_expected_rows(spark, corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        retained_df = spark.read.parquet(str(tmp_path / name))
        assert retained_df.schema == docs_df.schema
        assert (
            sorted(
                row[:3]
                for row in set(collect_sorted_rows(docs_df))
                ^ set(collect_sorted_rows(retained_df))
            )
            == DROPPED_ROWS_BY_STAGE[name]
        )
        docs_df = retained_df


def test_pipeline_encodes_each_retained_document_once(spark, corpus_dir):
    decoded_df = decode_pieces(corpus_pipeline.run(spark, corpus_dir))
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        row[:2] for row in RETAINED_ROWS
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
