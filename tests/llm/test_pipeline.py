"""End-to-end pipeline tests on a corpus with one injected test case per stage."""

import random

import corpus_pipeline
from tests.llm.corpus import random_text, table, random_words
from tests.support.compare import collect_column
from tillcast.runtime import materialize_as_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, documents, labels, benchmark_items):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (benchmark_items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{output_dir}/{name}.parquet")


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    clean_texts = {
        n: random_text(random.Random(n).randint(100, 300), n) for n in range(400)
    }
    # Junk documents are deliberately corrupted prose.
    junk_texts = {n: " $$$ ".join(random_words(100, n)) for n in range(400, 450)}
    benchmark_text = random_text(30, "item")
    injected_texts = {
        -1: clean_texts[1],
        500: clean_texts[2] + " w12345",
        501: f"{random_text(170, 'host')} {benchmark_text}",
    }
    documents = [
        (n, text, ["en", "de", None][n % 3], f"src{n % 5}", len(text))
        for n, text in (clean_texts | junk_texts | injected_texts).items()
    ]
    documents += [documents[7], (None, clean_texts[8], "en", "src0", None)]
    write_tables(
        spark,
        tmp_path,
        documents,
        [(n, 1) for n in range(0, 400, 2)],
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    dropped_ids = []
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize_as_parquet(stage(spark, docs_df, str(tmp_path)), name)
        assert filtered_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        dropped_ids.append(
            set(collect_column(docs_df)) - set(collect_column(filtered_df))
        )
        docs_df = filtered_df
    assert dropped_ids == [{*junk_texts, None}, {-1}, {500}, {501}]
    assert docs_df.count() == len(clean_texts)

    mixture = mix_stage(spark, docs_df, str(tmp_path)).collect()
    assert all(row.text == clean_texts[row.doc_id] for row in mixture)
    assert sum(row.taken_tokens for row in mixture) == len(
        " ".join(clean_texts.values()).split()
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
