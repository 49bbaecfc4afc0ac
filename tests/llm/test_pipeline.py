from collections import Counter

import corpus_pipeline
from careroll.sources.scratch import materialize
from careroll.sources.tables import read_table, create_local_dataframe
from tests.llm.support import documents, insulting, make_edge_case_rows, generate_text
from tests.support import save_tables


def write_input_tables(spark, data_dir, rows, labels):
    tables = {
        "documents": documents(spark, rows, clashing=True),
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
    }
    return save_tables(data_dir, tables)


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 120), "abc"[n % 3]) for n in range(100, 400)]
    toxic_rows = [(n, insulting(n), "a") for n in range(400, 440)]
    near_duplicates = [
        (n + 1000, f"{text} footer", "c") for n, text, _ in clean_rows[:50]
    ]
    labels = [(n, int(n >= 400)) for n in range(100, 440, 2)]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        clean_rows + toxic_rows + near_duplicates + make_edge_case_rows(),
        labels,
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, deduplicated, mixed = (
        Counter(row[:3] for row in df.collect()) for df in stage_dfs[1:4]
    )
    assert non_toxic == Counter(clean_rows + near_duplicates + make_edge_case_rows())
    assert deduplicated == Counter(set(clean_rows + make_edge_case_rows()))
    assert mixed.keys() < deduplicated.keys() and max(mixed.values()) == 3
    packed = Counter(
        piece.doc_id for piece in stage_dfs[-1].filter("start = 0").collect()
    )
    assert packed == Counter(doc_id for doc_id, _, _ in mixed.elements())


def test_cli_writes_empty_output_for_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [write_input_tables(spark, tmp_path, [], []), f"{tmp_path}/packed"]
    )
    assert spark.read.parquet(f"{tmp_path}/packed").count() == 0
