"""End-to-end tests for the pipeline on a synthetic corpus and for all reports on empty tables."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from postyard.llm import queries
from postyard.llm.corpus import load
from postyard.session import write_scratch_table
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text, table

REPORTS = [
    corpus_pipeline.run,
    queries.exact_duplicate_groups,
    queries.archived_pages,
    queries.document_licenses,
    queries.source_mix,
    queries.embedding_groups,
    queries.personal_data,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.packed_pieces,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "Grobble" is a made-up insult. Only half of the documents are labelled.
    rows = [
        (n, generate_text(n + 1, 200) + " grobble" * (n % 5 == 0), "ac"[n % 2])
        for n in range(200)
    ]
    rows += [(300, rows[1][1].replace(" ", "  "), "a"), (301, rows[2][1].upper(), "a")]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(100)]
    labels_df = table(spark, labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    results = [table(spark, [*rows, *EDGE_CASE_DOCUMENTS])]
    results[0].write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == results[0].dtypes
        results.append(write_scratch_table(stage(spark, results[-1], str(tmp_path))))
    results[-1] = results[-1].where("start = 0")
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = (
        Counter(values(df, "doc_id")) for df in results
    )

    assert raw - non_toxic == Counter(range(0, 200, 5))
    assert non_toxic - exact_deduped == Counter([1, 1000, 1001, 1003])
    assert exact_deduped - near_deduped == Counter([301])
    assert mixed.keys() <= near_deduped.keys() and mixed[3] == 2
    assert packed == mixed


def test_empty_tables_give_empty_results(spark, data_root, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        df = load(spark, str(data_root / "sf0.001"), name)
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda report: report(spark, str(tmp_path)).collect(), REPORTS)
        )
