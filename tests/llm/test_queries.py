"""Test the queries and the pipeline on a snapshot of a thousand documents."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted
from tripledger.llm import queries, sql
from tripledger.scratch import materialize


def table(snapshot_dir: str, table_name: str) -> dict[int, dict]:
    arrow_table = pq.read_table(f"{snapshot_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table.to_pylist()))


def get_contaminated_ids(snapshot_dir: str) -> set[int]:
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = [normalize_text(row) for row in table(snapshot_dir, "benchmark").values()]
    texts = {
        doc_id: normalize_text(row)
        for doc_id, row in table(snapshot_dir, "documents").items()
    }
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


def test_extracts_article_from_every_page(spark, sample):
    pages = table(sample, "pages")
    actual = collect_sorted(
        queries.page_main_texts(spark, sample), "page_id", "text", "n_chars"
    )
    assert len(actual) == len(pages)
    for page_id, text, length in actual:
        article = re.search("(?s)<article>(.*)</article>", pages[page_id]["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        assert (text, length) == ("\n".join(filter(None, blocks)), len(text))


def test_flags_exactly_the_contaminated_documents(spark, sample):
    actual = collect_sorted(
        queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
    )
    expected = get_contaminated_ids(sample)
    assert expected and dict(actual) == {
        doc_id: doc_id in expected for doc_id in table(sample, "documents")
    }


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    ground_truth = table(sample, "documents")
    predictions = collect_sorted(queries.document_languages(spark, sample))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in predictions
    )
    correct = [
        lang == ground_truth[doc_id]["lang"]
        for doc_id, held_out, lang, _ in predictions
        if held_out
    ]
    assert len(predictions) == len(ground_truth) and sum(correct) >= 0.97 * len(correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample):
    ground_truth = table(sample, "labels")
    predictions_df = queries.document_toxicity(spark, sample).filter("held_out")
    confusion_matrix = Counter(
        (ground_truth[doc_id]["toxic"], predicted)
        for doc_id, predicted in collect_sorted(predictions_df, "doc_id", "predicted")
        if doc_id in ground_truth
    )
    assert confusion_matrix[1, 1] >= 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_shard_manifest_reports_sizes_checksums_and_resharding(spark, sample):
    texts = {
        doc_id: row["text"].encode()
        for doc_id, row in table(sample, "documents").items()
    }
    manifest = queries.document_shards(spark, sample).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in manifest} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert all(row.grown_shard in (row.shard, 8) for row in manifest)


def test_standard_mix_meets_token_targets(spark, sample):
    by_source = queries.source_mix(spark, sample).groupBy(
        "source", "source_size", "target"
    )
    _, sizes, targets, sampled_tokens = zip(
        *collect_sorted(by_source.agg(F.sum("taken")))
    )
    rows = table(sample, "documents").values()
    assert sum(sizes) == sum(len(row["text"].split()) for row in rows)
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert sampled_tokens == pytest.approx(targets, rel=0.02)


def test_detects_licenses_in_exactly_the_documents_with_notices(spark, sample):
    actual = collect_sorted(
        queries.document_licenses(spark, sample), "doc_id", "license"
    )
    assert {doc_id: license_name is not None for doc_id, license_name in actual} == {
        doc_id: bool(
            re.search("(?i)(licensed|released) under|rights reserved", row["text"])
        )
        for doc_id, row in table(sample, "documents").items()
    }


def test_secret_spans_are_sorted_by_start_and_hashed(spark, tmp_path):
    # Fake credentials.
    text = f"🚕 token = '{'a1' * 16}' AKIA{'X' * 12} ghp_{'x' * 36}"
    documents(spark, [text, None]).write.parquet(f"{tmp_path}/documents.parquet")
    base_spans = "assign:2:43,hex:11:43,access:45:61"
    assert collect_sorted(queries.document_secrets(spark, str(tmp_path))) == [
        (
            0,
            1,
            1,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},github_token:62:102",
        ),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_near_duplicates_match_reference_sql(spark, sample):
    result_df = queries.near_duplicate_documents(spark, sample)
    assert_matches_sql(result_df, sample, sql.NEAR_DUPLICATE_DOCUMENTS)


def test_pipeline_filters_deduplicates_and_shards_documents(spark, sample):
    input_docs = table(sample, "documents")
    labels = table(sample, "labels")
    rows = corpus_pipeline.run(spark, sample).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert all(input_docs[row.doc_id].items() <= row.asDict().items() for row in rows)
    assert set(doc_counts.values()) == {1, 2} and len(doc_counts) > 0.6 * len(
        input_docs
    )
    assert len({input_docs[doc_id]["text"] for doc_id in doc_counts}) == len(doc_counts)
    assert get_contaminated_ids(sample).isdisjoint(doc_counts)
    assert (
        sum(labels[doc_id]["toxic"] for doc_id in doc_counts if doc_id in labels) <= 2
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None), (1, ""), (None, "one"), (2, "two words"), (2, "two words")]],
)
def test_stages_preserve_columns_and_handle_edge_case_rows(spark, sample, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    input_columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample))
        assert docs.columns == input_columns
    assert set(collect_sorted(docs, "doc_id", "text")) == set(rows[2:])
