from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from faremart.llm import queries
from faremart.llm.byte_tokens import load_tokenizer
from faremart.sources.scratch import materialize
from tests.comparing import rows_of
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents_df,
    build_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)


def write_corpus(corpus_dir, docs_df, labels):
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    columns = [pa.array(labels, pa.int64()), pa.array(labels.values(), pa.int32())]
    pq.write_table(
        pa.table(columns, ["doc_id", "quality"]), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_texts = [generate_prose(rng, rng.randint(80, 300)) for _ in range(150)] + [
        generate_prose(rng, 3000)
    ]
    # The low-quality texts and the password are synthetic.
    low_quality_texts = [
        generate_prose(rng, 100).upper().replace(" ", "!! ") for _ in range(30)
    ]
    text_with_secret = f"{generate_prose(rng, 120)} password=madeUpForTheTest {generate_prose(rng, 30)}"
    repetitive_text = "\n".join([generate_prose(rng, 45)] * 3)
    texts = [
        *clean_texts,
        text_with_secret,
        repetitive_text,
        clean_texts[0],
        f"{clean_texts[1]} and more",
        *low_quality_texts,
    ]
    labels = {
        n: int(text not in low_quality_texts) for n, text in enumerate(texts) if n % 5
    }
    corpus_dir = write_corpus(
        tmp_path, add_conflicting_columns(create_documents_df(spark, texts)), labels
    )

    tokens_by_doc = defaultdict(bytes)
    for doc_id, _, token_bytes in sorted(
        rows_of(corpus_pipeline.run(spark, corpus_dir), "doc_id", "piece", "ids")
    ):
        tokens_by_doc[doc_id] += token_bytes
    tokenizer = load_tokenizer(queries.tokenizer_file(queries.BYTE_TOKENIZER))
    decoded_texts = {
        n: tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for n, token_bytes in tokens_by_doc.items()
    }
    assert decoded_texts == dict(
        enumerate(
            [
                *clean_texts,
                text_with_secret.replace("password=madeUpForTheTest", "<ASSIGN>"),
            ]
        )
    )


@pytest.mark.parametrize("kept_rows", ["true", "false"], ids=["odd rows", "no rows"])
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, tmp_path, kept_rows
):
    text = generate_prose(Random(1), 50)
    docs_df = create_edge_case_documents_df(
        spark, [*build_edge_case_rows(text), (None, text)]
    ).where(kept_rows)
    docs_df = docs_df.selectExpr("*", "CAST(NULL AS long) AS n_chars")
    corpus_dir = write_corpus(tmp_path, docs_df, {})
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert docs_df.count() == (2 if kept_rows == "true" else 0)
