import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import generate_words
from tests.support import rows
from tillroll.llm import corpus
from tillroll.scratch import materialize

# The insult and the password are synthetic test data.
INSULT = "dimwit"
PASSWORD = "password=hunter2hunter2"
FOOTER = "This line stands under many of the pages."

ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}
DOCUMENTS_SCHEMA = pa.schema(
    {name: ARROW_TYPES[dtype] for name, dtype in corpus.DOCUMENT_SCHEMA.items()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_tables(output_dir, texts, labels) -> str:
    doc_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts
    ]
    label_rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    pq.write_table(
        pa.Table.from_pylist(doc_rows, DOCUMENTS_SCHEMA),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture
def texts():
    rng = random.Random(11)
    word_lists = [generate_words(rng, 100) for _ in range(120)]
    for toxic_doc in word_lists[::6]:
        toxic_doc[::25] = [INSULT] * 4
    texts = dict(enumerate(map(" ".join, word_lists)))
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in (0, 1, 2)}
    texts |= {5: f"{texts[5]} {PASSWORD}", 200: texts[3], 201: f"{texts[4]} more"}
    return texts | {
        202: None,
        203: "",
        204: " ".join(generate_words(rng, 30_000)),
        None: texts[3],
    }


def test_each_stage_processes_previous_stage_output(spark, tmp_path, texts):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(100)]
    data_dir = write_tables(tmp_path, [*texts.items(), (7, texts[7])], labels)
    expected_changes = [
        (range(0, 120, 6), {}),
        ([200], {2: texts[2].removesuffix(f"\n{FOOTER}")}),
        ([201], {}),
        ([], {5: texts[5].replace(PASSWORD, "password=[REDACTED]")}),
    ]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    docs = corpus.read_documents(spark, data_dir)
    conflicting_cols = {
        name: F.lit("extra") for name in ("score", "n_removed", "class_id", "length")
    }
    for (_, stage), (dropped_ids, updates) in zip(
        cleaning_stages, expected_changes, strict=True
    ):
        texts = {
            doc_id: text
            for doc_id, text in (texts | updates).items()
            if doc_id not in dropped_ids
        }
        docs = materialize(stage(spark, docs.withColumns(conflicting_cols), data_dir))
        assert (
            docs.dtypes == list(corpus.DOCUMENT_SCHEMA.items())
            and docs.count() == len(texts) + 1
        )
        actual = {
            doc_id: values
            for doc_id, *values in rows(docs, "doc_id", "text", "n_chars")
        }
        assert actual == {
            doc_id: [text, len(text or "")] for doc_id, text in texts.items()
        }
    assert set(
        rows(pack(spark, docs.withColumns(conflicting_cols), data_dir), "doc_id")
    ) == set(texts)


def test_empty_input_returns_empty_plan_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr("tillroll.scratch.shared_folder", lambda _: str(shared_dir))
    plan_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert plan_df.count() == 0 and "sequence_id" in plan_df.columns
    scratch_names = [path.name.split("-")[1] for path in shared_dir.iterdir()]
    assert sorted(scratch_names) == sorted(name for name, _ in corpus_pipeline.STAGES)
