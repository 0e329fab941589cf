"""Tests that the packed output reflects every pipeline stage. The email address is synthetic."""

import numpy as np

import corpus_pipeline
from callmetry.llm.tables import read_table
from callmetry.llm.tokens import Vocabulary
from tests.builders import rows
from tests.llm.corpus import TextGenerator, with_conflicting_columns


def test_each_stage_drops_or_modifies_only_targeted_documents(
    spark, data_folder, warehouse
):
    generator = TextGenerator()
    clean = [generator.sentences(12) for _ in range(30)]
    item = generator.sentences(3)
    low_quality = [
        " ".join(f"{word.upper()}!!" for word in generator.words(90)) for _ in range(6)
    ]
    pii_text = f"{generator.sentences(12)} Write to someone@example.org today."
    texts_to_drop = [
        *low_quality,
        None,
        "",
        clean[0],
        generator.edited(clean[1], 1),
        f"{generator.sentences(9)} {item}",
    ]
    data_dir = data_folder(
        documents=enumerate([*clean, pii_text, *texts_to_drop]),
        labels=[*((n, 1) for n in range(15)), *((n, 0) for n in range(31, 34))],
        benchmark=[(1, item)],
    )
    packed = corpus_pipeline.run(spark, data_dir, warehouse.root)

    def read_dirty_doc_ids(stage):
        assert (
            warehouse.read(stage).schema
            == read_table(spark, data_dir, "documents").schema
        )
        return [doc_id for (doc_id,) in rows(warehouse.read(stage), "doc_id")][30:]

    stages = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    assert list(map(read_dirty_doc_ids, stages)) == [
        [30, 39, 40, 41],
        [30, 41],
        [30],
        [30],
    ]
    vocabulary = Vocabulary.load()
    expected = [
        *clean,
        pii_text.replace("someone@example.org", "[EMAIL]"),
    ]
    token_ids = [
        np.frombuffer(row[-1], vocabulary.id_type()).tolist() for row in rows(packed)
    ]
    assert vocabulary.encoding().decode_batch(token_ids) == expected
    lengths = rows(warehouse.read(stages[-1]), "doc_id", "n_chars")
    assert lengths == list(enumerate(map(len, expected)))


def test_stages_preserve_extra_columns_on_empty_input(spark, data_folder, warehouse):
    data_dir = data_folder()
    docs = input_docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        docs = warehouse.publish(name, stage(spark, docs, data_dir))
    assert docs.count() == 0
