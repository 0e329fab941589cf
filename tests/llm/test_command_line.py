"""Tests for running an operator from the command line."""

from callmetry.llm.__main__ import main
from tests.builders import rows


def test_writes_result_under_query_name(data_folder, warehouse):
    main(
        ["repetition_rules", data_folder(documents=[(1, "two words")]), warehouse.root]
    )
    assert rows(warehouse.read("results/repetition_rules"), "doc_id", "n_words") == [
        (1, 2)
    ]
