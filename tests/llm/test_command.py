import pytest

from tests.llm.support import unpack_token_ids, count_row_tuples, write_tables
from winledger.llm import __main__ as command
from winledger.llm.token_files import TokenFileReader

DOCUMENTS = [
    (1, "the same few words"),
    (2, "The same  few words"),
    (3, "something else entirely"),
]


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    return write_tables(tmp_path, documents=DOCUMENTS)


def test_output_is_readable_after_scratch_table_cleanup(spark, tables):
    command.main(["near_duplicates", tables, f"{tables}/groups"])
    assert set(
        count_row_tuples(
            spark.read.parquet(f"{tables}/groups"), "doc_id", "component_id"
        )
    ) == {(1, 1), (2, 1), (3, 3)}


def test_token_files_option_is_required_and_sets_output_directory(
    spark, tables, word_bpe
):
    argv = ["stored_token_ids", tables, f"{tables}/report"]
    with pytest.raises(SystemExit):
        command.main(argv)
    command.main([*argv, "--token-files", f"{tables}/tokens"])
    stored_ids = {
        row.doc_id: unpack_token_ids(row.token_ids)
        for row in TokenFileReader(spark, f"{tables}/tokens").documents().collect()
    }
    assert stored_ids == {
        doc_id: (*word_bpe.ids(text), 2) for doc_id, text in DOCUMENTS
    }
