import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import cli
from tests.support import values


def test_job_writes_output_and_refuses_to_overwrite(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": ["two words", None]}),
        tmp_path / "documents.parquet",
    )
    output_path = str(tmp_path / "result")
    args = ["repeated_passages", str(tmp_path), output_path]

    cli.main(args)
    with pytest.raises(SystemExit):
        cli.main(args)

    assert "exists already" in capsys.readouterr().err
    assert values(spark.read.parquet(output_path), "doc_id", "n_words") == [
        (1, 2),
        (2, 0),
    ]


def test_help_lists_all_operators(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(operator.__name__ in help_text for operator in cli.OPERATORS)
