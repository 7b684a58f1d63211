"""The command line runs jobs, converts dumps and rejects unknown jobs."""

import pytest

from screenstats.__main__ import main
from tests.hand_catalog import write_hand_catalog


def test_job_to_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "regions")
    main(["job", "top_regions", "--catalog", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_job_prints(data_dir, capsys):
    main(["job", "movies_per_year", "--catalog", f"{data_dir}/sf0.001"])
    assert "num_films" in capsys.readouterr().out


def test_convert_then_report(spark, tmp_path, capsys):
    dumps = write_hand_catalog(tmp_path / "dumps")
    main(["convert", "--dumps", str(dumps), "--out", str(tmp_path / "catalog")])
    main(["job", "top_adult_genres", "--catalog", str(tmp_path / "catalog")])
    assert "Adult" in capsys.readouterr().out


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--catalog", "x"])


def test_job_parameters(data_dir, capsys):
    main(["job", "title_search", "--catalog", f"{data_dir}/sf0.001", "--phrase", "no such title at all"])
    assert "matching_aliases" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["job", "top_regions", "--catalog", f"{data_dir}/sf0.001", "--phrase", "x"])


def test_dumps_with_loose_quotes(spark, tmp_path):
    """A made-up title that opens with a quote and never closes it keeps its text and its line."""
    dumps = write_hand_catalog(tmp_path / "dumps")
    file = next(dumps.glob("title.basics.tsv"))
    file.write_text(file.read_text() + 'tt9999999\tmovie\t"Loose\t"Loose\t0\t2000\t\\N\t90\tDrama\n')
    main(["convert", "--dumps", str(dumps), "--out", str(tmp_path / "catalog"), "--unquoted"])
    row = spark.read.parquet(str(tmp_path / "catalog" / "title_basics.parquet")).where("tconst = 'tt9999999'").first()
    assert (row.primaryTitle, row.startYear) == ('"Loose', 2000)
