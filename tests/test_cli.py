import pyarrow.parquet as pq
import pytest

from newsgraph.cli import main
from tests.support import make_feed_line, write_archive, write_lines


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    jobs = dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert (
        "quarter-hours" in jobs["feed_gaps"]
        and "stream_theme_tone" in jobs
        and "read_articles" not in jobs
    )


def test_ingests_deduplicates_and_queries_feed(spark, tmp_path, capsys):
    names = ["20240301000000.kg.csv", "20240301001500.kg.csv"]
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    dir_args = [f"--{name}={tmp_path}/{name}" for name in ("landing", "mirror")]
    write_lines(
        tmp_path / "feed.args",
        [warehouse_arg, *dir_args, f"--master-list={(tmp_path / 'served').as_uri()}"],
    )
    for file_count, name in enumerate(names, start=1):
        write_archive(
            tmp_path / "mirror",
            name,
            [make_feed_line(record_id=f"{name[:14]}-0", themes_v1=f"{file_count};")]
            * 2,
        )
        write_lines(
            tmp_path / "served",
            [
                f"1 ab http://feed.example/{file_name}.zip"
                for file_name in names[:file_count]
            ],
        )
        main(
            [
                "cycle",
                f"@{tmp_path}/feed.args",
                "--start-date=2024-03-01",
                "--period=15min",
            ]
        )
    main(["tidy", warehouse_arg, "--remove-repeats"])

    main(
        [
            "run",
            "records_by_theme",
            warehouse_arg,
            "--set=theme=2",
            f"--save={tmp_path}/found",
        ]
    )
    main(["sql", "SELECT concat(count(*), ' stored') FROM articles", warehouse_arg])

    assert [
        record_id["file_stamp"]
        for record_id in pq.read_table(tmp_path / "found")[0].to_pylist()
    ] == [20240301001500]
    assert "|2 stored|" in capsys.readouterr().out.replace("  ", "").replace("| ", "|")
    main(["superseded", warehouse_arg])
    assert (
        f"{tmp_path}/warehouse/load_ledger/write_no=0"
        in capsys.readouterr().out.split()
    )


def test_loads_codebook_from_file(spark, tmp_path, caplog):
    write_lines(
        tmp_path / "codebook.txt",
        ["header", "c1.1\t1\t1\tCOUNT\teng\tMoods\tCalm\tnone", "cut"],
    )
    main(["codebook", f"{tmp_path}/codebook.txt", f"--output={tmp_path}/codebook"])
    assert "Codebook: 2 lines, 1 valid" in caplog.text


def test_parses_job_parameters_by_type(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "top_entities_per_day",
            f"--data={odd_dir}",
            "--set=count=2",
            f"--save={tmp_path}/top",
        ]
    )
    assert max(pq.read_table(tmp_path / "top")["rank_no"].to_pylist()) == 2
    with pytest.raises(SystemExit, match="count"):
        main(["run", "top_entities_per_day", f"--data={odd_dir}", "--set=limit=2"])
