"""End-to-end CLI tests, from raw files to warehouse tables."""

import json

import pytest

from reelwright import cli
from tests.odd_rows import page
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def build_refresh_command(warehouse, folder, files: dict[str, str]) -> list[str]:
    """Write each source's text to a file and return a refresh command that loads them."""
    command = ["refresh", "--target", warehouse.folder.path]
    for source, text in files.items():
        (folder / source).write_text(text)
        command += [f"--{source}", str(folder / source)]
    return command


def test_refresh_applies_optional_rules(spark, tmp_path, warehouse):
    files = {
        "wiki": json.dumps(
            [page(i, Running_time="80 min", Release_date="2003") for i in (1, 2)]
        ),
        "catalog": "imdb_id,adult,budget,release_date\n"
        "tt0000001,False,0,2003-01-11\ntt0000002,False,0,2003-01-12\n",
        "ratings": "userId,movieId,rating,timestamp\n1,7,4.5,60\n",
    }
    command = build_refresh_command(warehouse, tmp_path, files)
    cli.main([*command, "--first", "--max-gap", "10", "--fill-nulls", "--rating-times"])
    assert collect_rows(warehouse.read("movies").select("imdb_id", "runtime")) == [
        ("tt0000001", 80.0)
    ]
    assert str(warehouse.read("ratings").first().rated_at) == "1970-01-01 00:01:00"


@pytest.mark.parametrize(
    ("flags", "more_movies", "page_fates", "catalog_fates"),
    [
        ([], [], (1, 1, 1), (0, 2, 1)),
        (
            ["--match-missing-ids"],
            [(None, 8, "2"), (None, 9, "2")],
            (1, 0, 2),
            (0, 0, 3),
        ),
    ],
)
def test_null_join_keys_match_only_when_enabled(
    tmp_path, warehouse, flags, more_movies, page_fates, catalog_fates
):
    pages = [
        page(1, url="1"),
        *(page(film_id, url=film_id) | {"imdb_link": "-"} for film_id in "23"),
    ]
    files = {
        "wiki": json.dumps(pages),
        "catalog": "id,imdb_id,adult,budget\n7,tt0000001,False,0\n8,,False,0\n9,,False,0\n",
        "ratings": "userId,movieId,rating,timestamp\n1,7,4.5,0\n",
    }
    cli.main([*build_refresh_command(warehouse, tmp_path, files), *flags])
    movies_df = warehouse.read("movies").select("imdb_id", "kaggle_id", "wikipedia_url")
    assert_same_rows(movies_df, [("tt0000001", 7, "1"), *more_movies])
    assert_same_rows(
        warehouse.read("source_audit").select(
            "source_name", "filtered", "unmatched", "published"
        ),
        [("wiki", *page_fates), ("catalog", *catalog_fates), ("ratings", 0, 0, 1)],
    )


def test_rating_row_index_is_sequential_across_files_and_splits(
    tmp_path, warehouse, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 4_096})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    header = "userId,movieId,rating,timestamp"
    rating_files = {
        2: (header, range(900)),
        9: ("other", range(5)),
        10: (header, range(900, 1_500)),
    }
    for file_id, (first_line, user_ids) in rating_files.items():
        partition_dir = tmp_path / "drop" / f"file_id={file_id}"
        partition_dir.mkdir(parents=True)
        lines = [
            first_line,
            "no,rating",
            *(f"{user_id},7,4.5,0" for user_id in user_ids),
        ]
        (partition_dir / "ratings.csv").write_text("\n".join(lines))
    files = {
        "wiki": json.dumps([page(1)]),
        "catalog": "imdb_id,adult,budget\ntt0000001,False,0\n",
    }
    command = build_refresh_command(warehouse, tmp_path, files)
    cli.main([*command, "--ratings", str(tmp_path / "drop"), "--number-ratings"])
    indexed_df = warehouse.read("ratings").select("row_index", "user_id")
    assert_same_rows(indexed_df, [(i, i) for i in range(1_500)])


def test_run_applies_overrides_and_rejects_unknown_settings(spark, odd_dir, tmp_path):
    command = ["run", "sample_ratings", "--tables", odd_dir]
    output_dir = str(tmp_path / "out")
    cli.main([*command, "--set", "rows=7", "--out", output_dir])
    assert spark.read.parquet(output_dir).count() == 7
    with pytest.raises(SystemExit, match="no setting 'size'"):
        cli.main([*command, "--set", "size=7"])


def test_follow_ingests_landing_directory(odd_dir, warehouse):
    landing_dir = f"{odd_dir}/wiki_feed.parquet"
    cli.main(
        [
            "follow",
            "wiki_feed",
            "--landing",
            landing_dir,
            "--target",
            warehouse.folder.path,
        ]
    )
    assert warehouse.read("first_wiki_films").count() == 4


def test_list_prints_each_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("daily_refresh: ") for line in lines)
    assert all(line.endswith(".") for line in lines)
