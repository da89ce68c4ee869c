"""Tests for reading and ingesting raw text files. The malformed lines are synthetic."""

import random
from pathlib import Path

from sparkmine.cli import main
from sparkmine.jobs.loads import load_files
from sparkmine.sources.readers import read_basket_items, read_corpus, read_ratings
from sparkmine.sources.reports import write_corpus
from sparkmine.workspace import get_shared_dir
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def write_delivery_files(directory, **files: str) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_text(content, encoding="utf-8")
    return str(directory)


def test_response_columns_are_resolved_from_each_file_header(spark, tmp_path):
    input_dir = write_delivery_files(
        tmp_path / "in",
        first='Country,Salary,SalaryType\n"A ""x""","1,000",\n\n"open,1,Yearly\n"a"b,1,Yearly\nA,1\n',
        second='Salary,"Country"\n 7 ,NA\nSalary,"Country"\n',
    )
    result = load_files(spark, "responses", input_dir, f"{tmp_path}/table")
    accepted_rows = collect_sorted_rows(
        result.accepted, "country", "salary", "salary_type"
    )
    assert accepted_rows == [('A "x"', "1,000", None), ("NA", " 7 ", None)]
    assert collect_sorted_rows(result.quarantine, "line") == [
        ('"a"b,1,Yearly',),
        ('"open,1,Yearly',),
        ("A,1",),
    ]
    assert {
        name.rpartition("/")[2]
        for (name,) in collect_sorted_rows(result.quarantine, "file_name")
    } == {"first"}


def test_rating_files_are_loaded_exactly_once_across_reruns_and_failures(
    spark, tmp_path
):
    table_path = tmp_path / "table"
    input_dir = write_delivery_files(
        tmp_path / "in", b="user,business,stars\nu1,b1,4\nu1,b1,4\nu2,b1,four\n"
    )
    main(["load", "ratings", input_dir, str(table_path)])

    write_delivery_files(tmp_path / "in", a="u, b, s\nu3,b2,2.5\n,b2,1\n")
    load_files(spark, "ratings", input_dir, str(table_path))
    # Simulate a crash just before the load commits, which leaves its directory without a _SUCCESS marker.
    max(table_path.glob("*/_SUCCESS")).unlink()

    for _ in range(2):
        result = load_files(spark, "ratings", input_dir, str(table_path))
        assert collect_sorted_rows(result.accepted, "user_id", "stars") == [
            ("u1", 4.0),
            ("u1", 4.0),
            ("u3", 2.5),
        ]
        assert collect_sorted_rows(result.quarantine, "status", "line") == [
            ("bad_fields", ",b2,1"),
            ("bad_stars", "u2,b1,four"),
        ]


def test_rating_reader_drops_all_header_lines_and_preserves_file_order(spark, tmp_path):
    input_dir = write_delivery_files(
        tmp_path, ratings="u,b,stars\nu2,b1,5,extra\nu,b,stars\nu1,b1, 3.5 \nu1,b2,45\n"
    )
    assert collect_sorted_rows(read_ratings(spark, input_dir, numbered=True)) == [
        (1, "u2", "b1", 5.0),
        (3, "u1", "b1", 3.5),
    ]


def test_ratings_without_line_numbers_use_direct_file_scan(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    lines = "".join(f"u{n},b,4\n" for n in range(10, 60))
    ratings_df = read_ratings(
        spark,
        write_delivery_files(
            tmp_path, first=f"1,2,3\n{lines}1,2,3\n", second="u,b,s\n1,2,3\n"
        ),
    )
    assert collect_sorted_rows(ratings_df) == [
        ("1", "2", 3.0),
        *((f"u{n}", "b", 4.0) for n in range(10, 60)),
    ]
    assert "FileScan text" in get_physical_plan(ratings_df)


def test_basket_reader_returns_first_two_fields_verbatim(spark, tmp_path):
    input_dir = write_delivery_files(tmp_path, baskets='1,a,ignored\n1, "b"\n2\n')
    assert collect_sorted_rows(read_basket_items(spark, input_dir)) == [
        ("1", ' "b"'),
        ("1", "a"),
        ("2", None),
    ]


def test_line_numbers_are_independent_of_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    texts = [" " * (n % 3) + "é" * (n % 11) for n in range(600)]
    lines_by_file = {"a": texts[:20], "b": texts[20:500], "c": [], "d": texts[500:]}
    input_dir = write_delivery_files(
        tmp_path,
        **{
            name: "".join(f"{text}\n" for text in lines)
            for name, lines in lines_by_file.items()
        },
    )
    corpus_df = read_corpus(spark, input_dir)
    assert collect_sorted_rows(corpus_df) == list(enumerate(texts))
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1900",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        collect_sorted_rows(corpus_df.filter("doc_id >= 0"))
        == collect_sorted_rows(read_corpus(spark, input_dir))
        == list(enumerate(texts))
    )


def test_line_numbering_does_not_materialize_text(spark, tmp_path):
    def list_part_files() -> set[Path]:
        return set(Path(get_shared_dir(spark)).rglob("part-*"))

    text = random.Random(1).randbytes(1 << 20).hex("\n", 50)
    files_before = list_part_files()
    corpus_df = read_corpus(spark, write_delivery_files(tmp_path, corpus=text))
    assert collect_sorted_rows(corpus_df) == list(enumerate(text.splitlines()))
    assert (
        sum(file.stat().st_size for file in list_part_files() - files_before)
        < len(text) / 100
    )


def test_corpus_round_trip(spark, tmp_path):
    texts = ["\ufeffmarked", "", "  ", "one\r\ntwo", None, "same", "same", "\ufeff", ""]
    write_corpus(
        create_df(spark, list(enumerate(texts)), "doc_id bigint, text string"),
        f"{tmp_path}/corpus",
        files=8,
    )
    expected = [text.replace("\r\n", "  ") for text in texts if text is not None]
    assert collect_sorted_rows(read_corpus(spark, f"{tmp_path}/corpus")) == list(
        enumerate(expected)
    )
