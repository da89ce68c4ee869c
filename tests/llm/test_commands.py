"""End-to-end tests for the CLI commands of the corpus operators."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkmine.llm import queries
from sparkmine.llm.__main__ import COMMANDS, main
from tests.llm.support import DOCUMENTS_SCHEMA, numbered, prose
from tests.support import create_arrow_table, collect_sorted_rows

# Maps each command to (extra arguments, output subpath, filter condition, expected row count).
COMMAND_CASES = {
    "quality": ("", "", "doc_id < 9", 2),
    "near-duplicates": ("", "", "doc_id < 2", 1),
    "embedding-duplicates": ("--cosine 0.9", "", "n_links = 1", 2),
    "repeated-passages": ("", "", "text = ''", 1),
    "redact": ("", "", "text = '[EMAIL]'", 1),
    "toxicity": ("{table}", "", "score < 0.5", 3),
    "mix": ("{weights} --budget 2", "", "doc_id = 0", 2),
    "shard": ("1", "shards", "shard = 0", 3),
    "encode": ("{tokenizer}", "", "size(token_ids) > 200", 2),
    "token-shards": ("{tokenizer} --length 8", "index/*", "slot = 0", 1),
    "count-tokens": ("{tokenizer}", "", "n_tokens > 200", 2),
    "compress": ("--parts 2 --entries 3", "codes", "error = 0", 3),
    "encode-vectors": (
        "{codebooks}",
        "",
        "code = X'00' AND error = vec_id * vec_id",
        3,
    ),
    "whiten": ("", "", "whitened[0] > 1.2", 1),
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_expected_output(spark, tmp_path, command):
    # The email address is synthetic.
    rows = [
        (*row, row[0], [1.0, row[0]], 0, 0)
        for row in numbered([prose(1), prose(1), "a@example.org"])
    ]
    schema = f"{DOCUMENTS_SCHEMA}, vec_id bigint, embedding array<float>, label int, toxic int"
    paths = {
        "table": tmp_path / "table",
        "weights": tmp_path / "weights",
        "tokenizer": queries.default_tokenizer_path(),
    }
    pq.write_table(create_arrow_table(rows, schema), paths["table"])
    pq.write_table(
        create_arrow_table([("web", 1.0)], "source string, weight double"),
        paths["weights"],
    )
    paths["codebooks"] = tmp_path / "codebooks"
    pq.write_table(
        pa.table({"part": [0], "entry": [0], "coordinates": [[1, 0]], "scale": [1]}),
        paths["codebooks"],
    )

    extra_args, subpath, condition, expected_count = COMMAND_CASES[command]
    main(
        [
            command,
            str(paths["table"]),
            f"{tmp_path}/out",
            *extra_args.format(**paths).split(),
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/{subpath}").filter(condition).count()
        == expected_count
    )


@pytest.mark.parametrize("command", ["count-tokens", "whiten"])
def test_saved_model_reproduces_result_in_later_run(spark, tmp_path, command):
    rows = [
        (doc_id, prose(doc_id), [1.0 + doc_id, float(doc_id % 2)])
        for doc_id in range(4)
    ]
    extra_args = [queries.default_tokenizer_path()] if command == "count-tokens" else []
    for name, input_rows, option in (
        ("all", rows, "--save-model"),
        ("later", rows[:1], "--model"),
    ):
        pq.write_table(
            create_arrow_table(
                input_rows, "doc_id bigint, text string, embedding array<float>"
            ),
            tmp_path / name,
        )
        main(
            [
                command,
                f"{tmp_path}/{name}",
                f"{tmp_path}/{name}-out",
                *extra_args,
                option,
                f"{tmp_path}/model",
            ]
        )
    all_rows, later_rows = (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{name}-out"))
        for name in ("all", "later")
    )
    assert len(later_rows) == 1 and later_rows[0][-1] == pytest.approx(all_rows[0][-1])
