"""Test the splittable multiline CSV reader against Spark's built-in reader, which uses one task per file."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmine.sources.csv_records import read_multiline_csv, propagate_quote_states
from tests.support import collect_sorted_rows

HEADER = 'id,"two\nlines",a.b'

# Raw CSV fields, including quoting. Several look like complete records when an input split starts inside them.
FIELDS = [
    *(
        "",
        "plain",
        " padded ",
        "é😀",
        '5" tall',
        "back\\",
        "#hash",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
    ),
    *(
        '"\n"',
        '"\n\n\n"',
        '"one\ntwo"',
        '"x\n1,2,3\n4,5,6\ny"',
        '"\n""a"",""b\n"',
        '",\n,"',
        '"ends in a comma,"',
    ),
    '"' + "a long field that covers whole splits\n" * 30 + '"',
]


def generate_csv_text(seed: int, num_records: int) -> str:
    """Generate CSV text that includes blank lines and records with too few or too many fields."""
    rng = random.Random(seed)
    rows = (
        [str(row_id), *rng.choices(FIELDS, k=rng.choice([2, 2, 2, 1, 3]))]
        for row_id in range(num_records)
    )
    return "".join(
        [
            HEADER,
            *(
                rng.choice(["\n", "\n", "\n\n"]) + ",".join(rng.sample(row, len(row)))
                for row in rows
            ),
        ]
    )


@given(st.booleans(), st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1))
@settings(deadline=None, database=None)
def test_prefix_scan_matches_sequential_scan(in_quotes, transitions):
    expected = list(
        accumulate(
            transitions, lambda state, transition: transition[state], initial=in_quotes
        )
    )
    assert (
        propagate_quote_states(in_quotes, *np.array(transitions).T).tolist()
        == expected[1:]
    )


@pytest.mark.parametrize("split_bytes", [400, 9_000])
def test_split_read_matches_spark_multiline_reader(
    spark, configure, tmp_path, split_bytes
):
    files = {
        "no last line end": generate_csv_text(1, 150),
        "windows": "" + (generate_csv_text(2, 60) + "\n").replace("\n", "\r\n"),
        "blank lines around": f"\n\n{generate_csv_text(3, 5)}\n\n",
        "only a header": HEADER,
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    expected_df = spark.read.csv(str(tmp_path), header=True, escape='"', multiLine=True)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    actual_df = read_multiline_csv(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "1234"})
    assert actual_df.columns == expected_df.columns and expected_df.count() == 215
    assert (
        actual_df.rdd.getNumPartitions() > len(files["no last line end"]) // split_bytes
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a").write_text("x,y\n1,2\n")
    (tmp_path / "b").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="different headers"):
        read_multiline_csv(spark, str(tmp_path))


def test_unterminated_quote_raises_error(spark, tmp_path):
    (tmp_path / "a").write_text('x,y\n1,"open\n' + "2,3\n" * 100)
    with pytest.raises(Exception, match="quote left open"):
        read_multiline_csv(spark, str(tmp_path), max_record_bytes=200).collect()
