"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tests.support import data_dir, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf")],
    [0.0, -float("inf")],
]

# Plausible input column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row _value _key_hash _salt _origin _metadata count counts group node root rows key digest result leaf place turn "
    "stream sketch toxic weight draw cutoff file first_slot tokens"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, words: int = 200) -> str:
    """Generate lines of random lowercase words, different for each seed."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8)))
        for _ in range(words)
    )
    return "".join(
        word + ("\n" if index % 30 == 29 else " ")
        for index, word in enumerate(random_words)
    ).strip()


LONG_TEXT = prose(-1, 120_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  Two\tWORDS ",
    "no\xa0break\u2003space\x1cand\x85such stay\u3000inside",
    "ÉCOLE école 😀😀 日本語 İı ß\x00\x01",
    "line\r\nline\r\nline\n\n \nline",
    "\ufeffmark <|endoftext|> at the start",
    "again " * 60,
    "x" * 70_000,
    LONG_TEXT,
]


def numbered(texts: Iterable[str | None], start: int = 0) -> list[tuple]:
    """Build document rows with sequential IDs and a fixed language and source."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, start)]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with internal ones, each containing its own name as a literal."""
    return docs.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "a.b", *extra_columns)}
    )


def assert_conflicting_columns_unchanged(
    result: DataFrame, *extra_columns: str
) -> None:
    names = (*CONFLICTING_COLUMNS, "a.b", *extra_columns)
    assert [
        tuple(row)
        for row in result.select(*(f"`{name}`" for name in names)).distinct().collect()
    ] == [names]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict indexed by ``key``, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generated(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def assert_no_python_udfs(plan: str) -> None:
    assert not re.search("Python|Pandas|Arrow", plan)


def with_invalid_utf8(docs: DataFrame) -> DataFrame:
    """Deliberately corrupt every text by appending a word that is not valid UTF-8."""
    return docs.withColumn("text", concat("text", lit(b" \xff\xc3").cast("string")))


def run_as_stream(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], work_dir: Path
) -> DataFrame:
    """Apply ``operator`` to ``df`` as a file-source stream and return the output."""
    spark = df.sparkSession
    df.write.parquet(f"{work_dir}/inbox")
    writer = operator(
        spark.readStream.schema(df.schema).parquet(f"{work_dir}/inbox")
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{work_dir}/result", checkpointLocation=f"{work_dir}/state"
    ).awaitTermination()
    return spark.read.parquet(f"{work_dir}/result")
