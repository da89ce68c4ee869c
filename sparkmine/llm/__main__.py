"""Apply one corpus operator to a Parquet table of documents, and write its full output."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmine.llm import bpe
from sparkmine.llm.collisions import CollisionSearch
from sparkmine.llm.embedding_dedup import group_similar_embeddings
from sparkmine.llm.mixing import mix_sources
from sparkmine.llm.pii.detector import fit_detector, redact
from sparkmine.llm.pii.examples import generate_synthetic_examples
from sparkmine.llm.quality import drop_low_quality
from sparkmine.llm.sharding import equal_weights, write_shards
from sparkmine.llm.simhash import drop_near_duplicates
from sparkmine.llm.substring_dedup import remove_repeated_passages
from sparkmine.llm.token_counts import (
    count_tokens,
    frequent_pre_tokens,
    build_length_table,
)
from sparkmine.llm.token_shards import write_token_shards
from sparkmine.llm.toxicity import fit_toxicity, score_toxicity
from sparkmine.llm.vector_codes import (
    Codebooks,
    QuantizationSettings,
    compress_vectors,
    encode_vectors,
)
from sparkmine.llm.whitening import Whitening, fit_whitening, whiten
from sparkmine.session import build_session
from sparkmine.sources.filesystem import qualify_path
from sparkmine.workspace import write_table

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="sparkmine.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument, settings in ({"input": {}, "output": {}} | options).items():
            subparser.add_argument(argument, **settings)
    args = parser.parse_args(argv)
    args.run(build_session().read.parquet(args.input), args)


def _run_quality_filter(docs: DataFrame, args: Arguments) -> None:
    """Keep the documents that pass the quality rules of their language and source."""
    drop_low_quality(docs).write.parquet(args.output)


def _run_simhash_dedup(docs: DataFrame, args: Arguments) -> None:
    """Keep one document of each group of SimHash near duplicates."""
    drop_near_duplicates(docs, max_distance=args.bits).write.parquet(args.output)


def _run_embedding_dedup(embeddings: DataFrame, args: Arguments) -> None:
    """Group near-duplicate embeddings by cosine similarity."""
    group_similar_embeddings(embeddings, CollisionSearch(args.cosine)).write.parquet(
        args.output
    )


def _run_substring_dedup(docs: DataFrame, args: Arguments) -> None:
    """Remove passages that already occur earlier in the corpus."""
    remove_repeated_passages(docs, args.words).write.parquet(args.output)


def _run_redact(docs: DataFrame, args: Arguments) -> None:
    """Redact PII by replacing it with tags."""
    spark = docs.sparkSession
    examples = (
        spark.read.parquet(args.examples)
        if args.examples
        else generate_synthetic_examples(spark)
    )
    redact(docs, fit_detector(examples)).write.parquet(args.output)


def _run_toxicity(docs: DataFrame, args: Arguments) -> None:
    """Train on the labelled documents, then add a toxicity score and the toxic passages to every document."""
    score_toxicity(
        docs, fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    ).write.parquet(args.output)


def _run_mix(docs: DataFrame, args: Arguments) -> None:
    """Downsample and upsample documents so that each source's share of words matches its weight."""
    weights = docs.sparkSession.read.parquet(args.weights)
    mix_sources(docs, weights, args.budget, args.max_copies).write.parquet(args.output)


def _run_shard(docs: DataFrame, args: Arguments) -> None:
    """Write the documents into shards by rendezvous hashing of their ids."""
    write_shards(docs, args.output, equal_weights(args.shards))


def _run_encode(docs: DataFrame, args: Arguments) -> None:
    """Add the token ids of each text."""
    bpe.encode(docs, args.tokenizer).write.parquet(args.output)


def _run_token_shards(docs: DataFrame, args: Arguments) -> None:
    """Write the corpus as binary token shards in training order."""
    write_token_shards(
        docs,
        qualify_path(docs.sparkSession, args.output),
        args.tokenizer,
        args.key,
        args.length,
    )


def _run_count_tokens(docs: DataFrame, args: Arguments) -> None:
    """Replace each text with its byte and token counts."""
    pre_tokens = _load_or_fit_model(
        docs.sparkSession, args, lambda: frequent_pre_tokens(docs, args.tokenizer)
    )
    count_tokens(
        docs, args.tokenizer, build_length_table(pre_tokens, args.tokenizer)
    ).drop("text").write.parquet(args.output)


def _run_compress(embeddings: DataFrame, args: Arguments) -> None:
    """Quantize each embedding to a compact code, and write the codes and codebooks tables."""
    compression = compress_vectors(
        embeddings, QuantizationSettings(args.parts, args.entries, args.rounds)
    )
    compression.codes.write.parquet(f"{args.output}/codes")
    compression.codebooks.to_table(embeddings.sparkSession).write.parquet(
        f"{args.output}/codebooks"
    )


def _run_encode_vectors(embeddings: DataFrame, args: Arguments) -> None:
    """Quantize each embedding using the codebooks written by the compress command."""
    codebooks = Codebooks.from_table(
        embeddings.sparkSession.read.parquet(args.codebooks)
    )
    encode_vectors(embeddings, codebooks).write.parquet(args.output)


def _run_whiten(embeddings: DataFrame, args: Arguments) -> None:
    """Add each embedding's coordinates along the leading principal components, scaled to unit variance."""
    spark = embeddings.sparkSession
    model = _load_or_fit_model(
        spark, args, lambda: fit_whitening(embeddings, args.components).to_table(spark)
    )
    whiten(embeddings, Whitening.from_table(model)).write.parquet(args.output)


def _load_or_fit_model(
    spark: SparkSession, args: Arguments, fit: Callable[[], DataFrame]
) -> DataFrame:
    if args.model:
        return spark.read.parquet(args.model)
    return write_table(fit(), args.save_model) if args.save_model else fit()


_MODEL_OPTIONS = {
    "--save-model": {
        "metavar": "PATH",
        "help": "also write what is learned from the input",
    },
    "--model": {
        "metavar": "PATH",
        "help": "use what an earlier run saved, and neither learn nor save anything",
    },
}

COMMANDS = {
    "quality": (_run_quality_filter, {}),
    "near-duplicates": (_run_simhash_dedup, {"--bits": {"type": int, "default": 3}}),
    "embedding-duplicates": (
        _run_embedding_dedup,
        {"--cosine": {"type": float, "default": 0.98}},
    ),
    "repeated-passages": (
        _run_substring_dedup,
        {"--words": {"type": int, "default": 20}},
    ),
    "redact": (
        _run_redact,
        {"--examples": {"help": "a table of text and spans to learn from"}},
    ),
    "toxicity": (_run_toxicity, {"labels": {"help": "a table of doc_id and toxic"}}),
    "mix": (
        _run_mix,
        {
            "weights": {"help": "a table of source and weight"},
            "--budget": {
                "type": float,
                "default": 1.0,
                "help": "the size of the mix as a multiple of the corpus",
            },
            "--max-copies": {"type": int, "default": 3},
        },
    ),
    "shard": (_run_shard, {"shards": {"type": int}}),
    "encode": (_run_encode, {"tokenizer": {}}),
    "token-shards": (
        _run_token_shards,
        {
            "tokenizer": {},
            "--key": {"default": "epoch-0"},
            "--length": {"type": int, "default": 2_048},
        },
    ),
    "count-tokens": (_run_count_tokens, {"tokenizer": {}} | _MODEL_OPTIONS),
    "compress": (
        _run_compress,
        {
            f"--{name}": {"type": int, "default": getattr(QuantizationSettings, name)}
            for name in ("parts", "entries", "rounds")
        },
    ),
    "encode-vectors": (_run_encode_vectors, {"codebooks": {}}),
    "whiten": (
        _run_whiten,
        {"--components": {"type": int, "default": 4}} | _MODEL_OPTIONS,
    ),
}

if __name__ == "__main__":
    main()
