"""The corpus operators as commands. Each reads one Parquet table and writes a new one."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidewatch.llm.licenses import scan_licenses
from tidewatch.llm.main_text import extract_main_text
from tidewatch.llm.mixing import Mixture, mix_sources
from tidewatch.llm.pieces import decode_pieces, sample_pieces
from tidewatch.llm.quality import QualityRules, filter_documents
from tidewatch.llm.repeats import remove_repeats
from tidewatch.llm.sharding import assign_shards, write_shards
from tidewatch.llm.simhash import drop_near_duplicates
from tidewatch.llm.token_counts import count_tokens
from tidewatch.llm.top_k import top_k_inner_products
from tidewatch.session import create_session_builder, materialize


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    operator, writer, input_path, output_path = (
        options.pop(name) for name in ("operator", "write", "input", "output")
    )
    rows = (
        create_session_builder("tidewatch corpus")
        .getOrCreate()
        .read.parquet(input_path)
    )
    writer(operator(rows, **options), output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tidewatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        help_text: str,
        operator: Callable[..., DataFrame],
        writer: Callable = _write_parquet,
    ) -> Callable:
        # Suppress omitted options so that the operator's own defaults apply.
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(operator=operator, write=writer)
        return subparser.add_argument

    add_argument = add_command(
        "extract", "replace the markup of web pages by their main text", _run_extract
    )
    add_argument("--html", help="the column that holds the markup")

    add_argument = add_command(
        "filter", "remove the lines common to a host, and poor documents", _run_filter
    )
    add_argument("--host", help="the column that names a document's host")
    add_argument(
        "--min-words", type=int, help="the fewest words that a document may have"
    )
    add_argument(
        "--max-line-documents",
        type=int,
        help="a line in no more of a host's documents always stays",
    )

    add_argument = add_command(
        "dedup",
        "keep one document of each group of near duplicates",
        drop_near_duplicates,
    )
    add_argument("--shingle-words", type=int, help="the words in a shingle")
    add_argument(
        "--max-distance",
        type=int,
        help="the most bits in which linked fingerprints differ",
    )

    add_argument = add_command(
        "cut-repeats", "cut the passages that the corpus holds earlier", remove_repeats
    )
    add_argument("--min-bytes", type=int, help="the shortest passage that is cut")

    add_argument = add_command(
        "scan-licenses",
        "list the licences that each document names or quotes",
        scan_licenses,
    )
    add_argument(
        "--threshold",
        type=float,
        help="the share of a template that a block of text must hold",
    )

    add_argument = add_command(
        "mix",
        "repeat and shuffle documents until the sources have their weights",
        _run_mix,
    )
    add_argument(
        "--weights",
        type=_parse_weights,
        metavar="SOURCE=WEIGHT,...",
        help="sources that are not named are left out",
    )
    add_argument(
        "--temperature",
        type=float,
        help="without weights, how far small sources are lifted; 1 lifts none",
    )
    add_argument(
        "--epochs", type=float, help="the expected size of the output against the input"
    )
    add_argument("--seed", type=int)

    add_argument = add_command(
        "count-tokens", "add the number of tokens of each document", count_tokens
    )
    add_argument("tokenizer_path", help="a tokenizers file")

    add_argument = add_command(
        "encode", "replace each text by sampled SentencePiece ids", _run_encode
    )
    add_argument("model_path", help="a SentencePiece model")
    add_argument(
        "--alpha",
        type=float,
        help="0 makes all segmentations equally likely, and a large value gives the best",
    )
    add_argument("--seed", type=int)

    add_argument = add_command(
        "decode", "restore the texts from their SentencePiece ids", decode_pieces
    )
    add_argument("model_path", help="the model that encoded them")

    add_argument = add_command(
        "shard",
        "write shards of equal bytes, tokens and rows",
        assign_shards,
        _write_shards,
    )
    add_argument("--shards", type=int, dest="n_shards", help="how many")

    add_argument = add_command(
        "search",
        "find the vectors of the highest inner product with each query",
        _run_search,
    )
    add_argument(
        "queries",
        help="a Parquet table with an integer vec_id and vector, like the input",
    )
    add_argument("--top", type=int, dest="k", help="the results per query")
    return parser


def _run_extract(pages: DataFrame, html: str = "html") -> DataFrame:
    extracted_df = extract_main_text(pages, html)
    return extracted_df if html.lower() == "text" else extracted_df.drop(html)


def _run_filter(docs: DataFrame, host: str = "source", **limits: int) -> DataFrame:
    return filter_documents(docs, host, QualityRules(**limits))


def _run_mix(docs: DataFrame, **mixture) -> DataFrame:
    return mix_sources(docs, Mixture(**mixture))


def _run_encode(docs: DataFrame, **options) -> DataFrame:
    return sample_pieces(docs, **options).drop("text")


def _run_search(candidates: DataFrame, queries: str, **options) -> DataFrame:
    return top_k_inner_products(
        candidates.sparkSession.read.parquet(queries), candidates, **options
    )


def _parse_weights(text: str) -> dict[str, float]:
    return {
        source: float(weight)
        for source, weight in (entry.rsplit("=", 1) for entry in text.split(","))
    }


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _write_shards(placed: DataFrame, path: str) -> None:
    write_shards(materialize(placed), path)
