"""Run a predefined corpus query on a folder of tables and write the result under the query name."""

import argparse

from tillbook import Warehouse, build_session
from tillbook.llm import queries
from tillbook.session import temporary_stages

_QUERIES = {
    "quality": queries.quality_scores,
    "search": queries.nearest_embeddings,
    "leaks": queries.benchmark_leaks,
    "near-duplicates": queries.near_duplicates,
    "archive": queries.archived_pages,
    "extract": queries.page_texts,
    "mix": queries.source_mix,
    "urls": queries.url_verdicts,
    "repeats": queries.repeated_passages,
    "language": queries.language_scores,
    "conversations": queries.repaired_conversations,
    "phrases": queries.collocations,
    "toxicity": queries.toxicity_scores,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, query in _QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument("--tables", required=True, metavar="FOLDER")
        subparser.add_argument("--output", required=True, metavar="FOLDER")
    args = parser.parse_args(argv)

    spark = build_session(f"tillbook.llm {args.job}")
    query = _QUERIES[args.job]
    with temporary_stages(spark):
        Warehouse(spark, args.output).write(query.__name__, query(spark, args.tables))


if __name__ == "__main__":
    main()
