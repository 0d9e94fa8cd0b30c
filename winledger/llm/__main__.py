"""Run one text query over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from winledger.llm import queries
from winledger.session import build_session
from winledger.sources.scratch import scratch_scope

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.url_verdicts,
        queries.quality_scores,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.benchmark_overlap,
        queries.document_token_counts,
        queries.stored_token_ids,
        queries.packing_layout,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m winledger.llm", description=__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables",
        help="the folder with documents, pages, benchmark and labels, as far as needed",
    )
    parser.add_argument("output", help="a new Parquet folder for the result")
    parser.add_argument(
        "--token-files", help="a new folder for the files that stored_token_ids writes"
    )
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    if (query is queries.stored_token_ids) != bool(args.token_files):
        parser.error(
            "stored_token_ids needs --token-files, and no other query takes it"
        )
    options = {"target": args.token_files} if args.token_files else {}
    spark = build_session()
    with scratch_scope(spark):
        query(spark, args.tables, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
